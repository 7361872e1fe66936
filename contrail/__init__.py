"""contrail: curation of aircraft position telemetry on Spark.

Raw position events arrive as JSON Lines files, landed API snapshots or keyed topic
messages. contrail validates them against the event contract, quarantines every bad row
with each reason it failed, builds country, altitude-band and latest-position marts,
and checks every run with reconciliation and release gates, in batch or as a stream.
"""
