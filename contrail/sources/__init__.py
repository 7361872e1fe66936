"""Sources and sinks: raw log, snapshots, topic messages, file sinks, the warehouse."""
