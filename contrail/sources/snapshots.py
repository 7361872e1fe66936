"""Landed API snapshots: split each response into state vectors and name their positions.

A snapshot row is `(snapshot_id, fetched_at, payload)`, where the payload's `states`
member is a list of positional arrays. Every step is narrow: a payload is parsed inside
the task that holds it, so nothing is shuffled.

Two explode paths exist on purpose. `explode_snapshots` keeps every element's text
exactly as written in the payload (a number keeps its own spelling, such as `-0.0006`);
Spark's JSON reader would re-render floats (`-6.0E-4`), so that path parses each payload
once with Python's JSON parser in Arrow batches (`mapInPandas`). Normalisation only
needs typed values, so it uses the JVM parser (`from_json` + `posexplode`) and never
leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import contract as C
from contrail.functions.expressions import strip_whitespace, utc_iso_text

# Each element is read as text: strings decoded, numbers as written, booleans 'true'/'false'.
PAYLOAD_SCHEMA = T.StructType([T.StructField("states", T.ArrayType(T.ArrayType(T.StringType())), True)])


EXPLODED_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("state", T.ArrayType(T.StringType()), True),
    ]
)


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per state vector: snapshot_id, fetched_at, its 0-based position, the vector.

    Each element is text exactly as written in the payload: a JSON string decoded, a
    number with its own spelling, a boolean as 'true'/'false', JSON null as NULL. A null,
    absent or empty `states` list (or a payload that is not JSON) yields no rows;
    vectors keep their length.
    """

    # Defined here, with everything it uses, so that it is shipped to the Python workers by
    # value and needs nothing of this package installed on the executors.
    def explode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import json
        from itertools import islice

        import pandas as pd

        class NumberText(str):
            """A number token kept with its own spelling."""

        def element_text(v):
            if v is None:
                return None
            if v is True:
                return "true"
            if v is False:
                return "false"
            return str(v) if isinstance(v, str) else json_text(v)

        def json_text(v):
            """A nested value as JSON, its numbers as they were written."""
            if isinstance(v, NumberText):
                return str(v)
            if isinstance(v, list):
                return "[" + ",".join(map(json_text, v)) + "]"
            if isinstance(v, dict):
                return "{" + ",".join(f"{json_text(k)}:{json_text(x)}" for k, x in v.items()) + "}"
            return json.dumps(v, ensure_ascii=False)

        def vectors_of(payload):
            if payload is None:
                return []
            try:
                doc = json.loads(payload, parse_float=NumberText, parse_int=NumberText, parse_constant=NumberText)
            except ValueError:
                return []
            states = doc.get("states") if isinstance(doc, dict) else None
            return states if isinstance(states, list) else []

        # A frame of results holds at most this many vectors, however many payloads arrive together.
        most = 10_000
        for pdf in batches:
            rows = (
                (sid, fetched, i, [element_text(x) for x in vec] if isinstance(vec, list) else None)
                for sid, fetched, payload in zip(pdf["snapshot_id"], pdf["fetched_at"], pdf["payload"], strict=True)
                for i, vec in enumerate(vectors_of(payload))
            )
            while part := list(islice(rows, most)):
                ids, times, positions, states = zip(*part, strict=True)
                yield pd.DataFrame(
                    {
                        "snapshot_id": pd.Series(ids, dtype="Int64"),
                        "fetched_at": pd.Series(times, dtype=pdf["fetched_at"].dtype),
                        "position": pd.Series(positions, dtype="Int32"),
                        "state": pd.Series(states, dtype="object"),
                    }
                )

    return snapshots.select("snapshot_id", "fetched_at", "payload").mapInPandas(explode_batches, EXPLODED_SCHEMA)


def explode_snapshots_typed(snapshots: DataFrame) -> DataFrame:
    """The same rows parsed by the JVM JSON reader, for typed use: numbers are re-rendered
    by Spark (`-6.0E-4` for `-0.0006`), which does not change their value."""
    states = F.from_json("payload", PAYLOAD_SCHEMA).getField("states")
    return snapshots.select(
        "snapshot_id",
        "fetched_at",
        F.posexplode(states).alias("position", "state"),
    ).select("snapshot_id", "fetched_at", F.col("position").cast("int").alias("position"), "state")


# Fetches stored more than once over a view named state_snapshots (DuckDB dialect); the test oracle.
SNAPSHOT_DUPLICATE_FETCHES_SQL = """
SELECT sha256(payload) AS payload_sha256,
       CAST(json_extract(payload, '$.time') AS BIGINT) AS payload_time,
       count(*) AS fetches,
       min(snapshot_id) AS first_snapshot_id,
       max(snapshot_id) AS last_snapshot_id
FROM state_snapshots
GROUP BY payload
HAVING count(*) > 1
"""


def duplicate_fetches(snapshots: DataFrame) -> DataFrame:
    """Responses stored more than once under new ids: same payload, several snapshot ids.

    Grouped on a SHA-256 of the payload, so long payloads are not shuffled; a landing of
    every fetch would land these vectors more than once.
    """
    digest = F.sha2(F.col("payload"), 256)
    return (
        snapshots.groupBy(digest.alias("payload_sha256"))
        .agg(
            F.first(F.get_json_object("payload", "$.time").cast("long")).alias("payload_time"),
            F.count(F.lit(1)).alias("fetches"),
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
        )
        .where(F.col("fetches") > 1)
    )


def _element(i: int):
    return F.get(F.col("state"), F.lit(i))


def normalize_state_vectors(
    vectors: DataFrame, source_label: str = C.LIVE_SOURCE_LABEL, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Name the positional fields: one raw event per vector in the twelve contracted fields.

    observed_at is the fetch time as UTC ISO text; the callsign is stripped of
    surrounding white space (NULL when the element is NULL or empty); a position past
    the end of a short vector is NULL. Nothing is validated here. Columns named in
    `carry` are kept in front of the twelve fields.
    """
    p = C.STATE_VECTOR_POSITIONS
    callsign = _element(p["callsign"])

    def num(name: str):
        return _element(p[name]).try_cast("double").alias(name)

    return vectors.select(
        *carry,
        utc_iso_text("fetched_at").alias("observed_at"),
        _element(p["icao24"]).alias("icao24"),
        F.when(callsign.isNull() | (callsign == F.lit("")), F.lit(None).cast("string"))
        .otherwise(strip_whitespace(callsign))
        .alias("callsign"),
        _element(p["origin_country"]).alias("origin_country"),
        num("longitude"),
        num("latitude"),
        num("baro_altitude"),
        num("velocity"),
        num("true_track"),
        num("vertical_rate"),
        _element(p["on_ground"]).try_cast("boolean").alias("on_ground"),
        F.lit(source_label).alias("source"),
    )
