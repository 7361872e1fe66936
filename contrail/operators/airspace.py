"""Where and when the airspace is crowded: traffic per cell, peaks, nearest aircraft and close encounters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.expressions import airborne, normalise_icao24, round2
from contrail.functions.rules import passes_all

SPHERE_RADIUS_KM = 6371.0
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def density(clean: DataFrame) -> DataFrame:
    """Airborne traffic per one-degree cell, named by its south-west corner: fixes, aircraft and the busiest hour.

    The busiest hour is the UTC hour with most distinct aircraft, the earliest of several. Fixes are
    counted once by cell, hour and aircraft. Everything else follows from these counts: an aircraft is
    new to a cell in the first hour that it is there, and the new ones add up to all.
    """
    longitude, latitude = F.floor("longitude").cast("int"), F.floor("latitude").cast("int")
    cell = ["cell_longitude", "cell_latitude"]
    counts = clean.where(airborne("on_ground")).groupBy(
        F.when(longitude == 180, -180).otherwise(longitude).alias(cell[0]), F.least(latitude, F.lit(89)).alias(cell[1]),
        F.floor(F.unix_micros("observed_at") / HOUR_US).alias("hour"), "icao24",
    ).agg(F.count("*").alias("fixes"))
    first = F.min("hour").over(Window.partitionBy(*cell, "icao24"))
    hours = counts.withColumn("new", (F.col("hour") == first).cast("long")).groupBy(*cell, "hour").agg(
        F.count("*").alias("aircraft"), F.sum("new").alias("new"), F.sum("fixes").alias("fixes")
    )
    busiest = F.max(F.struct("aircraft", (-F.col("hour")).alias("earliest")))
    return hours.groupBy(*cell).agg(F.sum("fixes").alias("fixes"), F.sum("new").alias("aircraft_count"), busiest.alias("busiest")).select(
        *cell, "fixes", "aircraft_count",
        F.timestamp_micros((-F.col("busiest.earliest") * HOUR_US).cast("long")).alias("busiest_hour"), F.col("busiest.aircraft").alias("busiest_hour_aircraft"),
    )


def unit_vectors(longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    """Points on the unit sphere. Each place has one point, also on the 180th meridian and at the poles."""
    pole = np.abs(latitude) == 90
    x = np.radians(np.where(pole, 0.0, np.where(longitude == 180, -180.0, longitude)))
    y = np.radians(latitude)
    across = np.where(pole, 0.0, np.cos(y))
    return np.stack([across * np.cos(x), across * np.sin(x), np.sin(y)], axis=1)


def nearest_others(points: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the owner, and the distance, of the nearest point that belongs to someone else; -1 if there is none.

    Points are sorted into cubes. What lies within one cube's width of a point is in its own cube or
    those around it. Points that find nobody so near look again in cubes twice as wide.
    """
    best, distance = np.full(len(points), -1), np.full(len(points), np.inf)
    todo = np.arange(len(points))
    width = 2.0 ** -np.ceil(np.log2(max(len(points), 1)) / 2)
    while len(todo) and len(np.unique(owner)) > 1:
        across = int(np.ceil(2 / width)) + 3
        cube = np.floor((points + 1) / width).astype(np.int64) + 1
        number = (cube[:, 0] * across + cube[:, 1]) * across + cube[:, 2]
        order = np.argsort(number, kind="stable")
        ordered = number[order]
        for step in np.ndindex(3, 3, 3):
            there = number[todo] + ((step[0] - 1) * across + step[1] - 1) * across + step[2] - 1
            low, high = np.searchsorted(ordered, there, "left"), np.searchsorted(ordered, there, "right")
            # A crowded cube is read in slices, so memory stays bounded.
            for at in range(int((high - low).max(initial=0))):
                some = np.flatnonzero(low + at < high)
                me, other = todo[some], order[low[some] + at]
                apart = np.round(np.sqrt(np.square(points[me] - points[other]).sum(axis=1)), 13)
                nearer = (owner[me] != owner[other]) & ((apart < distance[me]) | (apart == distance[me]) & (owner[other] < best[me]))
                best[me[nearer]], distance[me[nearer]] = owner[other[nearer]], apart[nearer]
        todo = todo[distance[todo] > width]
        if width > 2:
            break
        width *= 2
    return best, distance


def _nearest(rows: pa.Table) -> pa.Table:
    """Task code: each aircraft of one response with its nearest other."""
    ids, owner = np.unique(rows["icao24"].to_numpy(), return_inverse=True)
    best, distance = nearest_others(unit_vectors(rows["longitude"].to_numpy(), rows["latitude"].to_numpy()), owner)
    order = np.lexsort((best, distance, owner))
    first = order[np.searchsorted(owner[order], np.arange(len(ids)))]
    alone = best[first] < 0
    km = 2 * SPHERE_RADIUS_KM * np.arcsin(np.minimum(distance[first] / 2, 1))
    return pa.table({
        "snapshot_id": pa.array(np.full(len(ids), rows["snapshot_id"][0].as_py())), "icao24": pa.array(ids, pa.string()),
        "nearest_icao24": pa.array(ids[best[first]], pa.string(), mask=alone), "distance_km": pa.array(np.floor(km * 100 + 0.5) / 100, pa.float64(), mask=alone),
    })


def nearest_traffic(events: DataFrame) -> DataFrame:
    """For each airborne aircraft of every API response the nearest other one, by great-circle distance.

    `events` are raw events with their snapshot_id; those that break the contract or are on the ground
    are left out. An aircraft that is listed several times is as near as its nearest position. Of
    aircraft that are equally near, the smallest address counts; without another aircraft both
    columns are null. A task holds one response at a time, which came as one text.
    """
    flying = events.where(passes_all() & airborne("on_ground")).select(
        "snapshot_id", normalise_icao24("icao24").alias("icao24"), *(F.col(c).cast("double").alias(c) for c in ("longitude", "latitude"))
    )
    return flying.groupBy("snapshot_id").applyInArrow(_nearest, "snapshot_id long, icao24 string, nearest_icao24 string, distance_km double")


def peaks(flights: DataFrame) -> DataFrame:
    """Per UTC hour the aircraft in the air, and the most at one instant with the earliest such instant.

    `flights` are those of `tracks.flights`; both ends of a flight count as in the air. Each hour
    stands alone: a flight enters it at its start or the hour's. Entries and exits are summed per
    instant, then minute by minute, so no task has to order a whole hour.
    """
    start, end = F.unix_micros("first_seen_at"), F.unix_micros("last_seen_at")
    hours = flights.select("icao24", start.alias("start"), (end + 1).alias("gone"), F.explode(F.sequence(F.floor(start / HOUR_US), F.floor(end / HOUR_US))).alias("hour"))
    enters = F.greatest("start", F.col("hour") * HOUR_US)
    # An aircraft with several flights in an hour is new to it once.
    new = (F.row_number().over(Window.partitionBy("hour", "icao24").orderBy("start")) == 1).cast("long")
    steps = hours.select("hour", "gone", enters.alias("enters"), new.alias("new")).select("hour", F.inline(F.array(
        F.struct(F.col("enters").alias("at"), F.lit(1).alias("step"), "new"), F.struct(F.col("gone").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("new"))
    ))).groupBy("hour", "at").agg(F.sum("step").alias("step"), F.sum("new").alias("new")).where(F.col("at") < (F.col("hour") + 1) * HOUR_US)

    in_minute = Window.partitionBy("hour", "minute").orderBy("at")
    minutes = steps.withColumn("minute", F.floor(F.col("at") / MINUTE_US)).withColumn("risen", F.sum("step").over(in_minute)).groupBy("hour", "minute").agg(
        F.max(F.struct("risen", (-F.col("at")).alias("earliest"))).alias("top"), F.sum("step").alias("step"), F.sum("new").alias("new")
    )
    before = F.sum("step").over(Window.partitionBy("hour").orderBy("minute")) - F.col("step")
    top = F.struct((before + F.col("top.risen")).alias("aircraft"), F.col("top.earliest").alias("earliest"))
    return minutes.select("hour", "new", top.alias("top")).groupBy("hour").agg(F.sum("new").alias("aircraft_count"), F.max("top").alias("top")).select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"), "aircraft_count",
        F.col("top.aircraft").alias("peak_aircraft"), F.timestamp_micros(-F.col("top.earliest")).alias("peak_at"),
    )


def close_encounters(clean: DataFrame, max_seconds: float = 300, max_km: float = 50, max_m: float = 600) -> DataFrame:
    """Pairs of airborne aircraft with positions close in time, distance and altitude, one row per pair and UTC day.

    The day is that of the earlier position; first_at is the earliest position of the day's encounters
    and closest_km the shortest distance.

    Time and the space around the sphere are cut into cells four times as wide as the limits. One
    position of a pair stays in its own cell, the other goes to every cell within reach, mostly one
    or two per dimension: each pair meets exactly once, also at the poles and the 180th meridian.
    """
    x, y, away = F.radians("longitude"), F.radians("latitude"), F.cos(F.radians("latitude"))
    fixes = clean.where(airborne("on_ground")).select(
        "icao24", F.unix_micros("observed_at").alias("t"), F.col("baro_altitude_m").alias("altitude"), (away * F.cos(x)).alias("x"), (away * F.sin(x)).alias("y"), F.sin(y).alias("z")
    ).distinct()
    # The straight line through the sphere that belongs to the greatest distance.
    line = 2 * float(np.sin(min(max_km / SPHERE_RADIUS_KM, np.pi) / 2)) + 1e-12
    time = int(max_seconds * 1_000_000)
    reach = {"t": time, "x": line, "y": line, "z": line}
    width = {"t": max(4 * time, MINUTE_US), "x": max(4 * line, 1e-3), "y": max(4 * line, 1e-3), "z": max(4 * line, 1e-3)}

    ones, others = fixes, fixes.select(*(F.col(c).alias(f"{c}_b") for c in fixes.columns))
    for c in reach:
        ones = ones.withColumn(f"cell_{c}", F.floor(F.col(c) / width[c]))
        others = others.withColumn(f"cell_{c}", F.explode(F.sequence(*(F.floor((F.col(f"{c}_b") + side * reach[c]) / width[c]) for side in (-1, 1)))))
    apart = F.sqrt(sum((F.col(c) - F.col(f"{c}_b")) ** 2 for c in "xyz"))
    met = ones.join(others, [f"cell_{c}" for c in reach]).where(
        (F.col("icao24") < F.col("icao24_b")) & (F.abs(F.col("t") - F.col("t_b")) <= time) & (F.abs(F.col("altitude") - F.col("altitude_b")) <= max_m) & (apart <= line)
    )
    first = F.least("t", "t_b")
    day = F.date_from_unix_date(F.floor(first / (24 * HOUR_US)).cast("int")).alias("day")
    return met.groupBy(F.col("icao24").alias("icao24_a"), "icao24_b", day).agg(F.min(first).alias("first"), F.min(apart).alias("apart")).select(
        "icao24_a", "icao24_b", "day", F.timestamp_micros("first").alias("first_at"), round2(2 * SPHERE_RADIUS_KM * F.asin(F.least(F.col("apart") / 2, F.lit(1.0)))).alias("closest_km")
    )
