"""Column expressions shared by curation, marts and landing code.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions import contract as C

# Python's str.strip() whitespace: Unicode white space plus the ASCII separators 0x1C-0x1F.
_EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def col(c: str | Column) -> Column:
    """A column by name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round a double to two decimals, halves away from zero on the binary value.

    Written as round(x * 100) / 100 so that it agrees with SQL engines that scale first;
    Spark's round(x, 2) would round the shortest decimal text instead.
    """
    return F.round(col(c) * F.lit(100.0)) / F.lit(100.0)


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only (a tab or no-break space stays)."""
    return F.trim(col(c), F.lit(" "))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind, like Python's str.strip()."""
    return F.regexp_replace(col(c), _EDGE_WHITESPACE, "")


def normalise_icao24(c: str | Column = "icao24") -> Column:
    """Aircraft address as curated: spaces trimmed, lower case."""
    return F.lower(trim_spaces(c))


_FULL_DATE = r"^\s*\d{4}-\d{1,2}-\d{1,2}"


def parse_instant(c: str | Column, what: str = "observed_at") -> Column:
    """Parse ISO-8601 text (any offset, optional fraction) to a timestamp.

    A non-null text that is not a time, or that lacks the full date (a bare `12:30:00`
    would otherwise mean today), fails the job instead of becoming NULL, whatever the
    session's ANSI setting.
    """
    raw = col(c)
    parsed = F.when(raw.rlike(_FULL_DATE), raw.try_cast("timestamp"))
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not a time: "), raw)),
    ).otherwise(parsed)


def utc_iso_text(ts: str | Column) -> Column:
    """Render an instant as 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00' in UTC.

    The fraction appears only when the microseconds are non-zero, matching Python's
    datetime.isoformat(); the rendering does not depend on the session time zone.
    """
    t = col(ts)
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(t), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.date_format(utc_wall, "SSSSSS"))).otherwise(
        F.lit("")
    )
    return F.when(
        t.isNotNull(),
        F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")),
    )


def utc_day(instant: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(instant)) / F.lit(86_400_000_000)).cast("int"))


def is_json_object(text: Column) -> Column:
    """True where the whole text is one JSON object: the parser alone would ignore what follows it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def altitude_band(on_ground: str | Column = "on_ground", altitude: str | Column = "baro_altitude") -> Column:
    """First match wins: grounded, below 3000 m, below 9000 m, otherwise cruise.

    A NULL on_ground is not grounded, so it is banded by altitude.
    """
    alt = col(altitude).cast("double")
    return (
        F.when(col(on_ground).cast("boolean"), F.lit(C.BAND_GROUND))
        .when(alt < C.LOW_BAND_CEILING_M, F.lit(C.BAND_LOW))
        .when(alt < C.MEDIUM_BAND_CEILING_M, F.lit(C.BAND_MEDIUM))
        .otherwise(F.lit(C.BAND_CRUISE))
    )


def speed_kmh(velocity: str | Column = "velocity") -> Column:
    """Ground speed in km/h, rounded to two decimals."""
    return round2(col(velocity).cast("double") * F.lit(C.MS_TO_KMH))


def airborne(on_ground: str | Column = "on_ground") -> Column:
    """True unless the row is flagged on the ground (NULL counts as airborne)."""
    return ~F.coalesce(col(on_ground).cast("boolean"), F.lit(False))


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 × part / whole rounded to two decimals; NULL when whole is 0."""
    return round2(F.lit(100.0) * col(part).cast("double") / F.nullif(col(whole), F.lit(0)).cast("double"))
