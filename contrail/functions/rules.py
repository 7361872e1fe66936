"""Contract rules as data: each rule names a failure label and a pair of predicates.

`passes` and `fails` are complements and are never NULL. Both are written with plain
comparisons and NULL tests so that Catalyst can push them into the Parquet scan
(row-group skipping on statistics) instead of filtering on a computed string.
Rules see raw values, before any normalisation, and a NULL fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions import contract as C
from contrail.functions.expressions import trim_spaces


@dataclass(frozen=True)
class Rule:
    """One contract rule: its failure label and complementary, never-NULL predicates."""
    label: str
    passes: Column
    fails: Column


def _range_rule(label: str, field: str, bounds: tuple[float, float]) -> Rule:
    c = F.col(field).cast("double")
    lo, hi = bounds
    return Rule(
        label,
        passes=c.isNotNull() & (c >= F.lit(lo)) & (c <= F.lit(hi)),
        fails=c.isNull() | (c < F.lit(lo)) | (c > F.lit(hi)),
    )


def contract_rules(altitude_range: tuple[float, float] = C.ALTITUDE_RANGE_M) -> list[Rule]:
    """The six aircraft-position rules, in rejection_reason order."""
    icao = F.col("icao24")
    return [
        Rule(
            C.MISSING_OBSERVED_AT,
            passes=F.col("observed_at").isNotNull(),
            fails=F.col("observed_at").isNull(),
        ),
        Rule(
            C.MISSING_ICAO24,
            passes=icao.isNotNull() & (trim_spaces(icao) != F.lit("")),
            fails=icao.isNull() | (trim_spaces(icao) == F.lit("")),
        ),
        _range_rule(C.INVALID_LONGITUDE, "longitude", C.LONGITUDE_RANGE),
        _range_rule(C.INVALID_LATITUDE, "latitude", C.LATITUDE_RANGE),
        _range_rule(C.INVALID_VELOCITY, "velocity", C.VELOCITY_RANGE_MS),
        _range_rule(C.INVALID_ALTITUDE, "baro_altitude", altitude_range),
    ]


def passes_all(rules: list[Rule] | None = None) -> Column:
    """True for rows passing every rule."""
    rules = contract_rules() if rules is None else rules
    out = rules[0].passes
    for r in rules[1:]:
        out = out & r.passes
    return out


def fails_any(rules: list[Rule] | None = None) -> Column:
    """True for rows failing at least one rule."""
    rules = contract_rules() if rules is None else rules
    out = rules[0].fails
    for r in rules[1:]:
        out = out | r.fails
    return out


def rejection_reason(rules: list[Rule] | None = None) -> Column:
    """Every failed label, in rule order, joined by '; ' ('' when the row passes)."""
    rules = contract_rules() if rules is None else rules
    return F.concat_ws(C.REASON_SEPARATOR, *[F.when(r.fails, F.lit(r.label)) for r in rules])
