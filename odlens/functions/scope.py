"""User scope of a model run: which prepared tickets feed the market features.

Each option is optional and all given options are ANDed. Code lists match
exactly (binary, case matters) against either end of the ticket; ``match =
"regex"`` instead searches each pattern in the pair key, as a looser mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    states: tuple[str, ...] | None = None
    airports: tuple[str, ...] | None = None
    carriers: tuple[str, ...] | None = None
    distance_min: float | None = None
    distance_max: float | None = None
    roundtrip: bool | None = None
    match: str = "exact"

    def __post_init__(self):
        for name in ("states", "airports", "carriers"):
            v = getattr(self, name)
            if isinstance(v, str):
                object.__setattr__(self, name, (v,))
            elif v is not None:
                object.__setattr__(self, name, tuple(v))
        if self.roundtrip is not None and not isinstance(self.roundtrip, bool):
            raise TypeError("roundtrip must be True, False or None")
        if self.match not in ("exact", "regex"):
            raise ValueError("match must be 'exact' or 'regex'")


ALL = Scope()


def _any_pattern(column: str, patterns) -> Column:
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(F.col(column).rlike(p), F.lit(False))
    return cond


def _either_end(a: str, b: str, codes) -> Column:
    return F.coalesce(F.col(a).isin(*codes), F.lit(False)) | F.coalesce(F.col(b).isin(*codes), F.lit(False))


def state_condition(states, match: str = "exact") -> Column:
    if match == "regex":
        return _any_pattern("State_ndir", states)
    return _either_end("OriginState", "DestState", states)


def airport_condition(airports, match: str = "exact") -> Column:
    if match == "regex":
        return _any_pattern("OD_ndir", airports)
    return _either_end("Origin", "Dest", airports)


def carrier_condition(carriers, match: str = "exact") -> Column:
    if match == "regex":
        return _any_pattern("RPCarrier", carriers)
    return F.coalesce(F.col("RPCarrier").isin(*carriers), F.lit(False))


def distance_condition(distance_min=None, distance_max=None) -> Column:
    cond = F.lit(True)
    if distance_min is not None:
        cond = cond & F.coalesce(F.col("Distance") > F.lit(float(distance_min)), F.lit(False))
    if distance_max is not None:
        cond = cond & F.coalesce(F.col("Distance") < F.lit(float(distance_max)), F.lit(False))
    return cond


def roundtrip_condition(roundtrip: bool) -> Column:
    return F.coalesce(F.col("RoundTrip") == F.lit(1 if roundtrip else 0), F.lit(False))


def scope_condition(scope: Scope) -> Column:
    """One boolean predicate for the whole scope (true when no option is set)."""
    cond = F.lit(True)
    if scope.states:
        cond = cond & state_condition(scope.states, scope.match)
    if scope.airports:
        cond = cond & airport_condition(scope.airports, scope.match)
    if scope.carriers:
        cond = cond & carrier_condition(scope.carriers, scope.match)
    if scope.distance_min is not None or scope.distance_max is not None:
        cond = cond & distance_condition(scope.distance_min, scope.distance_max)
    if scope.roundtrip is not None:
        cond = cond & roundtrip_condition(scope.roundtrip)
    return cond


def apply_scope(prepared, scope: Scope | None):
    """Prepared tickets within the scope; an absent scope keeps everything."""
    if scope is None or scope == ALL:
        return prepared
    return prepared.where(scope_condition(scope))


def request_scope_condition(prefix: str = "") -> Column:
    """Scope predicate whose options come from columns of a joined request row.

    Used to evaluate many requests in one pass: ``states``, ``airports`` and
    ``carriers`` are arrays (null when unset), ``roundtrip`` a boolean and
    ``distance_min``/``distance_max`` numbers.
    """
    def c(name):
        return F.col(prefix + name)

    def listed(arr, value):
        return F.coalesce(F.array_contains(arr, value), F.lit(False))

    states = c("states").isNull() | listed(c("states"), F.col("OriginState")) \
        | listed(c("states"), F.col("DestState"))
    airports = c("airports").isNull() | listed(c("airports"), F.col("Origin")) \
        | listed(c("airports"), F.col("Dest"))
    carriers = c("carriers").isNull() | listed(c("carriers"), F.col("RPCarrier"))
    dmin = c("distance_min").isNull() | F.coalesce(F.col("Distance") > c("distance_min"), F.lit(False))
    dmax = c("distance_max").isNull() | F.coalesce(F.col("Distance") < c("distance_max"), F.lit(False))
    rt = c("roundtrip").isNull() | F.coalesce(
        F.col("RoundTrip") == F.when(c("roundtrip"), F.lit(1)).otherwise(F.lit(0)), F.lit(False))
    return states & airports & carriers & dmin & dmax & rt
