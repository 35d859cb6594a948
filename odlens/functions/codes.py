"""Column expressions over airport, state, carrier and fare-class codes.

All comparisons are binary (code-point) comparisons of the codes exactly as
written: no trimming or recasing, so ``' C'`` or ``'y'`` are codes of their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fare-class codes of each cabin; any other code (or null) has no cabin.
CABIN_CODES = {
    "Coach": ["X", "Y"],
    "First": ["F", "G"],
    "Business": ["C", "D"],
    "Unknown": ["U"],
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_lesser(a, b) -> Column:
    """Lesser of two codes, null when either is null (``least`` would skip nulls)."""
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def pair_greater(a, b) -> Column:
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def directional_key(a, b) -> Column:
    """``a-b``; null when either end is null."""
    return F.concat(_col(a), F.lit("-"), _col(b))


def non_directional_key(a, b) -> Column:
    """The two codes in ascending binary order joined by '-', so a-b and b-a agree."""
    return F.concat(pair_lesser(a, b), F.lit("-"), pair_greater(a, b))


def cabin(fare_class="FareClass") -> Column:
    """Cabin name of a fare-class code, or null for unmapped codes."""
    fc = _col(fare_class)
    expr = None
    for name, codes in CABIN_CODES.items():
        cond = fc.isin(*codes)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def break_flag(marker="Break", on_invalid: str = "error") -> Column:
    """Trip-break marker as 0/1: 'X' is 1 and null is 0.

    Any other text fails the job (``on_invalid="error"``) or becomes null
    (``on_invalid="null"``), so data-quality checks can count it instead.
    """
    m = _col(marker)
    flag = F.when(m.isNull(), F.lit(0)).when(m == "X", F.lit(1))
    if on_invalid == "error":
        return flag.otherwise(F.raise_error(
            F.concat(F.lit("invalid Break marker: "), m))).cast("int")
    return flag.cast("int")


def is_break(marker="Break") -> Column:
    """True when the leg ends a directional trip."""
    return F.coalesce(_col(marker) == "X", F.lit(False))
