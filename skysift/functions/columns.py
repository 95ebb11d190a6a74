"""Reusable column expressions.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skysift.schema import BANDS, COLORS, SENTINEL

_TWO_53 = float(2 ** 53)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def is_present(c, sentinel: float = SENTINEL) -> Column:
    """True when the value is a real reading: not NULL, not NaN, not the sentinel."""
    c = col_of(c)
    return is_number(c) & (c != F.lit(sentinel))


def is_finite_number(c) -> Column:
    c = col_of(c)
    return is_number(c) & (F.abs(c) != F.lit(float("inf")))


def all_of(conds) -> Column:
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def color_columns(bands=BANDS, names=COLORS) -> dict[str, Column]:
    """Colour indices: differences of adjacent band magnitudes (u - g, g - r, ...)."""
    return {
        name: F.col(a) - F.col(b)
        for name, a, b in zip(names, bands[:-1], bands[1:])
    }


def class_code_fixed(label: str = "class", mapping=None, default: int = 2) -> Column:
    """Fixed class code: GALAXY 0, STAR 1, any other value (NULL too) ``default``."""
    mapping = mapping or {"GALAXY": 0, "STAR": 1}
    expr = None
    for value, code in mapping.items():
        cond = F.col(label) == F.lit(value)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)).cast("int")


def seeded_uniform(purpose: str, seed: int, *cols) -> Column:
    """A reproducible uniform number in [0, 1) per row.

    It is a 64-bit hash of a purpose string, the seed and the given key
    columns, so it depends only on row content and never on partitioning
    or input order.  Each operator uses its own purpose string, so that a
    sample and a later split of the same rows are not correlated.
    """
    h = F.xxhash64(F.lit(purpose), F.lit(int(seed)), *[col_of(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def _poisson_small(u: Column, rate: Column) -> Column:
    """Poisson(rate) by inverting the CDF at ``u``; exact for rates up to ~100.

    The CDF is accumulated with ``aggregate`` over ``sequence(1, K)`` where
    K = rate + 12 sqrt(rate) + 25 leaves a tail far below double precision.
    """
    upper = (rate + F.lit(12.0) * F.sqrt(rate) + F.lit(25.0)).cast("int")
    start = F.struct(
        F.lit(0).alias("k"), F.exp(-rate).alias("p"), F.exp(-rate).alias("cdf")
    )

    def step(acc, j):
        nxt = acc["p"] * rate / j.cast("double")
        return F.when(u < acc["cdf"], acc).otherwise(
            F.struct(j.alias("k"), nxt.alias("p"), (acc["cdf"] + nxt).alias("cdf"))
        )

    return F.aggregate(F.sequence(F.lit(1), upper), start, step, lambda acc: acc["k"])


def poisson_count(u: Column, rate, part_rate: float = 64.0) -> Column:
    """A Poisson(rate) variate drawn from the uniform ``u``, as one JVM expression.

    A large rate is split into m = ceil(rate / 64) equal parts, each drawn by
    CDF inversion from its own uniform (a hash of ``u`` and the part number),
    and summed: the sum of independent Poisson variates is Poisson, and every
    part stays clear of ``exp(-rate)`` underflow.  A rate of 0 gives 0.
    """
    rate = F.lit(float(rate)) if not isinstance(rate, Column) else rate.cast("double")
    parts = F.greatest(F.lit(1), F.ceil(rate / F.lit(part_rate)).cast("int"))
    each = rate / parts.cast("double")

    def draw(j):
        uj = F.shiftrightunsigned(F.xxhash64(u, j), 11).cast("double") / F.lit(_TWO_53)
        return _poisson_small(uj, each)

    total = F.aggregate(
        F.sequence(F.lit(1), parts), F.lit(0).cast("long"),
        lambda acc, j: acc + draw(j).cast("long"),
    )
    return F.when(rate <= F.lit(0.0), F.lit(0).cast("long")).otherwise(total)
