"""A filter of bounded size that keeps rows out of joins which cannot touch them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 22
PAGE = 32768


def _slot(columns) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS))


def key_filter(keys: DataFrame, *columns: str) -> Callable[..., Column]:
    """A test whether given columns equal those of any row of ``keys``; it may be true for others.

    Its bitmap has ``SLOTS`` bits, however many keys there are; the more of them, the less it
    filters.  A join must follow.
    """
    slot = _slot(columns)
    pages = keys.groupBy(F.floor(slot / PAGE).alias("page")).agg(F.bitmap_construct_agg(slot % PAGE).alias("bits"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for row in pages.collect():
        bits[row["page"] * PAGE // 8:(row["page"] + 1) * PAGE // 8] = np.frombuffer(row["bits"], np.uint8)

    @F.pandas_udf("boolean")
    def held(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return lambda *given: held(_slot(given))
