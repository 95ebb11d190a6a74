"""Row-level cleaning: deduplication, sentinel handling, projections and filters.

Every operator here is a narrow transformation except ``dedup_by_key`` (one
aggregate with map-side combine) and ``exclude_rows`` (an anti-join whose
small side Spark may broadcast by its own size estimate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skysift.functions.columns import all_of, color_columns, is_number, is_present
from skysift.schema import BANDS, CLASSES, COLORS, ID_COLUMNS, SENTINEL


def select_features(df: DataFrame, label: str, features: Sequence[str] | None = None) -> DataFrame:
    """Keep the label and the named features; by default every other column in table order."""
    if features is None:
        features = [c for c in df.columns if c != label]
    return df.select(label, *features)


def drop_columns(df: DataFrame, cols: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Remove identifier, position and instrument columns."""
    return df.drop(*cols)


def filter_sentinel(df: DataFrame, cols: Sequence[str] = BANDS, sentinel: float = SENTINEL) -> DataFrame:
    """Keep rows whose listed columns all differ from the sentinel.

    SQL semantics: a NULL makes the comparison unknown, so the row is dropped;
    NaN differs from the sentinel, so the row stays.
    """
    return df.filter(all_of(F.col(c) != F.lit(sentinel) for c in cols))


def sentinel_to_null(df: DataFrame, cols: Sequence[str] = BANDS, sentinel: float = SENTINEL) -> DataFrame:
    """Turn sentinel cells into NULL and keep every row."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in cols})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL or NaN."""
    return df.filter(all_of(is_number(c) for c in cols))


def keep_present(df: DataFrame, cols: Sequence[str], sentinel: float = SENTINEL) -> DataFrame:
    """Keep rows whose listed columns are all real readings (not NULL, NaN or sentinel)."""
    return df.filter(all_of(is_present(c, sentinel) for c in cols))


def coerce_features(df: DataFrame, cols: Sequence[str], default: float = 0.0,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Cast features to double and replace NULL with ``default`` so every row can be scored."""
    return df.select(
        *keep,
        *[F.coalesce(F.col(c).cast("double"), F.lit(float(default))).alias(c) for c in cols],
    )


def filter_class(df: DataFrame, value: str, label: str = "class") -> DataFrame:
    """Rows whose label equals ``value`` exactly as stored."""
    return df.filter(F.col(label) == F.lit(value))


def labelled_rows(df: DataFrame, label: str = "class", classes: Sequence[str] = CLASSES) -> DataFrame:
    """Rows whose label is one of the known classes exactly as stored."""
    return df.filter(F.col(label).isin(list(classes)))


def add_color_indices(df: DataFrame, bands: Sequence[str] = BANDS,
                      names: Sequence[str] = COLORS) -> DataFrame:
    """Add differences of adjacent bands (u_g = u - g, ...), in one projection."""
    return df.withColumns(color_columns(list(bands), list(names)))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the first in ascending ``order_by``.

    Implemented as ``min(struct(order_by..., every other column))`` per key
    rather than a ``row_number`` window: the minimum is an aggregate with a
    partial (map-side) step, so a key that holds a large share of all rows is
    reduced inside every input task instead of being sorted by one task.
    Struct ordering puts NULL first and NaN above every number, and the
    trailing columns make the choice total, so the result never depends on
    input order or partitioning.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = order_by + rest
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    out = []
    for c in df.columns:
        if c in fields:
            out.append(F.col("_best")[f"f{fields.index(c)}"].alias(c))
        else:
            out.append(F.col(c))
    return best.select(*out)


def exclude_rows(df: DataFrame, other: DataFrame, id_col: str, other_col: str | None = None) -> DataFrame:
    """Left anti equi-join: rows of ``df`` whose id does not occur in ``other``.

    Only the id column of ``other`` is read, and it is de-duplicated first so
    that a spectrum listed many times costs one row on the build side.
    """
    other_col = other_col or id_col
    ids = other.select(F.col(other_col).alias("_id")).distinct()
    return df.join(ids, df[id_col] == ids["_id"], "left_anti")


def head_rows(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k: Spark keeps n rows per task)."""
    return df.orderBy(*order_by).limit(n)
