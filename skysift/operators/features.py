"""Label codes, scaling and feature packing as DataFrame expressions.

Fitted statistics (code tables, means and deviations) are tiny aggregates;
they are attached to the data with a broadcast join on a constant key, so the
big table is never shuffled to apply them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skysift.functions.columns import class_code_fixed, is_number


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row (broadcast, no shuffle of ``df``)."""
    return df.withColumn("_one", F.lit(0)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(0))), "_one").drop("_one")


def encode_labels_fixed(df: DataFrame, label: str = "class", mapping: dict | None = None,
                        default: int = 2, out: str = "label") -> DataFrame:
    """Code the label by a fixed table; every other value, NULL included, gets ``default``."""
    return df.withColumn(out, class_code_fixed(label, mapping, default))


def label_table_alphabetical(df: DataFrame, label: str = "class") -> DataFrame:
    """Distinct non-NULL values coded 0..K-1 in ascending UTF-8 byte order, with counts."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(label, (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("label_index"), "n")


def label_table_frequency(df: DataFrame, label: str = "class") -> DataFrame:
    """Distinct non-NULL values coded by descending count, ties in ascending byte order."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.col(label))
    return counts.select(label, "n", (F.row_number().over(order) - 1).cast("int").alias("label_index"))


def decode_labels(df: DataFrame, dictionary: DataFrame, code_col: str, out: str,
                  key: Sequence[str] = ("model_tag",), index_col: str = "label_index",
                  name_col: str = "class_name") -> DataFrame:
    """Replace a numeric code by its name from a (key, index, name) dictionary.

    Codes are compared as whole numbers; a code with no entry gives NULL.  The
    dictionary has one row per model and class, so it is broadcast.
    """
    key = list(key)
    d = dictionary.select(*[F.col(k).alias(f"_d_{k}") for k in key],
                          F.col(index_col).cast("double").alias("_d_idx"), F.col(name_col).alias(out))
    cond = None
    for k in key:
        c = df[k] == d[f"_d_{k}"]
        cond = c if cond is None else cond & c
    c = df[code_col].cast("double") == d["_d_idx"]
    cond = c if cond is None else cond & c
    return df.join(F.broadcast(d), cond, "left").drop(*[f"_d_{k}" for k in key], "_d_idx")


def fit_scaler(fit: DataFrame, cols: Sequence[str], sample: bool = True) -> DataFrame:
    """One row of per-column means and standard deviations (divisor n-1 or n)."""
    dev = F.stddev_samp if sample else F.stddev_pop
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"_mean_{c}"), dev(F.col(c).cast("double")).alias(f"_sd_{c}")]
    return fit.agg(*aggs)


def apply_scaler(df: DataFrame, stats: DataFrame, cols: Sequence[str], zero_for_constant: bool = True) -> DataFrame:
    """``(x - mean) / sd``; a zero deviation gives 0.0, or divides by 1 when
    ``zero_for_constant`` is false."""
    joined = attach(df, stats)
    exprs = {}
    for c in cols:
        sd, mean, x = F.col(f"_sd_{c}"), F.col(f"_mean_{c}"), F.col(c).cast("double")
        if zero_for_constant:
            exprs[c] = F.when(sd == 0, F.lit(0.0)).otherwise((x - mean) / sd)
        else:
            exprs[c] = (x - mean) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    out = joined.withColumns(exprs)
    return out.drop(*[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def standardize_sample(fit: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale by the fit rows' mean and sample deviation; a constant column becomes 0."""
    return apply_scaler(df, fit_scaler(fit, cols, sample=True), cols, zero_for_constant=True)


def standardize_population(fit: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale by the fit rows' mean and population deviation; a constant column becomes 0."""
    return apply_scaler(df, fit_scaler(fit, cols, sample=False), cols, zero_for_constant=True)


def missing_reason(cols: Sequence[str]) -> Column:
    """``missing:<first column>`` that is NULL or NaN, in column order; NULL if none."""
    expr = None
    for c in cols:
        bad = ~is_number(c)
        expr = F.when(bad, F.lit(f"missing:{c}")) if expr is None else expr.when(bad, F.lit(f"missing:{c}"))
    return expr.otherwise(F.lit(None).cast("string"))


def assemble_array(df: DataFrame, cols: Sequence[str], out: str = "features", error: str = "error") -> DataFrame:
    """Pack ordered columns into ``array<double>``; rows with a missing value get NULL and a reason."""
    reason = missing_reason(cols)
    packed = F.array(*[F.col(c).cast("double") for c in cols])
    return df.withColumn(error, reason).withColumn(out, F.when(F.col(error).isNull(), packed))
