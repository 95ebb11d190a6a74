"""Validation of raw catalogue rows and the curated one-row-per-spectrum table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.functions.columns import is_finite_number
from skysift.operators.cleaning import dedup_by_key
from skysift.schema import BANDS, CLASSES, SENTINEL, TIE_BREAK


def normalised_class(label: str = "class") -> Column:
    """The class trimmed of white space (Unicode white space included) and upper-cased."""
    return F.upper(F.regexp_replace(F.col(label), r"(?U)^\s+|\s+$", ""))


def quarantine_reason(features: Sequence[str] = (*BANDS, "redshift"), label: str = "class",
                      classes: Sequence[str] = CLASSES, sentinel: float = SENTINEL) -> Column:
    """NULL for a valid row, else the first failed check: ``bad:<column>`` for a feature
    that is NULL, NaN, infinite or the sentinel, then ``bad:class`` for an unknown class."""
    expr = None
    for c in features:
        bad = ~(is_finite_number(c) & (F.col(c) != F.lit(sentinel)))
        expr = F.when(bad, F.lit(f"bad:{c}")) if expr is None else expr.when(bad, F.lit(f"bad:{c}"))
    bad_class = ~F.coalesce(normalised_class(label).isin(list(classes)), F.lit(False))
    return expr.when(bad_class, F.lit(f"bad:{label}")).otherwise(F.lit(None).cast("string"))


def curate(valid: DataFrame, key: str = "spec_obj_ID", label: str = "class") -> DataFrame:
    """Normalise the class and keep one row per spectrum, the first by (bands, redshift, class)."""
    norm = valid.withColumn(label, normalised_class(label))
    return dedup_by_key(norm, [key], TIE_BREAK)
