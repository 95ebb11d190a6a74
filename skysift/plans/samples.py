"""Seeded samples, balancing and splits of the labelled catalogue.

Their row choice is random by design, so they have no SQL statement; the
tests check sizes, disjointness, determinism and independence from
partitioning instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skysift.operators import cleaning as C
from skysift.operators import sampling as S
from skysift.sources import tables

SEED = 42


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.labelled_rows(tables.observations(spark, data_dir))


def sample_rows_exact(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) catalogue rows without replacement."""
    return S.sample_n(tables.observations(spark, data_dir), n, seed)


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every catalogue row with its position in a seeded random permutation."""
    return S.shuffle_rows(tables.observations(spark, data_dir), seed)


def undersample_fractions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Labelled rows kept with probability STAR 0.9, GALAXY 0.31, QSO 1."""
    return S.undersample_fractions(_labelled(spark, data_dir), {"STAR": 0.9, "GALAXY": 0.31, "QSO": 1.0}, seed)


def downsample_to_minority(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every class cut to exactly the smallest class's size."""
    return S.downsample_to_minority(_labelled(spark, data_dir), seed=seed)


def oversample_bootstrap(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every class resampled with replacement to about the largest class's size."""
    return S.oversample_bootstrap(_labelled(spark, data_dir), seed=seed)


def oversample_replicate(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Whole copies of each smaller class plus a random top-up; originals all kept."""
    return S.oversample_replicate(_labelled(spark, data_dir), seed=seed)


def random_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Labelled rows assigned independently to train (0.8) or test (0.2)."""
    return S.random_split(_labelled(spark, data_dir), (0.8, 0.2), seed)


def exact_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Exactly ceil(0.33 n) labelled rows in test."""
    return S.exact_split(_labelled(spark, data_dir), 0.33, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Exactly ceil(0.2 n) test rows with each class's share preserved."""
    return S.stratified_split(_labelled(spark, data_dir), test_size=0.2, seed=seed)


def balanced_holdout(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """About 3,500 test rows per class; the rest trains."""
    return S.balanced_holdout(_labelled(spark, data_dir), per_class=3500, seed=seed)
