"""Catalogue profiles and label codes over the ``observations`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skysift.functions.columns import class_code_fixed, is_present
from skysift.operators import cleaning as C
from skysift.operators import features as X
from skysift.operators import profiling as P
from skysift.operators import sampling as S
from skysift.schema import BANDS_REDSHIFT6, SPECTRO8
from skysift.sources import tables

# Numeric columns used by the correlation profiles.
CORRELATION_COLUMNS = SPECTRO8 + ["alpha", "delta"]
PROFILE_COLUMNS = BANDS_REDSHIFT6


def catalog_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct objects and spectra, and how many spectra repeat."""
    return P.key_counts(tables.observations(spark, data_dir))


CATALOG_KEY_COUNTS_SQL = """
SELECT count(*) AS rows, count(DISTINCT obj_ID) AS distinct_objects,
       count(DISTINCT spec_obj_ID) AS distinct_spectra,
       (SELECT count(*) FROM (SELECT spec_obj_ID FROM observations GROUP BY 1 HAVING count(*) > 1)) AS repeated_spectra,
       count(*) - count(DISTINCT spec_obj_ID) AS surplus_rows
FROM observations
"""


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the eight model features."""
    return P.describe_columns(tables.observations(spark, data_dir), SPECTRO8)


def _describe_sql(cols) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN (CAST(CAST({c} AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(f"SELECT '{c}' AS feature, count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
                     f"min({v}) AS min, max({v}) AS max FROM observations")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_FEATURES_SQL = _describe_sql(SPECTRO8)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, type and non-missing counts of every column."""
    return P.column_profile(tables.observations(spark, data_dir))


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of the bands and redshift, with sentinel and wild-reading counts."""
    return P.column_bounds(tables.observations(spark, data_dir), PROFILE_COLUMNS)


def _bounds_sql(cols) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN (CAST({c} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c} END"
        parts.append(f"SELECT '{c}' AS feature, min({v}) AS min, max({v}) AS max, "
                     f"count_if({c} = -9999.0) AS n_sentinel, count_if({v} > 30.0) AS n_above_30 FROM observations")
    return "\nUNION ALL\n".join(parts)


COLUMN_BOUNDS_SQL = _bounds_sql(PROFILE_COLUMNS)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class value as stored, with shares."""
    return P.class_counts(tables.observations(spark, data_dir))


CLASS_COUNTS_SQL = """
SELECT class, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM observations GROUP BY class
"""


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL class values in byte order, numbered from 0."""
    return P.distinct_labels(tables.observations(spark, data_dir))


DISTINCT_LABELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY class COLLATE C) - 1 AS INTEGER) AS position, class
FROM (SELECT DISTINCT class FROM observations WHERE class IS NOT NULL)
"""


def balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode (largest or smallest class) and class: target size, ratio, copies, remainder."""
    return S.balance_plan(tables.observations(spark, data_dir))


BALANCE_PLAN_SQL = """
WITH c AS (SELECT class, count(*) AS n FROM observations WHERE class IN ('GALAXY', 'STAR', 'QSO') GROUP BY class),
t AS (SELECT 'max' AS mode, max(n) AS target FROM c UNION ALL SELECT 'min', min(n) FROM c)
SELECT mode, class, n, target, target / n AS ratio, CAST(floor(target / n) AS BIGINT) AS copies,
       target - CAST(floor(target / n) AS BIGINT) * n AS remainder
FROM c, t
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r of ten numeric features, every ordered pair."""
    return P.correlation_matrix(tables.observations(spark, data_dir), CORRELATION_COLUMNS)


def _present_sql(c: str) -> str:
    return f"CASE WHEN (CAST(CAST({c} AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) OR CAST({c} AS DOUBLE) = -9999.0 THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _corr_sql(cols) -> str:
    sel = ", ".join(f"{_present_sql(c)} AS {c}" for c in cols)
    parts = []
    for a in cols:
        for b in cols:
            r = (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
                 + ("1.0" if a == b else f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))))")
                 + " END")
            parts.append(f"SELECT '{a}' AS x, '{b}' AS y, regr_count({b}, {a}) AS n, {r} AS r FROM v")
    return f"WITH v AS (SELECT {sel} FROM observations)\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql(CORRELATION_COLUMNS)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of ten features with the fixed class code, in ascending order."""
    return P.target_correlation(tables.observations(spark, data_dir), CORRELATION_COLUMNS, class_code_fixed("class"))


def _target_sql(cols) -> str:
    sel = ", ".join(f"{_present_sql(c)} AS {c}" for c in cols)
    code = "CAST(CASE WHEN class = 'GALAXY' THEN 0 WHEN class = 'STAR' THEN 1 ELSE 2 END AS DOUBLE)"
    parts = []
    for a in cols:
        r = (f"CASE WHEN regr_count(code, {a}) >= 2 AND regr_sxx(code, {a}) > 0 AND regr_syy(code, {a}) > 0 THEN "
             f"greatest(-1.0, least(1.0, regr_sxy(code, {a}) / sqrt(regr_sxx(code, {a}) * regr_syy(code, {a})))) END")
        parts.append(f"SELECT '{a}' AS feature, {r} AS r FROM v")
    return (f"WITH v AS (SELECT {code} AS code, {sel} FROM observations), s AS (\n" + "\nUNION ALL\n".join(parts)
            + ")\nSELECT feature, r, CAST(row_number() OVER (ORDER BY r ASC NULLS LAST, feature) AS INTEGER) AS rank FROM s")


TARGET_CORRELATION_SQL = _target_sql(CORRELATION_COLUMNS)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class densities of the bands and redshift over 100 shared bins."""
    labelled = C.labelled_rows(tables.observations(spark, data_dir))
    return P.class_histogram(labelled, PROFILE_COLUMNS)


def _hist_sql(cols) -> str:
    parts = []
    for c in cols:
        parts.append(f"SELECT class, '{c}' AS feature, {_present_sql(c)} AS value FROM lab")
    return f"""
WITH lab AS (SELECT * FROM observations WHERE class IN ('GALAXY', 'STAR', 'QSO')),
lv AS (SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE value IS NOT NULL),
b AS (SELECT feature, min(value) AS lo, max(value) AS hi,
             CASE WHEN max(value) > min(value) THEN (max(value) - min(value)) / 100 ELSE 1.0 END AS width
      FROM lv GROUP BY feature),
cn AS (SELECT feature, class, count(*) AS class_n FROM lv GROUP BY feature, class),
binned AS (SELECT lv.feature, lv.class,
             least(CAST(CASE WHEN b.hi > b.lo THEN floor((value - b.lo) / (b.hi - b.lo) * 100) ELSE 0 END AS INTEGER), 99) AS bin
           FROM lv JOIN b USING (feature)),
cnt AS (SELECT feature, class, bin, count(*) AS count FROM binned GROUP BY ALL),
grid AS (SELECT cn.feature, cn.class, class_n, lo, width, CAST(g.bin AS INTEGER) AS bin
         FROM cn JOIN b USING (feature), range(100) g(bin))
SELECT grid.feature, grid.class, grid.bin, lo + grid.bin * width AS lower, lo + (grid.bin + 1) * width AS upper,
       coalesce(cnt.count, 0) AS count, coalesce(cnt.count, 0) / (class_n * width) AS density
FROM grid LEFT JOIN cnt ON grid.feature = cnt.feature AND grid.class = cnt.class AND grid.bin = cnt.bin
"""


CLASS_HISTOGRAM_SQL = _hist_sql(PROFILE_COLUMNS)


def class_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class Gaussian kernel densities of the bands and redshift on a 200-point grid."""
    labelled = C.labelled_rows(tables.observations(spark, data_dir))
    return P.class_kde(labelled, PROFILE_COLUMNS)


def _kde_sql(cols) -> str:
    parts = [f"SELECT class, '{c}' AS feature, {_present_sql(c)} AS value FROM lab" for c in cols]
    return f"""
WITH lab AS (SELECT * FROM observations WHERE class IN ('GALAXY', 'STAR', 'QSO')),
lv AS (SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE value IS NOT NULL),
b AS (SELECT feature, min(value) AS lo, max(value) AS hi, count(*) AS big_n FROM lv GROUP BY feature),
s AS (SELECT feature, class, count(*) AS n_c, stddev_samp(value) AS s_c FROM lv GROUP BY feature, class
      HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT s.*, b.lo, b.hi, b.big_n, s_c * pow(n_c, -0.2) AS h, CAST(j.j AS INTEGER) AS j,
             b.lo + j.j * (b.hi - b.lo) / 199 AS x
      FROM s JOIN b USING (feature), range(200) j(j))
SELECT g.feature, g.class, g.j, g.x,
       n_c / big_n * sum(exp(-0.5 * ((g.x - lv.value) / h) * ((g.x - lv.value) / h)) / sqrt(2 * pi())) / (n_c * h) AS density
FROM g JOIN lv ON g.feature = lv.feature AND g.class = lv.class
GROUP BY g.feature, g.class, g.j, g.x, n_c, big_n, h
"""


CLASS_KDE_SQL = _kde_sql(PROFILE_COLUMNS)


def feature_pair_sample(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """Class-tagged value pairs of six features for a seeded sample of n eligible rows."""
    labelled = C.labelled_rows(tables.observations(spark, data_dir))
    eligible = labelled.filter(_all_present(PROFILE_COLUMNS))
    sample = S.sample_n(eligible.select("class", *PROFILE_COLUMNS, "spec_obj_ID"), n, seed)
    numbered = sample.withColumn("sample_row", (F.row_number().over(Window.orderBy("spec_obj_ID", *PROFILE_COLUMNS)) - 1).cast("int"))
    return P.feature_pairs(numbered, PROFILE_COLUMNS)


def _all_present(cols):
    out = None
    for c in cols:
        out = is_present(c) if out is None else out & is_present(c)
    return out


def encode_labels_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed class code per row: GALAXY 0, STAR 1, anything else 2."""
    obs = tables.observations(spark, data_dir).select("spec_obj_ID", "class")
    return X.encode_labels_fixed(obs)


ENCODE_LABELS_FIXED_SQL = """
SELECT spec_obj_ID, class, CAST(CASE WHEN class = 'GALAXY' THEN 0 WHEN class = 'STAR' THEN 1 ELSE 2 END AS INTEGER) AS label
FROM observations
"""


def encode_labels_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct class values coded in sorted order, with their counts."""
    return X.label_table_alphabetical(tables.observations(spark, data_dir))


ENCODE_LABELS_ALPHABETICAL_SQL = """
SELECT class, CAST(row_number() OVER (ORDER BY class COLLATE C) - 1 AS INTEGER) AS label_index, n
FROM (SELECT class, count(*) AS n FROM observations WHERE class IS NOT NULL GROUP BY class)
"""


def encode_labels_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct class values coded by descending frequency, ties in sorted order."""
    return X.label_table_frequency(tables.observations(spark, data_dir))


ENCODE_LABELS_FREQUENCY_SQL = """
SELECT class, n, CAST(row_number() OVER (ORDER BY n DESC, class COLLATE C) - 1 AS INTEGER) AS label_index
FROM (SELECT class, count(*) AS n FROM observations WHERE class IS NOT NULL GROUP BY class)
"""


def _fit_rows(obs: DataFrame) -> DataFrame:
    return C.drop_missing(C.labelled_rows(obs), SPECTRO8)


def standardize_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features of the usable labelled rows, scaled by their mean and sample deviation."""
    fit = _fit_rows(tables.observations(spark, data_dir)).select("spec_obj_ID", "class", *SPECTRO8)
    return X.standardize_sample(fit, fit, SPECTRO8)


def _scale_sql(fit_where: str, apply_where: str, dev: str) -> str:
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, {dev}(CAST({c} AS DOUBLE)) AS s_{c}" for c in SPECTRO8)
    cols = ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in SPECTRO8)
    return f"""
WITH st AS (SELECT {stats} FROM observations WHERE {fit_where})
SELECT spec_obj_ID, class, {cols} FROM observations, st WHERE {apply_where}
"""


_NUMBERS = " AND ".join(f"{c} IS NOT NULL AND NOT (CAST(CAST({c} AS DOUBLE) AS VARCHAR) IN ('nan', '-nan'))" for c in SPECTRO8)
_LABELLED = "class IN ('GALAXY', 'STAR', 'QSO')"
STANDARDIZE_SAMPLE_SQL = _scale_sql(f"{_LABELLED} AND {_NUMBERS}", f"{_LABELLED} AND {_NUMBERS}", "stddev_samp")


def standardize_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row's eight features, scaled by the labelled rows' mean and population deviation."""
    obs = tables.observations(spark, data_dir)
    fit = _fit_rows(obs)
    rows = C.drop_missing(obs, SPECTRO8).select("spec_obj_ID", "class", *SPECTRO8)
    return X.standardize_population(fit, rows, SPECTRO8)


STANDARDIZE_POPULATION_SQL = _scale_sql(f"{_LABELLED} AND {_NUMBERS}", _NUMBERS, "stddev_pop")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features of every row packed into an ordered array, or a reason why not."""
    obs = tables.observations(spark, data_dir)
    return X.assemble_array(obs, SPECTRO8).select("spec_obj_ID", "features", "error")


def _assemble_sql() -> str:
    reason = " ".join(f"WHEN {c} IS NULL OR (CAST(CAST({c} AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN 'missing:{c}'" for c in SPECTRO8)
    arr = ", ".join(f"CAST({c} AS DOUBLE)" for c in SPECTRO8)
    return f"""
SELECT spec_obj_ID, CASE WHEN err IS NULL THEN [{arr}] END AS features, err AS error
FROM (SELECT *, CASE {reason} END AS err FROM observations)
"""


ASSEMBLE_FEATURES_SQL = _assemble_sql()

