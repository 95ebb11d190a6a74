"""Catalogue cleaning jobs over the ``observations`` table.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.  The SQL
constants beside them state the same result over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.operators import cleaning as C
from skysift.operators import sampling as S
from skysift.schema import BANDS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, SPECTRO8, TIE_BREAK
from skysift.session import job_dir
from skysift.sources import tables
from skysift.sources.text import read_csv, write_csv

OBS_COLS_SQL = ", ".join(f'"{c}"' if c in ("class",) else c for c in OBSERVATION_COLUMNS)

# The order that picks one row among rows sharing a key.
ORDER_SQL = "u NULLS FIRST, g NULLS FIRST, r NULLS FIRST, i NULLS FIRST, z NULLS FIRST, redshift NULLS FIRST, class NULLS FIRST"
# The remaining columns, which make that order total.
REST_SQL = "alpha, delta, run_ID, rerun_ID, cam_col, field_ID, plate, MJD, fiber_ID"


def dedup_by_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole row per obj_ID: lowest spec_obj_ID, then the band/redshift/class order."""
    obs = tables.observations(spark, data_dir)
    return C.dedup_by_key(obs, ["obj_ID"], ["spec_obj_ID", *TIE_BREAK])


DEDUP_BY_OBJECT_SQL = f"""
SELECT {OBS_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY obj_ID ORDER BY spec_obj_ID, {ORDER_SQL}, {REST_SQL}) AS rn
  FROM observations) WHERE rn = 1
"""


def filter_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows whose bands hold the -9999.0 sentinel (or NULL); NaN rows stay."""
    return C.filter_sentinel(tables.observations(spark, data_dir), BANDS)


FILTER_SENTINEL_ROWS_SQL = """
SELECT * FROM observations
WHERE u <> -9999.0 AND g <> -9999.0 AND r <> -9999.0 AND i <> -9999.0 AND z <> -9999.0
"""


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band cells equal to the sentinel become NULL; every row is kept."""
    return C.sentinel_to_null(tables.observations(spark, data_dir), BANDS)


SENTINEL_TO_NULL_SQL = """
SELECT * REPLACE (nullif(u, -9999.0) AS u, nullif(g, -9999.0) AS g, nullif(r, -9999.0) AS r,
                  nullif(i, -9999.0) AS i, nullif(z, -9999.0) AS z)
FROM observations
"""


def drop_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """After sentinel_to_null, drop rows with a NULL or NaN among the six photometric features."""
    obs = C.sentinel_to_null(tables.observations(spark, data_dir), BANDS)
    return C.drop_missing(obs, BANDS + ["redshift"])


DROP_MISSING_FEATURES_SQL = """
SELECT * REPLACE (nullif(u, -9999.0) AS u, nullif(g, -9999.0) AS g, nullif(r, -9999.0) AS r,
                  nullif(i, -9999.0) AS i, nullif(z, -9999.0) AS z)
FROM observations
WHERE coalesce(NOT (CAST(nullif(u, -9999.0) AS VARCHAR) IN ('nan', '-nan')), false) AND coalesce(NOT (CAST(nullif(g, -9999.0) AS VARCHAR) IN ('nan', '-nan')), false)
  AND coalesce(NOT (CAST(nullif(r, -9999.0) AS VARCHAR) IN ('nan', '-nan')), false) AND coalesce(NOT (CAST(nullif(i, -9999.0) AS VARCHAR) IN ('nan', '-nan')), false)
  AND coalesce(NOT (CAST(nullif(z, -9999.0) AS VARCHAR) IN ('nan', '-nan')), false) AND coalesce(NOT (CAST(redshift AS VARCHAR) IN ('nan', '-nan')), false)
"""


def coerce_features_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model features as doubles with NULL replaced by 0.0."""
    return C.coerce_features(tables.observations(spark, data_dir), SPECTRO8, keep=["spec_obj_ID"])


COERCE_FEATURES_DEFAULT_SQL = """
SELECT spec_obj_ID, coalesce(u, 0.0) AS u, coalesce(g, 0.0) AS g, coalesce(r, 0.0) AS r,
       coalesce(i, 0.0) AS i, coalesce(z, 0.0) AS z, coalesce(redshift, 0.0) AS redshift,
       coalesce(CAST(plate AS DOUBLE), 0.0) AS plate, coalesce(CAST(MJD AS DOUBLE), 0.0) AS MJD
FROM observations
"""


def color_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four colour indices u_g, g_r, r_i, i_z of every row."""
    obs = tables.observations(spark, data_dir).select("spec_obj_ID", "class", *BANDS)
    return C.add_color_indices(obs)


COLOR_INDICES_SQL = """
SELECT spec_obj_ID, class, u, g, r, i, z, u - g AS u_g, g - r AS g_r, r - i AS r_i, i - z AS i_z
FROM observations
"""


def stable_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with a unique id that depends only on its content and repeat number."""
    return S.stable_row_ids(tables.observations(spark, data_dir))


def exclude_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows whose spectrum is not in the held-out scoring set."""
    obs = tables.observations(spark, data_dir)
    scores = tables.model_scores(spark, data_dir)
    return C.exclude_rows(obs, scores, "spec_obj_ID")


EXCLUDE_HELD_OUT_SQL = """
SELECT * FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM model_scores m WHERE m.spec_obj_ID = o.spec_obj_ID)
"""


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the eight features, identifier columns dropped, in table order."""
    return C.select_features(C.drop_columns(tables.observations(spark, data_dir)), "class", SPECTRO8)


FEATURE_PROJECTION_SQL = "SELECT class, u, g, r, i, z, redshift, plate, MJD FROM observations"


def catalog_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue as CSV with a header (replacing earlier output) and read it back
    under the declared schema."""
    path = job_dir(spark, "catalog_csv-" + tables.input_tag(spark, data_dir, "observations"))
    write_csv(tables.observations(spark, data_dir), path, mode="overwrite")
    return read_csv(spark, path, schema=OBSERVATION_SCHEMA)


CATALOG_CSV_ROUNDTRIP_SQL = "SELECT * FROM observations"


def first_rows_by_key(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n rows with the lowest spec_obj_ID, ties by the band/redshift/class order."""
    obs = tables.observations(spark, data_dir)
    return C.head_rows(obs, n, ["spec_obj_ID", *TIE_BREAK])


FIRST_ROWS_BY_KEY_SQL = f"""
SELECT * FROM observations ORDER BY spec_obj_ID, {ORDER_SQL} LIMIT 10
"""


def filter_class(spark: SparkSession, data_dir: str, value: str = "QSO") -> DataFrame:
    """Rows of one class, compared exactly as stored."""
    return C.filter_class(tables.observations(spark, data_dir), value)


FILTER_CLASS_SQL = "SELECT * FROM observations WHERE class = 'QSO'"


def clean_photometric(obs: DataFrame) -> DataFrame:
    """One row per object, then rows with a sentinel or NULL band dropped (in that order)."""
    deduped = C.dedup_by_key(obs, ["obj_ID"], ["spec_obj_ID", *TIE_BREAK])
    return C.filter_sentinel(deduped, BANDS)


def photometric_clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects per class after cleaning, with their mean colour indices."""
    clean = C.add_color_indices(clean_photometric(tables.observations(spark, data_dir)))
    return clean.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("u_g", "g_r", "r_i", "i_z")],
    )


PHOTOMETRIC_CLEAN_SUMMARY_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY obj_ID ORDER BY spec_obj_ID, {ORDER_SQL}, {REST_SQL}) AS rn
    FROM observations) WHERE rn = 1),
c AS (SELECT * FROM d WHERE u <> -9999.0 AND g <> -9999.0 AND r <> -9999.0 AND i <> -9999.0 AND z <> -9999.0)
SELECT class, count(*) AS n, avg(u - g) AS mean_u_g, avg(g - r) AS mean_g_r,
       avg(r - i) AS mean_r_i, avg(i - z) AS mean_i_z
FROM c GROUP BY class
"""


def catalog_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw rows under the declared schema, quarantine bad ones with a reason and
    write one curated row per spectrum; returns the curated table as written.

    Checks in column order: each band and redshift must be a finite number
    other than the sentinel, and the class, trimmed and upper-cased, one of
    the three classes.  Both outputs are overwritten, so a rerun replaces them.
    """
    from skysift.operators.ingest import curate, quarantine_reason

    out_dir = out_dir or job_dir(spark, "catalog_ingest-" + tables.input_tag(spark, data_dir, "observations"))
    raw = tables.observations(spark, data_dir)
    checked = raw.withColumn("reason", quarantine_reason())
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    curated = curate(checked.filter(F.col("reason").isNull()).drop("reason"))
    curated.write.mode("overwrite").parquet(f"{out_dir}/curated")
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{out_dir}/curated")


CATALOG_INGEST_SQL = f"""
WITH v AS (
  SELECT * REPLACE (upper(trim(class)) AS class) FROM observations
  WHERE (CAST(u AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND u <> -9999.0 AND (CAST(g AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND g <> -9999.0 AND (CAST(r AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND r <> -9999.0
    AND (CAST(i AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND i <> -9999.0 AND (CAST(z AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND z <> -9999.0
    AND (CAST(redshift AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')) AND redshift <> -9999.0
    AND upper(trim(class)) IN ('GALAXY', 'STAR', 'QSO'))
SELECT {OBS_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY spec_obj_ID ORDER BY {ORDER_SQL}, obj_ID, alpha, delta, run_ID, rerun_ID, cam_col, field_ID, plate, MJD, fiber_ID) AS rn
  FROM v) WHERE rn = 1
"""

