"""Jobs over repeated observations: how far they disagree, and one best estimate per object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skysift.functions.columns import is_finite_number
from skysift.operators.ingest import normalised_class
from skysift.operators.ordered import running_sums
from skysift.plans.catalog import CATALOG_INGEST_SQL, catalog_ingest
from skysift.schema import BANDS_REDSHIFT6, CLASSES, SENTINEL
from skysift.sources import tables

# Objects with more rows than this get their medians from bucketed running counts.
LARGE_OBJECT = 100_000


def object_repeat_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects with several spectra: their number, the classes named and the range of each reading."""
    name = normalised_class()
    spectra = tables.observations(spark, data_dir).groupBy("obj_ID", "spec_obj_ID")  # a hot object's rows are combined here first
    partial = spectra.agg(F.collect_set(F.when(name.isin(CLASSES), name)).alias("names"), *[
        f(F.when(is_finite_number(c) & (F.col(c) != SENTINEL), F.col(c))).alias(f"{c}_{side}")
        for c in BANDS_REDSHIFT6 for side, f in (("low", F.min), ("high", F.max))])
    named = [F.max(F.array_contains("names", c).cast("int")) for c in CLASSES]
    out = partial.groupBy("obj_ID").agg(F.count("*").alias("spectra"), sum(named[1:], named[0]).cast("long").alias("classes"), *[
        (F.max(f"{c}_high") - F.min(f"{c}_low")).alias(f"{c}_spread") for c in BANDS_REDSHIFT6])
    return out.where("spectra > 1")


OBJECT_REPEAT_SPREAD_SQL = """
SELECT obj_ID, count(DISTINCT spec_obj_ID) AS spectra,
       count(DISTINCT CASE WHEN upper(trim(class)) IN ('GALAXY', 'STAR', 'QSO') THEN upper(trim(class)) END) AS classes, """ + ", ".join(
    f"max({v}) - min({v}) AS {c}_spread" for c in BANDS_REDSHIFT6 for v in [
        f"CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND {c} <> -9999.0 THEN {c} END"]) + """
FROM observations GROUP BY obj_ID HAVING count(DISTINCT spec_obj_ID) > 1
"""


def exact_medians(df: DataFrame, key: str, cols: Sequence[str], large: int = LARGE_OBJECT) -> DataFrame:
    """One row per key with its number of rows (``rows``) and the exact median of each column.

    Keys with up to ``large`` rows are aggregated as they are.  The values of larger ones are counted and summed
    up in buckets, so that no task holds such a key's values.
    """
    cols = list(cols)
    sizes = df.groupBy(key).agg(F.count("*").alias("rows"))
    big = F.broadcast(sizes.where(F.col("rows") > large))  # at most one key per ``large`` rows
    small = df.join(big, key, "left_anti").groupBy(key).agg(F.count("*").alias("rows"), *[F.median(c).alias(c) for c in cols])
    steps = df.join(big, key).unpivot([key, "rows"], cols, "name", "value").groupBy(key, "rows", "name", "value").agg(F.count("*").alias("n"))
    risen = running_sums(steps, [key, "name"], "value", ["n"], descending=False)
    upto, before = F.col("cum_n"), F.col("cum_n") - F.col("n")
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1  # places of the middle values
    middle = risen.groupBy(key, "rows", "name").agg(((F.max(F.when((before < low) & (low <= upto), F.col("value")))
                                                      + F.max(F.when((before < high) & (high <= upto), F.col("value")))) / 2).alias("median"))
    wide = middle.groupBy(key, "rows").agg(*[F.max(F.when(F.col("name") == c, F.col("median"))).alias(c) for c in cols])
    return small.unionByName(wide)


def object_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One best-estimate row per object: medians of its valid spectra and the class that most of them name."""
    rows = catalog_ingest(spark, data_dir)
    votes = rows.groupBy("obj_ID", "class").agg(F.count("*").alias("n")).groupBy("obj_ID").agg(
        F.max("n").alias("class_votes"), F.collect_list(F.struct("n", "class")).alias("all"))
    top = F.filter("all", lambda v: v["n"] == F.col("class_votes"))
    votes = votes.select("obj_ID", F.when(F.size(top) == 1, F.get(top, F.lit(0))["class"]).alias("class"), "class_votes")
    return exact_medians(rows, "obj_ID", BANDS_REDSHIFT6).join(votes, "obj_ID").select(
        "obj_ID", F.col("rows").alias("spectra"), "class", "class_votes", *BANDS_REDSHIFT6)


OBJECT_CONSENSUS_SQL = f"""
WITH c AS ({CATALOG_INGEST_SQL}),
v AS (SELECT obj_ID, class, count(*) AS n FROM c GROUP BY ALL),
t AS (SELECT obj_ID, max(n) AS class_votes FROM v GROUP BY obj_ID),
w AS (SELECT obj_ID, class_votes, CASE WHEN count(*) = 1 THEN min(class) END AS class
      FROM v JOIN t USING (obj_ID) WHERE n = class_votes GROUP BY ALL)
SELECT obj_ID, count(*) AS spectra, any_value(w.class) AS class, any_value(w.class_votes) AS class_votes,
       {', '.join(f'median(c.{c}) AS {c}' for c in BANDS_REDSHIFT6)}
FROM c JOIN w USING (obj_ID) GROUP BY obj_ID
"""
