"""Column names, feature sets, class names and the declared catalogue schema."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The three spectral classes of the catalogue, in the order used for
# probability vectors in reports.
CLASSES = ["GALAXY", "STAR", "QSO"]

# Missing-value marker used by the survey files for band magnitudes.
SENTINEL = -9999.0

BANDS = ["u", "g", "r", "i", "z"]
COLORS = ["u_g", "g_r", "r_i", "i_z"]

# Named feature sets.
BANDS5 = list(BANDS)
BANDS_REDSHIFT6 = BANDS + ["redshift"]
BANDS_COLORS9 = BANDS + COLORS
SPECTRO8 = BANDS + ["redshift", "plate", "MJD"]
FEATURE_SETS = {
    "bands5": BANDS5,
    "bands_redshift6": BANDS_REDSHIFT6,
    "bands_colors9": BANDS_COLORS9,
    "spectro8": SPECTRO8,
}

# Identifier, position and instrument columns that never act as features.
ID_COLUMNS = [
    "obj_ID", "alpha", "delta", "run_ID", "rerun_ID", "cam_col", "field_ID",
    "spec_obj_ID", "fiber_ID",
]

OBSERVATION_SCHEMA = StructType([
    StructField("obj_ID", LongType()),
    StructField("alpha", DoubleType()),
    StructField("delta", DoubleType()),
    StructField("u", DoubleType()),
    StructField("g", DoubleType()),
    StructField("r", DoubleType()),
    StructField("i", DoubleType()),
    StructField("z", DoubleType()),
    StructField("run_ID", IntegerType()),
    StructField("rerun_ID", IntegerType()),
    StructField("cam_col", IntegerType()),
    StructField("field_ID", IntegerType()),
    StructField("spec_obj_ID", LongType()),
    StructField("class", StringType()),
    StructField("redshift", DoubleType()),
    StructField("plate", IntegerType()),
    StructField("MJD", IntegerType()),
    StructField("fiber_ID", IntegerType()),
])
OBSERVATION_COLUMNS = OBSERVATION_SCHEMA.fieldNames()

# Tie-break order used wherever one row of a group must be chosen.
TIE_BREAK = BANDS + ["redshift", "class"]

# Broker topics of the online scoring service.
REQUEST_TOPIC = "galaxy-input"
REPLY_TOPIC = "galaxy-prediction"
