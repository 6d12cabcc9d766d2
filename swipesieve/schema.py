"""Column names and file schemas for card transactions, shared by all jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "transaction_id"
LABEL = "class_label"
VERDICT = "fraud"

PCA_FEATURES = tuple(f"v{i}" for i in range(1, 29))
FEATURES = ("time_s", *PCA_FEATURES, "amount")
CATEGORICAL_COLUMNS = ("entry_mode", "merchant_category", "card_present")
PROFILE_ATTRIBUTES = ("card_tier", "home_region", "credit_limit")

# Ordering columns for deduplicating each feed: the row with the highest values takes precedence.
UPDATE_ORDER = ("batch_no", "arrived_at", "update_id")
VERDICT_ORDER = ("labeled_at", "label_id")
LANDING_ORDER = ("landed_at", "file_id", "line_no")

# Maps CSV and JSON field names, in file order, to table column names.
FIELD_TO_COLUMN = {
    "Time": "time_s",
    **{feature.upper(): feature for feature in PCA_FEATURES},
    "Amount": "amount",
    "Class": LABEL,
}
COLUMN_TO_FIELD = {column: field for field, column in FIELD_TO_COLUMN.items()}

CSV_SCHEMA = StructType(
    [
        StructField(field, IntegerType() if field == "Class" else DoubleType())
        for field in FIELD_TO_COLUMN
    ]
)
LANDING_SCHEMA = StructType([StructField(KEY, LongType()), *CSV_SCHEMA])
LANDING_HINTS = "Class INT"

# Source metadata for a line in a landing file.
LANDING_ORDER_SCHEMA = (
    StructType()
    .add("landed_at", TimestampNTZType())
    .add("file_id", LongType())
    .add("line_no", LongType())
)

# Ordering columns for a record in the update feed.
UPDATE_ORDER_SCHEMA = StructType(
    list(
        map(StructField, UPDATE_ORDER, [IntegerType(), TimestampNTZType(), LongType()])
    )
)

FRAUD_MODEL = "fraud_model"
SQL_FUNCTION = "detect_anomaly"

# Exclusive end of the training period used by the built-in jobs.
TRAINING_END = "2025-03-17"
