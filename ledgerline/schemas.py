"""Column lists and table specifications shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# The four business columns every sales source provides.
SALES_COLUMNS = ["product_id", "product_name", "price", "quantity"]

# Columns the extract job stamps on each row.
LINEAGE_COLUMNS = [
    "extraction_timestamp",
    "extraction_job",
    "source_system",
    "extraction_date",
]

EXTRACTED_COLUMNS = SALES_COLUMNS + LINEAGE_COLUMNS

# Columns the extract validation requires, in reporting order.
REQUIRED_EXTRACT_COLUMNS = ["product_id", "product_name"]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

EXTRACTED_SCHEMA = T.StructType(
    SALES_SCHEMA.fields
    + [
        T.StructField("extraction_timestamp", T.TimestampNTZType()),
        T.StructField("extraction_job", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("extraction_date", T.DateType()),
    ]
)

# Business rule columns added by the transform, in output order.
RULE_COLUMNS = [
    "total_amount",
    "price_category",
    "discount_tier",
    "running_total",
    "extraction_year",
    "extraction_month",
    "extraction_day",
]

ENRICHMENT_COLUMNS = ["category", "supplier"]

TRANSFORMED_COLUMNS = EXTRACTED_COLUMNS + RULE_COLUMNS + ENRICHMENT_COLUMNS

# The warehouse fact table, in column order. The last four were added to the
# table after its first version (see operators.warehouse.add_missing_columns).
FACT_BASE_COLUMNS = [
    ("sales_id", "bigint"),
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("price", "decimal(10,2)"),
    ("quantity", "int"),
    ("total_amount", "decimal(12,2)"),
    ("extraction_timestamp", "timestamp_ntz"),
    ("extraction_date", "date"),
    ("load_timestamp", "timestamp_ntz"),
    ("record_hash", "string"),
    ("is_active", "boolean"),
    ("created_by", "string"),
]
FACT_ADDED_COLUMNS = [
    ("price_category", "string"),
    ("discount_tier", "string"),
    ("category", "string"),
    ("supplier", "string"),
]
FACT_COLUMNS = FACT_BASE_COLUMNS + FACT_ADDED_COLUMNS
