"""Declared source schemas and table readers.

Every source has a declared schema. Readers check the stored schema against
it before any row is read (a metadata-only step) and select the declared
columns by name, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

# The fourteen growth metrics held as JSON objects with the value at key "overall".
GROWTH_METRICS = [
    "gtv_l1", "gtv_l7", "gtv_l28", "gtv_l91", "gtv_lifetime",
    "deliveries_l1", "deliveries_l7", "deliveries_l28", "deliveries_lifetime",
    "visits_l1", "visits_l7", "visits_l28", "visits_l91", "visits_lifetime",
]

BASKET_SUFFIX = "_fav_store_last_five_deliveries"
# Nine order measures and ten item tags of the favourite-store basket snapshot.
BASKET_ORDER_MEASURES = [
    "max_days_since_previous_order", "avg_days_since_previous_order", "days_since_last_order",
    "avg_initial_charge_amt_usd", "avg_initial_tip_amt_usd", "num_pickup", "num_deliveries",
    "total_items", "total_spend",
]
BASKET_TAGS = [
    "alcohol", "kosher", "low_fat", "organic", "sugar_free", "vegan", "has_ingredient",
    "fat_free", "gluten_free", "vegetarian",
]
BASKET_COLUMNS = (
    [m + BASKET_SUFFIX for m in BASKET_ORDER_MEASURES]
    + [f"pct_{t}_items{BASKET_SUFFIX}" for t in BASKET_TAGS]
    + [f"pct_spend_{t}{BASKET_SUFFIX}" for t in BASKET_TAGS]
)

# The 26 features of an exported analysis table, in column order (columns 2 to 27).
STUDY_FEATURES = [
    "is_wao", "gtv_l28", "gtv_l91", "gtv_lifetime", "visits_l28", "visits_l91", "visits_lifetime",
    "deliveries_l28", "deliveries_lifetime", "signup_days", "activation_days",
    "days_signup_to_activation", "activation_region_name", "tot_visit_time",
    "n_platforms_visited_l28", "ever_mobile", "tip", "avg_change_tip_pct",
    "days_since_last_completed_order", "min_days_between_reorder", "min_days_between_reorder_l28",
    "total_spend" + BASKET_SUFFIX, "total_items" + BASKET_SUFFIX,
    "avg_initial_charge_amt_usd" + BASKET_SUFFIX, "days_since_last_order" + BASKET_SUFFIX,
    "past_trial",
]

_AMOUNT = "decimal(12,2)"

SCHEMAS: dict[str, str] = {
    "exposures": "user_id bigint, variant int, created_at_pt timestamp_ntz, wk_ref date",
    "growth_daily": (
        "user_id bigint, full_date_pt date, signup_date_pt date, activation_date_pt date, "
        "is_wao boolean, is_mao boolean, is_hao boolean, "
        + ", ".join(f"{m} string" for m in GROWTH_METRICS)
    ),
    "activations": (
        "user_id bigint, days_signup_to_activation int, activation_region_id int, "
        "activation_warehouse_name string, email_domain string, attrb_activation_channel string, "
        "activation_platform string"
    ),
    "subscriptions": (
        "subscription_id bigint, user_id bigint, subscription_type string, term_length string, "
        "starts_on timestamp"
    ),
    "visits": (
        "visit_id bigint, user_id bigint, platform string, visit_start_date_time_pt timestamp_ntz, "
        "visit_end_date_time_pt timestamp_ntz, recorded_at timestamp"
    ),
    "deliveries": (
        "delivery_id bigint, order_id bigint, user_id bigint, delivery_created_date_time_pt timestamp_ntz, "
        f"delivery_type string, delivery_state string, order_delivery_gmv_amt_usd {_AMOUNT}, "
        f"tip_amt_usd {_AMOUNT}, initial_tip_amt_usd {_AMOUNT}"
    ),
    "delivery_updates": (
        f"delivery_id bigint, user_id bigint, op string, delivery_state string, tip_amt_usd {_AMOUNT}, "
        "updated_at timestamp"
    ),
    "basket_attributes": "user_id bigint, ds date, " + ", ".join(f"{c} double" for c in BASKET_COLUMNS),
    "study_units": (
        "unit_id bigint, " + ", ".join(f"{c} double" for c in STUDY_FEATURES)
        + ", reporting_gtv_l28 double, variant int"
    ),
}


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(df: DataFrame, expected: StructType, table: str = "table") -> None:
    """Raise SchemaMismatch unless every declared column is present with its declared type."""
    stored: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Scan a declared source table stored as `<data_dir>/<name>.parquet`.

    The declared columns are selected by name, in declared order; extra stored
    columns are ignored.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if name not in SCHEMAS:
        return df
    expected = declared_schema(name)
    if check:
        check_schema(df, expected, name)
    return df.select(*[f.name for f in expected.fields])


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a table from CSV with a header row; infer types only when no schema is given."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_checked_csv(spark: SparkSession, path: str, schema: StructType | str) -> tuple[DataFrame, DataFrame]:
    """A CSV table with a header row as (rows, broken lines).

    An empty field is NULL, and the text NaN is not. The header has to hold the
    schema's names in order, or reading fails. Lines with a value of another
    type, or with too few or too many fields, are broken: they come back as
    `line`, as they stand in the file.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f.name for f in fields]
    header = spark.read.option("header", True).csv(path).columns
    if header != names:
        raise SchemaMismatch(f"{path}: the header is {header}, not {names}")
    parsed = spark.read.option("header", True).option("columnNameOfCorruptRecord", "_line").schema(
        StructType([*fields, StructField("_line", StringType())])).csv(path)
    # Spark finds broken lines only where it parses all columns.
    parsed = parsed.select(F.struct(*names).alias("row"), "_line").checkpoint()
    return parsed.filter("_line is null").select("row.*"), parsed.filter("_line is not null").select(F.col("_line").alias("line"))
