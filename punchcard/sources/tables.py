"""Reading the point-of-sale and loyalty tables with their declared schemas.

Every table is read with an explicit schema rather than an inferred one, so a
file that drifts from its declared schema fails at the scan instead of silently
changing a column's type further down a plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

MENU_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]
)

MEMBER_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

TIMED_PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("product_id", T.LongType()),
    ]
)

REDEMPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("redemption_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("redeemed_at", T.TimestampType()),
        T.StructField("points", T.LongType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "menu": MENU_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "member_updates": MEMBER_UPDATES_SCHEMA,
    "timed_purchases": TIMED_PURCHASES_SCHEMA,
    "redemptions": REDEMPTIONS_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """The four input tables of the loyalty analyses."""

    purchases: DataFrame
    menu: DataFrame
    members: DataFrame
    member_updates: DataFrame


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table's Parquet data inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Lazily open all four tables of a tables folder."""
    return Tables(
        purchases=read_table(spark, tables_dir, "purchases"),
        menu=read_table(spark, tables_dir, "menu"),
        members=read_table(spark, tables_dir, "members"),
        member_updates=read_table(spark, tables_dir, "member_updates"),
    )


def read_catalog_table(spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
    """Read one table from the session catalog, qualified by ``schema`` or from the default one.

    Columns are selected and cast to the declared schema, so a catalog table
    with compatible types (say INT ids) reads the same as the Parquet files.
    """
    qualified = f"{schema}.{name}" if schema else name
    table = spark.table(qualified)
    return table.select(
        *[table[field.name].cast(field.dataType).alias(field.name) for field in SCHEMAS[name].fields]
    )


def catalog_tables(spark: SparkSession, schema: str | None = None) -> Tables:
    """Open the four tables from the session catalog (for example a metastore database)."""
    return Tables(
        purchases=read_catalog_table(spark, "purchases", schema),
        menu=read_catalog_table(spark, "menu", schema),
        members=read_catalog_table(spark, "members", schema),
        member_updates=read_catalog_table(spark, "member_updates", schema),
    )
