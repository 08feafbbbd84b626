"""The serving table in Spark's catalog: eight nullable columns, the class
column defaulting to 'Sem Classificação' (never applied, since every insert
names it)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import rules, schema


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_serving_table(
    spark: SparkSession, database: str, table: str, location: str | None = None
) -> str:
    """Create the database and the table when absent; return its full name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    columns = ", ".join(
        f"{_quote(f.name)} {f.dataType.simpleString().upper()}"
        + (f" DEFAULT {_text(rules.SERVING_CLASS_DEFAULT)}" if f.name == "product_class" else "")
        for f in schema.SERVING.fields
    )
    full = f"{_quote(database)}.{_quote(table)}"
    where = f" LOCATION {_text(location)}" if location else ""
    # files in folders below the table's own count too, see publish_part
    options = "OPTIONS (recursiveFileLookup 'true')"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet {options}{where}")
    return full


def publish_table(serving: DataFrame, database: str, table: str, location: str | None = None) -> str:
    """Load serving rows into the catalog table, creating it when absent;
    rows already there stay."""
    full = create_serving_table(serving.sparkSession, database, table, location)
    serving.select(*schema.SERVING_COLUMNS).write.insertInto(full)
    return full


def publish_part(
    serving: DataFrame, database: str, table: str, part: str, location: str | None = None
) -> str:
    """Load serving rows into the catalog table as a named part, which lies in
    a folder of its own: loading the same part again replaces its rows instead
    of doubling them."""
    spark = serving.sparkSession
    full = create_serving_table(spark, database, table, location)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").first()
    serving.select(*schema.SERVING_COLUMNS).write.mode("overwrite").parquet(f"{described['data_type']}/{part}")
    spark.catalog.refreshTable(full)
    return full
