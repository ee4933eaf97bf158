"""Warehouse tables in a relational database, through Spark's JDBC source and sink.

Spark's JDBC writer has no ``ON CONFLICT`` clause and commits per partition,
so an insert-if-absent append reads the stored keys back, anti-joins the new
rows against them and appends the rest; rerunning it after a failure adds only
what is still missing.  The database must be reachable from every executor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators.keys import insert_if_absent
from retailstar.schema import TABLES, WAREHOUSE_SCHEMAS, primary_key
from retailstar.sources.warehouse import conform

# Column types declared when Spark creates a table (text keys as VARCHAR for portability).
VARCHAR_COLUMNS = {
    name: ", ".join(f"{f.name} VARCHAR(1024)" for f in schema.fields
                    if f.dataType.simpleString() == "string")
    for name, schema in WAREHOUSE_SCHEMAS.items()
}


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Scan a database table; with a numeric ``partition_column`` the scan is split into ``partitions`` ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def append_jdbc_if_absent(
    df: DataFrame, url: str, table: str, keys: Sequence[str], properties: Mapping[str, str],
) -> None:
    """Append rows of ``df`` whose key is not yet in the database table (created by the first append)."""
    spark = df.sparkSession
    try:
        stored = read_jdbc_table(spark, url, table, properties).select(*keys)
        new = insert_if_absent(df, stored, keys)
    except Exception as missing_table:  # the JDBC source reports an absent table as a driver error
        if "exist" not in str(missing_table).lower() and "not found" not in str(missing_table).lower():
            raise
        new = df
    writer = new.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in properties.items():
        writer = writer.option(k, v)
    if VARCHAR_COLUMNS.get(table):
        writer = writer.option("createTableColumnTypes", VARCHAR_COLUMNS[table])
    writer.save()


def export_warehouse(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str]) -> None:
    """Write the eight warehouse tables to a database, dimensions first, insert-if-absent on each key."""
    for name in TABLES:
        append_jdbc_if_absent(conform(tables[name], name), url, name, [primary_key(name)], properties)
