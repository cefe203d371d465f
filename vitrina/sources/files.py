"""File and table sources and sinks.

Writers are set-based (one write per job) and never write over the path they read from: callers that
update a dataset write a new snapshot (see ``vitrina.session.snapshot_path``) and read that back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines (one nested object per line); infers the schema only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV export with a header; an empty field is NULL; quoted fields may span lines."""
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header, replacing what was at ``path``.

    Leading and trailing white space of text is kept (Spark's CSV writer trims it by default).
    """
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring each partition's rows together, so that not every task writes a file into every folder.

    Large partitions are still split between tasks.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def path_overwrite(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None
) -> None:
    """Replace the dataset at ``path``."""
    writer = (gathered(df, partition_by) if partition_by else df).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append to a partitioned dataset, replacing only the partitions present in ``df``.

    Replaying the same batch therefore replaces its rows instead of adding them again.
    """
    (
        gathered(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def table_replace(df: DataFrame, name: str, path: str) -> DataFrame:
    """Drop and recreate the named table from ``df`` at ``path``; later stages read it by name."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def table_ensure(
    spark: SparkSession, name: str, columns: str, path: str, defaults: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create a Parquet table if it does not exist, with column defaults; return it.

    Rows that a folder already holds belong to the table. Partition columns come last in it.
    """
    defaults = defaults or {}
    parts = []
    for col_def in (c.strip() for c in columns.split(",")):
        col_name = col_def.split()[0]
        default = defaults.get(col_name)
        parts.append(f"{col_def} DEFAULT {default}" if default is not None else col_def)
    partitions = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(parts)}) USING parquet {partitions}LOCATION '{path}'")
    return spark.table(name)


def add_column_if_missing(df: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Add a nullable column of NULLs unless it already exists (idempotent)."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))
