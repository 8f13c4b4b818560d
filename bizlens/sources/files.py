"""File sources and sinks: headered CSV, result tables and append-only ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from bizlens.session import materialize


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Headered CSV with quoted fields. Pass a schema in production; ``multiLine``
    only for free text, since it stops the file from being split."""
    reader = spark.read.option("header", True).option("escape", '"')
    if multiline:
        reader = reader.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a Parquet result table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table and read it back, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def append_once(spark: SparkSession, df: DataFrame, table_path: str, key: str,
                batch: str) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` the table does not hold yet, as
    partition ``batch=<batch>``; returns the rows written.

    Rerunning the same batch rewrites only its own partition (dynamic
    partition overwrite) and compares against the other batches, so a run
    that stopped half-way and is started again neither loses nor repeats rows.
    """
    from pyspark.sql import functions as F

    held = read_if_exists(spark, table_path)
    new = df
    if held is not None:
        new = df.join(held.where(F.col("batch") != batch).select(key), key, "left_anti").transform(materialize)
    new.withColumn("batch", F.lit(batch)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_path)
    schema = T.StructType([*new.schema.fields, T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(table_path).where(F.col("batch") == batch).drop("batch")
