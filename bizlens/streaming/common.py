"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlens.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a file stream. The table is one file or a folder; every
    Parquet file that lands in the folder becomes new input."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Written as a pattern, since a plain stream path must be a folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later run resumes
    from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
