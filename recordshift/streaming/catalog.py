"""Attachment catalog kept current from a stream of attachment rows.

Attachment rows are joined to the static file table as they arrive;
Structured Streaming's de-duplication state drops rows seen before (in the
same batch or an earlier one), and the file sink appends each new catalog row
exactly once, recording committed files in its metadata log. A restarted
query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordshift.functions.files import IMAGE_ATTACHMENT
from recordshift.plans.documents import CATALOG_COLUMNS, catalog_branches
from recordshift.sources.extract import SOURCE_SCHEMAS

CATALOG_SCHEMA = (
    "attached_file_id bigint, filename string, hash string, src_patient_id bigint, document_date date, "
    "source_table string"
)


def read_source_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table's Parquet folder read as a stream with its declared schema.

    A micro-batch takes all files that have arrived, or at most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_catalog_stream(
    attachments: DataFrame, attached_file: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query that appends new catalog rows to ``output``."""
    branch = catalog_branches({"image_attachments": attachments, "attached_file": attached_file})[IMAGE_ATTACHMENT]
    rows = branch.withColumn("source_table", F.lit(IMAGE_ATTACHMENT)).select(*CATALOG_COLUMNS)
    writer = (
        rows.dropDuplicates(CATALOG_COLUMNS)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """The stored catalog: only files the sink committed."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(output)
