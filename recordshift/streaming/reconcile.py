"""File-to-metadata reconciliation kept current while listing entries arrive.

Listing entries are de-duplicated by path in the stream's state, so an entry
seen twice counts once. Each micro-batch then appends its per-name counts of
new entries as a part committed under the batch id (a replayed batch finds its
part and adds nothing), so a batch costs what its own entries cost. The stored
count of a hash is the sum over the parts; the reconciliation joins it with
the catalog counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordshift.functions.files import split_path
from recordshift.plans.documents import reconcile_counts
from recordshift.sources.target import TargetStore

COUNTS_SCHEMA = "hash string, store_files bigint"
PARTS = "store_counts"
_STEP = "batch-{:012d}"


def batch_counts(batch: DataFrame) -> DataFrame:
    """Stored-file counts per base name among one batch's new listing entries."""
    _, base = split_path("path")
    return batch.groupBy(base.alias("hash")).agg(F.count(F.lit(1)).alias("store_files"))


def start_store_reconcile(listing: DataFrame, counts_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that appends per-hash stored-file counts under ``counts_root``."""
    store = TargetStore(listing.sparkSession, counts_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        store.write_with(PARTS, _STEP.format(epoch), lambda path: batch_counts(batch).write.mode("overwrite").parquet(path))

    writer = (
        listing.dropDuplicates(["path"])
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """Stored files per hash: the sum over all committed batch parts."""
    store = TargetStore(spark, counts_root)
    paths = [p for p in (store.committed(PARTS, step) for step in store.list_folders(f"{store.root}/{PARTS}")) if p]
    if not paths:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    parts = spark.read.schema(COUNTS_SCHEMA).parquet(*paths)
    return parts.groupBy("hash").agg(F.sum("store_files").cast("long").alias("store_files"))


def read_reconciliation(spark: SparkSession, catalog: DataFrame, counts_root: str) -> DataFrame:
    """Current reconciliation: catalog counts against the stored-file counts."""
    cat = catalog.where(F.col("hash").isNotNull()).groupBy("hash").agg(F.count(F.lit(1)).alias("catalog_rows"))
    return reconcile_counts(cat, stored_counts(spark, counts_root))
