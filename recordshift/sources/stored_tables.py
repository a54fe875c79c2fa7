"""The target's tables in storage, laid out by blocks of ids.

A table lies under ``<root>/<table>/id_block=<n>/``. Every change is one write with
Spark's dynamic partition overwrite: it replaces the blocks that hold a new or
changed row, and the files of all other blocks stay as they are. Every change
can be repeated after a stop, since it leaves a row that is already right alone.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordshift.session import cut_lineage
from recordshift.sources.target import TARGET_SCHEMAS, TargetStore, literal_table

BLOCK = "id_block"
# Ids per block: the least that a change rewrites.
BLOCK_ROWS = 5_000_000


class StoredTables:
    """Tables by name; one that was never written reads as empty, in its declared schema."""

    def __init__(self, spark: SparkSession, root: str, block_rows: int = BLOCK_ROWS) -> None:
        self.files = TargetStore(spark, root)
        self.spark, self.block_rows = spark, block_rows

    def path(self, name: str) -> str:
        return f"{self.files.root}/{name}"

    def has(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._blocks(name).drop(BLOCK)

    def schema(self, name: str) -> T.StructType:
        """The table's columns: the declared ones and those that ``add_columns`` added."""
        added = self.files.get_text(f"{name}.columns.json")
        return T.StructType([*TARGET_SCHEMAS[name].fields, *(T.StructType.fromJson(json.loads(added)).fields if added else [])])

    def _blocks(self, name: str) -> DataFrame:
        schema = self.schema(name).add(BLOCK, T.LongType())
        if not self.has(name):
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _block(self) -> Column:
        return F.floor((F.col("id") - 1) / F.lit(self.block_rows)).cast("long")

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        # Rebalancing gives each block a few files of useful size, however many tasks hold its rows.
        rows.hint("rebalance", F.col(BLOCK)).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(BLOCK).parquet(self.path(name))

    def put(self, name: str, rows: DataFrame) -> None:
        """Add ``rows``; a stored row with the id of a new one is replaced.

        Rows whose ids all lie above the stored ones, as those of a load do, are
        added as files of their own, and no stored row is read or written again.
        """
        rows = rows.withColumn(BLOCK, self._block())
        if not self.has(name):
            return self._write(name, rows, "dynamic")
        count, lowest = rows.agg(F.count(F.lit(1)), F.min("id")).first()
        if not count:
            return None
        highest = self[name].agg(F.max("id")).first()[0]
        if lowest is not None and (highest is None or lowest > highest):
            return rows.hint("rebalance", F.col(BLOCK)).write.mode("append").partitionBy(BLOCK).parquet(self.path(name))
        blocks = rows.select(BLOCK).distinct()
        kept = self._blocks(name).join(blocks, BLOCK, "left_semi").join(rows.select("id"), "id", "left_anti")
        self._write(name, kept.unionByName(rows, allowMissingColumns=True), "dynamic")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Make ``rows``, which must not be read from this table, its only rows."""
        self._write(name, rows.withColumn(BLOCK, self._block()), "static")

    def update(self, name: str, changed: DataFrame, columns: Iterable[str]) -> int:
        """Store new values of ``columns``; returns how many blocks were rewritten.

        ``changed`` has the table's rows by ``id`` with their new values; rows that
        it lacks, and all other columns, stay as they are.
        """
        columns = list(columns)
        stored = self._blocks(name)
        new = changed.select(F.col("id").alias("_id"), F.struct(*columns).alias("_new"))
        old = stored.select("id", F.struct(*columns).alias("_old"))
        differing = cut_lineage(old.join(new, old["id"] == new["_id"]).where(~F.col("_old").eqNullSafe(F.col("_new"))).select("id", "_new"))
        # One number per rewritten block, so their count is bounded by the table's folders.
        blocks = [row[0] for row in differing.select(self._block()).distinct().collect()]
        if blocks:
            touched = stored.where(F.col(BLOCK).isin(blocks)).join(differing, "id", "left")
            values = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in columns}
            self._write(name, touched.withColumns(values).select(*stored.columns), "dynamic")
        return len(blocks)

    def restate(self, name: str, change: Callable[[DataFrame], DataFrame], columns: Iterable[str]) -> int:
        """Store new values of ``columns`` that depend on a row's own values only; returns how many blocks were rewritten.

        ``change`` gives rows their new values one by one, so no row has to meet
        another: changed blocks are read and written where they are.
        """
        columns = list(columns)
        stored = self._blocks(name)
        changed = change(stored.withColumn("_old", F.struct(*columns)))
        # One number per rewritten block, so their count is bounded by the table's folders.
        blocks = [row[0] for row in changed.where(~F.col("_old").eqNullSafe(F.struct(*columns))).select(BLOCK).distinct().collect()]
        if blocks:
            rows = changed.where(F.col(BLOCK).isin(blocks)).select(*stored.columns)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(self.path(name))
        return len(blocks)

    def add_columns(self, name: str, columns: Mapping[str, T.DataType]) -> T.StructType:
        """Give the table nullable columns that it lacks; stored rows read as NULL there and no file is rewritten."""
        schema = self.schema(name)
        missing = [T.StructField(c, t, True) for c, t in columns.items() if c not in schema.names]
        if missing:
            declared = len(TARGET_SCHEMAS[name].fields)
            self.files.put_text(f"{name}.columns.json", T.StructType([*schema.fields[declared:], *missing]).json())
        return self.schema(name)
