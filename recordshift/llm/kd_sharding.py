"""Shards of equal bytes from a k-d tree over the documents' metadata.

The tree starts with all documents and halves them again and again, until its
leaves reach the target size. Each node is cut at the weighted median of the
metadata column in which it is widest, with document bytes as weights. Medians
are found by narrowing histograms: every pass adds up the bytes per interval of
every node of a level at once, so only sums travel and no node is ever sorted.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordshift.llm.running import running_totals
from recordshift.session import work_dir

# A document's place on each axis is a whole number of 48 bits: 24 for the column's value and
# 24 for a hash of the document, by which equal values can be cut apart. A pass settles 12 bits.
_VALUE_BITS, _TIE_BITS, _PASS_BITS = 24, 24, 12


@dataclass(frozen=True)
class Axis:
    """Metadata to cut by: a name and an SQL expression for a number that may be null."""

    name: str
    value: str


# Text columns are cut by a hash of their values, which keeps equal values together where bytes allow.
DOCUMENT_AXES = (
    Axis("length", "log1p(octet_length(text))"),
    Axis("source", "crc32(cast(cast(source as string) as binary))"),
    Axis("language", "crc32(cast(cast(lang as string) as binary))"),
)


def _small_table(spark: SparkSession, fields: str, rows: list[dict[str, int | float]]) -> DataFrame:
    """A DataFrame of a few rows known to the driver, with one row per tree node."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")))


_TEXT = "coalesce(text, '')"
_SIZE = f"cast(octet_length({_TEXT}) + 1 as long)"
_CRC = f"crc32(cast({_TEXT} as binary))"


@dataclass(frozen=True)
class KdTree:
    """Cuts of a fitted tree, level by level, and the ends of every axis."""

    axes: tuple[Axis, ...]
    ends: tuple[tuple[float, float], ...]
    levels: tuple[tuple[dict[str, int], ...], ...] = ()

    def values(self) -> list[Column]:
        return [F.coalesce(F.expr(axis.value).cast("double"), F.lit(0.0)) for axis in self.axes]

    def places(self, values: list[Column], doc_id: Column, crc: Column) -> Column:
        """The document's place on every axis."""
        top = (1 << _VALUE_BITS) - 1
        tie = F.shiftrightunsigned(F.xxhash64(doc_id.cast("long"), crc), 64 - _TIE_BITS)
        scaled = [F.floor((value - low) * (top / (high - low))) if high > low else F.lit(0)
                  for value, (low, high) in zip(values, self.ends)]
        return F.array(*[F.least(x, F.lit(top)).cast("long") * (1 << _TIE_BITS) + tie for x in scaled])

    def nodes(self, rows: DataFrame) -> DataFrame:
        """``rows``, which have ``_places``, with the leaf (``_node``) each belongs to."""
        rows = rows.withColumn("_node", F.lit(0))
        for level in self.levels:
            cuts = _small_table(rows.sparkSession, "_at: int, _axis: int, _cut: long", list(level))
            beyond = F.get("_places", F.col("_axis")) > F.col("_cut")
            rows = rows.join(F.broadcast(cuts), F.col("_node") == F.col("_at")).withColumn(
                "_node", F.col("_node") * 2 + beyond.cast("int")).drop("_at", "_axis", "_cut")
        return rows


def _widest(nodes: DataFrame, n_axes: int) -> DataFrame:
    """For each node its bytes and the axis in which it is widest."""
    widths = [(F.max(F.get("_places", F.lit(i))) - F.min(F.get("_places", F.lit(i)))).alias(f"width{i}") for i in range(n_axes)]
    best = F.array_max(F.array(*[F.struct(F.col(f"width{i}").alias("width"), F.lit(-i).alias("order")) for i in range(n_axes)]))
    return nodes.groupBy("_node").agg(F.sum("size").alias("bytes"), *widths).select("_node", "bytes", (-best["order"]).alias("axis"))


def _cuts(nodes: DataFrame, n_axes: int) -> tuple[dict[str, int], ...]:
    """Where to cut each node: places up to the cut hold half of the bytes, as nearly as documents allow."""
    spark = nodes.sparkSession
    found = {row["_node"]: {"axis": row["axis"], "half": row["bytes"] / 2, "low": 0, "below": 0} for row in _widest(nodes, n_axes).collect()}
    total_bits = _VALUE_BITS + _TIE_BITS
    for settled in range(_PASS_BITS, total_bits + 1, _PASS_BITS):
        shift = total_bits - settled
        intervals = _small_table(spark, "at: int, axis: int, prefix: long, wanted: double", [
            {"at": at, "axis": x["axis"], "prefix": x["low"] >> (shift + _PASS_BITS), "wanted": x["half"] - x["below"]}
            for at, x in found.items()])
        place = F.get("_places", F.col("axis"))
        sums = nodes.join(F.broadcast(intervals), F.col("_node") == F.col("at")).where(
            F.shiftright(place, shift + _PASS_BITS) == F.col("prefix")
        ).groupBy("at", "wanted", F.shiftright(place, shift).alias("interval")).agg(F.sum("size").alias("bytes"))
        up_to = F.sum("bytes").over(Window.partitionBy("at").orderBy("interval"))
        # The interval in which the half is reached.
        reached = sums.withColumn("up_to", up_to).where("up_to >= wanted").groupBy("at").agg(
            F.min(F.struct("interval", "up_to", "bytes")).alias("first"))
        for row in reached.collect():
            node, first = found[row["at"]], row["first"]
            node["low"] = first["interval"] << shift
            node["after"] = node["below"] + first["up_to"]
            node["below"] = node["after"] - first["bytes"]
    return tuple(
        {"_at": at, "_axis": x["axis"], "_cut": x["low"] if x["after"] - x["half"] <= x["half"] - x["below"] else x["low"] - 1}
        for at, x in found.items())


def _fitted(docs: DataFrame, target_bytes: int | None, n_shards: int | None, axes: tuple[Axis, ...]) -> tuple[KdTree, DataFrame]:
    """The tree, and doc_id, size, text_crc32 and ``_places`` of every document (stored, so that texts are read once)."""
    spark = docs.sparkSession
    folder = work_dir(spark, "kd-sharding")
    tree = KdTree(axes, ())
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.expr(_SIZE).alias("size"), F.expr(_CRC).alias("text_crc32"),
                F.array(*tree.values()).alias("_values")).write.parquet(folder)
    raw = spark.read.schema("doc_id long, size long, text_crc32 long, _values array<double>").parquet(folder)
    values = [F.get("_values", F.lit(i)) for i in range(len(axes))]
    known = raw.agg(F.sum("size"), *[f(value) for value in values for f in (F.min, F.max)]).first()
    ends = [x or 0.0 for x in known[1:]]
    tree = replace(tree, ends=tuple(zip(ends[::2], ends[1::2])))
    if n_shards is None:
        n_shards = 2 ** max(0, math.ceil(math.log2((known[0] or 1) / target_bytes)))
    points = raw.withColumn("_places", tree.places(values, F.col("doc_id"), F.col("text_crc32"))).drop("_values")
    for _ in range(int(math.log2(n_shards))):
        tree = replace(tree, levels=(*tree.levels, _cuts(tree.nodes(points), len(axes))))
    return tree, points


def kd_shards(docs: DataFrame, target_bytes: int | None = None, n_shards: int | None = None,
              axes: tuple[Axis, ...] = DOCUMENT_AXES) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes.

    ``docs`` has an integer ``doc_id``, a ``text`` and what ``axes`` name; further
    columns are ignored. Nodes are halved until they hold ``target_bytes`` or
    less on average, or until there are ``n_shards`` of them (a power of two).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more),
    ``text_crc32``, ``shard`` and ``slot``, the document's number in its shard
    (from 0, without gaps). Null and empty texts have size 1; repeated rows have
    a slot each; an empty table gives an empty result.
    """
    tree, points = _fitted(docs, target_bytes, n_shards, axes)
    placed = tree.nodes(points).select("doc_id", "size", "text_crc32", F.col("_node").alias("shard"))
    return running_totals(placed, "shard", "doc_id", {"slot": F.lit(1)})


def with_shards(docs: DataFrame, target_bytes: int, axes: tuple[Axis, ...] = DOCUMENT_AXES) -> DataFrame:
    """``docs`` with the column ``shard``, as ``kd_shards`` assigns it, ready to be written by shard."""
    tree, _ = _fitted(docs, target_bytes, None, axes)
    rows = docs.withColumn("_places", tree.places(tree.values(), F.col("doc_id"), F.expr(_CRC)))
    return tree.nodes(rows).select(*[docs[name] for name in docs.columns if name != "shard"], F.col("_node").alias("shard"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen shards of equal bytes for all rows of ``documents``."""
    placed = kd_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), n_shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
