"""Near-duplicate documents by a MinHash LSH forest and exact confirmation.

Texts are compared as sets of word shingles. Documents with equal sets form one
class, which is represented by its smallest id. The signatures of the classes
are sorted in several orders, one per tree of the forest; classes that stand
next to each other in an order and share a long enough prefix are candidates.
How deep a prefix they share adapts to the region: where few texts resemble
each other a short common prefix is enough, where thousands do the neighbours
are those that agree the longest. Candidates are confirmed on the full sets, and
confirmed links are joined into groups by their connected components. An exact
search then compares all classes of different groups that can be similar enough,
so that no link is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordshift.llm.components import connected_components
from recordshift.llm.set_join import pairs_between_groups, parity_sketch, shingle_order
from recordshift.llm.words import SPACED, Texts, mix, slices, texts_of, word_runs, words_of
from recordshift.session import work_dir

SLOTS = 256
SKETCH_BITS = 1024
ID_SLOTS = (1 << 26) - 5  # a prime, so that regular ids spread


@dataclass(frozen=True)
class NearDuplicateRule:
    """When two texts count as near duplicates, and how the forest searches.

    Linked are texts with ``100 * shared shingles >= percent * all shingles``.
    A tree sorts by ``depth`` signature bytes; neighbours need ``min_prefix`` equal
    ones. The forest joins most of each group with few comparisons; what it misses,
    as among thousands of similar texts, the exact search finds.
    """

    shingle_words: int = 5
    percent: int = 85
    trees: int = 24
    depth: int = 32
    min_prefix: int = 4


def shingle_sets(texts: Texts, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than ``length`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = words_of(texts, SPACED)
    runs = word_runs(words.hashes, length)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= length:
            yield np.unique(runs[start:end - length + 1])
        elif end > start:
            yield word_runs(words.hashes[start:end], int(end - start))
        else:
            yield np.empty(0, np.uint64)


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * SLOTS + 1, dtype=np.uint64))
    return seeds[:SLOTS, None] | np.uint64(1), seeds[SLOTS:, None]


def signature(shingles: np.ndarray) -> bytes:
    """One byte per MinHash slot: two sets agree in a slot with their similarity (or by chance, 1 in 256)."""
    factor, shift = _hash_functions()
    lowest = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[None, start:start + 4096] * factor + shift).min(axis=1), out=lowest)
    return (mix(lowest) & np.uint64(255)).astype(np.uint8).tobytes()


def _describe(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """doc_id, number of shingles, digest, prefix and sketch of the shingle set and signature of every document."""
    length, percent = rule.shingle_words, rule.percent
    order = docs.sparkSession.sparkContext.broadcast(shingle_order(docs, length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures, prefixes, sketches = [], [], [], [], []
            for _, part in slices(texts_of(batch.column("text"))):
                for shingles in shingle_sets(part, length):
                    counts.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                    signatures.append(signature(shingles) if len(shingles) else None)
                    prefixes.append(order.value.prefix(shingles, percent).view(np.int64))
                    sketches.append(parity_sketch(shingles, SKETCH_BITS) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_digest", "signature", "prefix", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_digest binary, signature binary, prefix array<long>, sketch binary")


def _orders(rule: NearDuplicateRule) -> np.ndarray:
    """The signature slots each tree sorts by, first to last."""
    return np.array([np.argsort(mix(np.arange(SLOTS, dtype=np.uint64) + np.uint64(1000 * tree)))[:rule.depth]
                     for tree in range(1, rule.trees + 1)])


def forest_candidates(classes: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Pairs (a, b), a < b, of classes that are neighbours in some signature order.

    ``classes`` has ``id`` and ``signature``. Every order is range partitioned, so
    a region of any size is spread over tasks. In a region of up to eight rows
    each row is paired with its next three, in a larger one with the next.
    """
    orders, least = _orders(rule), rule.min_prefix

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            slots = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, SLOTS)
            for tree, order in enumerate(orders):
                sort_key = np.empty((len(slots), 1 + len(order)), np.uint8)
                sort_key[:, 0] = tree
                sort_key[:, 1:] = slots[:, order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.tobytes() for row in sort_key], pa.binary()), batch.column("id")],
                    names=["sort_key", "id"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried_keys = np.empty((0, 1 + orders.shape[1]), np.uint8)
        carried_ids = np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            sorted_keys = np.frombuffer(b"".join(batch.column("sort_key").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            sorted_keys = np.concatenate([carried_keys, sorted_keys])
            ids = np.concatenate([carried_ids, batch.column("id").to_numpy()])
            close = (sorted_keys[1:, :1 + least] == sorted_keys[:-1, :1 + least]).all(axis=1)
            region = np.cumsum(np.r_[True, ~close]) - 1
            small = np.bincount(region)[region] <= 8
            pairs = []
            for gap in (1, 2, 3):
                near = region[gap:] == region[:-gap]
                if gap > 1:
                    near &= small[gap:]
                at = np.flatnonzero(near)
                # Rows carried over from the last batch were already paired with each other.
                at = at[at + gap >= len(carried_ids)]
                pairs.append(np.stack([ids[at], ids[at + gap]]))
            found = np.concatenate(pairs, axis=1)
            found = np.unique(np.sort(found, axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])
            carried_keys, carried_ids = sorted_keys[-3:], ids[-3:]

    return (
        classes.select("id", "signature").mapInArrow(keys, "sort_key binary, id long")
        .repartitionByRange("sort_key").sortWithinPartitions("sort_key", "id")
        .mapInArrow(neighbours, "a long, b long").distinct()
    )


def id_bits(ids: DataFrame) -> np.ndarray:
    """One bit for each remainder of an id, set for those in ``ids``: eight megabytes, however many ids there are."""
    slots = ids.select((F.pmod("id", F.lit(ID_SLOTS)) + 1).alias("slot"))
    pages = slots.groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")).toLocalIterator()
    known = np.zeros(ID_SLOTS // 8 + 4096, np.uint8)
    for page in pages:
        # Bit 0 of page 1 stands for the value 1, as Spark numbers them.
        start = (page["page"] - 1) * 4096
        known[start:start + 4096] = np.frombuffer(page["bitmap"], np.uint8)
    return known


def maybe_in(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be among those that ``bits`` was made from; all that are, and few others."""
    slots = ids % ID_SLOTS
    return bits[slots >> 3] >> (slots & 7) & 1 == 1


def _maybe_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``doc_id`` is not in ``ids``, so that fewer texts are shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(id_bits(ids))

    @F.pandas_udf("boolean")
    def present(doc_ids: pd.Series) -> pd.Series:
        return pd.Series(maybe_in(shared.value, doc_ids.to_numpy()))

    return docs.where(present("doc_id"))


def _sets_of(docs: DataFrame, ids: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The full shingle sets (``id``, ``shingles``) of the documents in ``ids``."""
    length = rule.shingle_words

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(texts_of(batch.column("text"))):
                found = [shingles.tobytes() for shingles in shingle_sets(part, length)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(found, pa.binary())], names=["id", "shingles"])

    return _maybe_in(docs.select(F.col("doc_id").cast("long"), "text"), ids).join(
        ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").mapInArrow(sets, "id long, shingles binary")


def confirmed_links(pairs: DataFrame, sets: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    percent = rule.percent

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Sizes alone rule a pair out when even full containment is not enough.
    fits = F.least(F.length("left"), F.length("right")) * 100 >= F.greatest(F.length("left"), F.length("right")) * percent
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(fits).select("a", "b", "left", "right")
        .mapInArrow(compare, "a long, b long")
    )


def _ends(pairs: DataFrame) -> DataFrame:
    """The distinct ids in pairs."""
    return pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()


def near_duplicate_groups(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has a unique integer ``doc_id`` and a ``text``; further columns are
    ignored. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the group) and ``kept`` (whether the document is that one). A text that is
    null, empty or blank has no shingles and stays alone; equal texts always
    belong together; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    described = stored(_describe(docs, rule), "described")
    classes = (
        described.where("set_digest is not null").groupBy("set_digest")
        .agg(F.min("doc_id").alias("id"), F.any_value("signature").alias("signature"),
             F.any_value("n_shingles").alias("n"), F.any_value("prefix").alias("prefix"), F.any_value("sketch").alias("sketch"))
    )

    def links(pairs: DataFrame, name: str) -> DataFrame:
        # Stored first, so that a few pairs are sent to the sets and not the sets to them.
        pairs = stored(pairs, f"{name}-pairs")
        return confirmed_links(pairs, stored(_sets_of(docs, _ends(pairs), rule), f"{name}-sets"), rule)

    components = connected_components(links(forest_candidates(classes, rule), "forest"))
    grouped = classes.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    further = links(pairs_between_groups(grouped, rule.percent), "further")
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))
    groups = classes.select("set_digest", "id").join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select("set_digest", F.coalesce("component", "id").alias("component_id"))
    return (
        described.join(groups, "set_digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every row of the ``documents`` table in ``source_dir``."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
