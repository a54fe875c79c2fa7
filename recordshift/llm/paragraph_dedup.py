"""Paragraphs and passages that repeat in other documents.

Paragraphs are lines of text. Equal ones form a class. Classes that share a rare
word shingle are candidates, confirmed by the exact Jaccard similarity of their
shingles and grouped by connected components. Neighbours are compared first;
then all candidates that are still in different groups, so that no pair is
missed. Of each group the first paragraph stays.

A passage can also be copied into a longer paragraph. In the paragraphs that stay,
repeated passages are found by winnowing: of all word runs within a window, the one
with the smallest hash is chosen. Equal windows choose equal runs, so every passage as
long as a window shares a run with its source, while few runs need to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordshift.llm.components import connected_components
from recordshift.llm.near_duplicates import NearDuplicateRule, confirmed_links, id_bits, maybe_in
from recordshift.llm.set_join import pairs_between_groups, parity_sketch, shingle_order, without_unlike
from recordshift.llm.words import SPACED, Texts, Words, mix, slices, sliding_minimum, texts_of, word_runs, words_of
from recordshift.session import cut_lineage, work_dir

_NEWLINE = 10
_BASE = 0x9E3779B97F4A7C15
# A paragraph's id is its document's id and, in the last 24 bits, its line number.
_LINE_BITS = 24
_SKETCH_BITS = 256
_NEIGHBOURS = 3


@dataclass(frozen=True)
class ParagraphRule:
    """When two paragraphs are alike; those of fewer than ``min_words`` words only if they are equal.

    Every passage of ``passage_words`` equal words is found, and none of under ``run_words``.
    """

    min_words: int = 5
    shingle_words: int = 5
    percent: int = 80
    passage_words: int = 50
    run_words: int = 25


def _lines(part: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every line that has words: its first word (and the end of all), its text and its number."""
    breaks = np.flatnonzero(part.data == _NEWLINE)
    line = np.searchsorted(breaks, words.starts)
    # Lines before each text, so that numbers start from 0 in every text.
    before = np.searchsorted(breaks, part.offsets)
    edges = np.unique(np.concatenate([words.first, np.flatnonzero(line[1:] != line[:-1]) + 1, [len(line)]]))
    texts = np.searchsorted(words.first, edges[:-1], side="right") - 1
    return edges, texts, line[edges[:-1]] - before[texts]


def _paragraphs(part: Texts) -> Iterator[tuple[int, int, np.ndarray]]:
    """(text, line number, word hashes) of every line that has words."""
    words = words_of(part, SPACED)
    edges, texts, numbers = _lines(part, words)
    for k, (text, number) in enumerate(zip(texts.tolist(), numbers.tolist())):
        yield text, number, words.hashes[edges[k]:edges[k + 1]]


def _chosen_runs(words: Words, rule: ParagraphRule) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs chosen from each window of words begin, and their hashes; windows never cross texts."""
    runs, step = words.hashes, 1
    while step < rule.run_words and len(runs):
        # Two overlapping runs give one of any length up to twice theirs.
        gap = min(step, rule.run_words - step)
        runs = mix(runs[:-gap] * np.uint64(_BASE) + runs[gap:])
        step += gap
    width = rule.passage_words - rule.run_words + 1
    if len(runs) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = sliding_minimum(runs, width)
    text = np.searchsorted(words.first, np.arange(len(words.hashes)), side="right")
    crossing = text[:len(smallest)] != text[rule.passage_words - 1:]
    # A run is chosen if it is the smallest of any of the windows around it, so the greatest of their minima.
    minima = np.zeros(len(smallest) + 2 * (width - 1), np.uint64)
    minima[width - 1:width - 1 + len(smallest)] = np.where(crossing, 0, smallest)
    at = np.flatnonzero(~sliding_minimum(~minima, width) == runs)
    return at, runs[at]


def _runs(docs: DataFrame, rule: ParagraphRule) -> DataFrame:
    """id of the paragraph, place in it and hash of every chosen run of words."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, part in slices(texts_of(batch.column("text"))):
                words = words_of(part, SPACED)
                edges, texts, numbers = _lines(part, words)
                at, runs = _chosen_runs(words, rule)
                line = np.searchsorted(edges, at, side="right") - 1
                keys = (ids[first + texts[line]] << _LINE_BITS) | numbers[line]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(at - edges[line], pa.int32()), pa.array(runs.view(np.int64))], names=["id", "word", "run"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(choose, "id long, word int, run long")


def _document(key: str) -> Column:
    return F.shiftright(key, _LINE_BITS)


def _place(key: str, prefix: str) -> list[Column]:
    """Document and line of a paragraph's id."""
    return [_document(key).alias(f"{prefix}doc_id"), F.col(key).bitwiseAND((1 << _LINE_BITS) - 1).alias(f"{prefix}line")]


def _described(docs: DataFrame, rule: ParagraphRule) -> DataFrame:
    """id, number of words, digest of the words, number of shingles, prefix and sketch of every paragraph."""
    order = docs.sparkSession.sparkContext.broadcast(shingle_order(docs, rule.shingle_words))
    nothing = np.empty(0, np.uint64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, part in slices(texts_of(batch.column("text"))):
                keys, sizes, digests, counts, prefixes, sketches = [], [], [], [], [], []
                for text, line, words in _paragraphs(part):
                    shingles = np.unique(word_runs(words, rule.shingle_words)) if len(words) >= rule.min_words else nothing
                    keys.append((int(ids[first + text]) << _LINE_BITS) | line)
                    sizes.append(len(words))
                    digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
                    counts.append(len(shingles))
                    prefixes.append(order.value.prefix(shingles, rule.percent).view(np.int64))
                    sketches.append(parity_sketch(shingles, _SKETCH_BITS) if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(counts, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    names=["id", "n_words", "digest", "n_shingles", "prefix", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "id long, n_words long, digest binary, n_shingles long, prefix array<long>, sketch binary")


def _neighbours(classes: DataFrame) -> DataFrame:
    """Pairs of classes that share a prefix shingle, each class with the few before it.

    These few links join most of a large group, so that its other pairs need no
    comparison. Every shingle has an order of its own, so that a class meets another
    neighbour in each. Shingles are range partitioned together with this order, so
    one that very many paragraphs share is spread over tasks.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = key = np.empty(0, np.int64)
        for batch in batches:
            # The last rows before this batch were already paired with each other.
            carried = len(key)
            shingle = np.concatenate([shingle, batch.column("shingle").to_numpy()])
            key = np.concatenate([key, batch.column("id").to_numpy()])
            right = [np.flatnonzero(shingle[gap:] == shingle[:-gap]) + gap for gap in range(1, _NEIGHBOURS + 1)]
            pairs = np.concatenate([np.stack([key[at - gap], key[at]])[:, at >= carried] for gap, at in enumerate(right, 1)], axis=1)
            pairs.sort(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])
            shingle, key = shingle[-_NEIGHBOURS:], key[-_NEIGHBOURS:]

    place = F.xxhash64("shingle", "id")
    return (
        classes.select(F.explode("prefix").alias("shingle"), "id").repartitionByRange("shingle", place)
        .sortWithinPartitions("shingle", place).select("shingle", "id").mapInArrow(pair, "a long, b long").distinct()
    )


def _shingles_of(docs: DataFrame, ids: DataFrame, rule: ParagraphRule) -> DataFrame:
    """The distinct shingles (``id``, ``shingles``) of the paragraphs in ``ids``; no text is shuffled."""
    wanted = docs.sparkSession.sparkContext.broadcast(id_bits(ids))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for first, part in slices(texts_of(batch.column("text"))):
                paragraphs = [((int(doc_ids[first + text]) << _LINE_BITS) | line, words) for text, line, words in _paragraphs(part)]
                keys = np.array([key for key, _ in paragraphs], np.int64)
                chosen = np.flatnonzero(maybe_in(wanted.value, keys))
                found = [np.unique(word_runs(paragraphs[k][1], rule.shingle_words)).tobytes() for k in chosen]
                yield pa.RecordBatch.from_arrays([pa.array(keys[chosen]), pa.array(found, pa.binary())], names=["id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        shingles, "id long, shingles binary").join(ids, "id", "left_semi")


def repeated_paragraphs(docs: DataFrame, rule: ParagraphRule = ParagraphRule()) -> DataFrame:
    """Every paragraph that repeats one of an earlier document.

    ``docs`` has a unique integer ``doc_id`` (below 2**39) and a ``text``; further
    columns are ignored. Returns ``doc_id``, ``line`` (from 0), ``n_words``,
    ``kept_doc_id`` and ``kept_line``: the paragraph to remove and the one of its
    group that stays. Repeats within one document, blank lines, and null
    or empty texts give no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "paragraphs")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    described = stored(_described(docs, rule), "described")
    classes = stored(described.groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("n_shingles").alias("n"), F.any_value("prefix").alias("prefix"),
        F.any_value("sketch").alias("sketch"), F.count("*").alias("copies")), "classes")
    alike = NearDuplicateRule(percent=rule.percent)

    def links(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}-pairs")
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        return confirmed_links(pairs, stored(_shingles_of(docs, ids, rule), f"{name}-shingles"), alike)

    components = connected_components(links(without_unlike(_neighbours(classes), classes, rule.percent), "neighbours"))
    grouped = classes.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    further = links(pairs_between_groups(grouped, rule.percent), "further")
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))
    kept = classes.join(components.withColumnRenamed("node", "id"), "id", "left").where(
        "component is not null or copies > 1").select("digest", F.coalesce("component", "id").alias("kept"))
    return described.select("id", "n_words", "digest").join(kept, "digest").where(_document("id") != _document("kept")).select(
        *_place("id", ""), "n_words", *_place("kept", "kept_"))


def repeated_passages(docs: DataFrame, paragraphs: DataFrame, rule: ParagraphRule = ParagraphRule()) -> DataFrame:
    """Passages that also stand in an earlier document, in what is left without ``paragraphs``.

    ``paragraphs`` (``doc_id``, ``line``) are those to remove, as ``repeated_paragraphs``
    finds them. Returns its columns and ``first_word``: ``n_words`` words from this word of
    the line on (from 0) repeat; they may run on into the next lines. At either end, up to
    ``passage_words - run_words`` words of a passage can be left out.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "passages")
    _runs(docs, rule).write.parquet(folder)
    runs = spark.read.schema("id long, word int, run long").parquet(folder)
    several = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(_document("first") < _document("last"))
    known = spark.sparkContext.broadcast(id_bits(several.select(F.col("run").alias("id"))))

    @F.pandas_udf("boolean")
    def maybe_known(run: pd.Series) -> pd.Series:
        return pd.Series(maybe_in(known.value, run.to_numpy()))

    removed = paragraphs.select(F.shiftleft("doc_id", _LINE_BITS).bitwiseOR(F.col("line")).alias("id"))
    left = cut_lineage(runs.where(maybe_known("run")).join(removed, "id", "left_anti"))
    # Stored by itself, so that a run with very many copies can be joined in several tasks.
    sources = cut_lineage(left.groupBy("run").agg(F.min("id").alias("kept"), F.max("id").alias("last")).where(
        _document("kept") < _document("last")))
    found = left.join(sources.select("run", "kept"), "run").where(_document("id") > _document("kept"))
    # Runs that overlap or touch form one passage.
    in_order = Window.partitionBy("id").orderBy("word")
    begins = F.coalesce(F.col("word") > F.lag("word").over(in_order) + rule.run_words, F.lit(True))
    return (
        found.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(in_order))
        .groupBy("id", "passage").agg(F.min("word").alias("first_word"), F.max("word").alias("last"), F.min_by("kept", "word").alias("kept"))
        .select(*_place("id", ""), (F.col("last") - F.col("first_word") + rule.run_words).cast("long").alias("n_words"),
                *_place("kept", "kept_"), "first_word")
    )


def document_paragraph_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated paragraphs (from their word 0 on) of all rows of ``documents``, and repeated passages within the others."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    paragraphs = cut_lineage(repeated_paragraphs(docs))
    return paragraphs.withColumn("first_word", F.lit(0)).union(repeated_passages(docs, paragraphs))
