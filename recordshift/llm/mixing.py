"""Mixing sources to target weights.

The words of each source are packed end to end into blocks of fixed length. The
mix is a list of slots, each holding one block: a source gets as many slots as
its target needs, its slots are dealt at random over the output shards (so every
shard draws its counts per source from a multinomial distribution while the
totals meet the targets), and a pseudo-random permutation of the source's block
numbers says which block a slot holds. A source with more slots than blocks
starts over. Everything is plain DataFrame work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordshift.llm.running import running_totals
from recordshift.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
# Multiplied with a block number modulo the number of blocks, a larger prime gives a permutation.
_PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
_CHUNK = 10_000  # slots that one generated row spreads out into


@dataclass(frozen=True)
class MixRule:
    """Weights by source (in code point order, repeating), size of the mix and of its parts.

    The mix holds ``volume`` times the words of the input. No source is taken more
    than ``max_passes`` times; what it cannot take is shared among the others.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    volume: float = 1.5
    max_passes: int = 2
    block_words: int = 1024
    shard_slots: int = 4096


def source_targets(sizes: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, from rows of ``source`` and ``size``.

    Every source gets the same multiple of its weight, or its limit if that is
    less. That multiple is the largest that results when the sources with the
    least room for their weight are taken at their limit, one after the other.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in rule.weights])
    rows = sources.withColumn("weight", F.get(weights, (place % len(rule.weights)).cast("int"))).withColumn(
        "limit", F.col("source_size") * float(rule.max_passes))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * rule.volume
    at_limit = F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return rows.withColumn("multiple", (budget - at_limit) / sharing).select(
        "source", "source_size", F.least("limit", F.max("multiple").over(everything) * F.col("weight")).alias("target"))


def _slots(targets: DataFrame, rule: MixRule) -> DataFrame:
    """One row per slot: output shard, source, pass, block and how many words of the block it takes."""
    length = rule.block_words
    plan = targets.where("source_size > 0").select(
        "source", "source_size", F.round("target").cast("long").alias("wanted"),
        F.ceil(F.col("source_size") / length).alias("n_blocks"), F.floor(F.col("source_size") / length).alias("n_full"))
    turns = plan.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(rule.max_passes - 1)))).withColumn(
        "words", F.least("source_size", F.col("wanted") - F.col("turn") * F.col("source_size"))).where("words > 0")
    n_slots = F.ceil(F.col("words") / length)
    n_shards = F.ceil(F.sum(n_slots).over(Window.partitionBy()) / rule.shard_slots)
    chunks = turns.withColumn("n_shards", n_shards).withColumn("n_slots", n_slots).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_slots") - 1) / _CHUNK))))
    spread = chunks.repartition("source", "turn", "chunk").withColumn("place", F.explode(F.sequence(
        F.col("chunk") * _CHUNK, F.least((F.col("chunk") + 1) * _CHUNK, "n_slots") - 1)))
    prime = F.get(F.array(*[F.lit(p) for p in _PRIMES]), F.pmod(F.xxhash64("source", "turn"), F.lit(len(_PRIMES))).cast("int"))
    shift = F.pmod(F.xxhash64("turn", "source"), F.greatest("n_full", F.lit(1)))
    # The last block may be short and comes last in every pass.
    moved = (F.col("place").cast("decimal(20,0)") * prime + shift) % F.greatest("n_full", F.lit(1))  # no long overflows here
    block = F.when(F.col("place") < F.col("n_full"), moved.cast("long")).otherwise(F.col("place"))
    return spread.select(
        F.pmod(F.xxhash64("source", "turn", "place"), F.col("n_shards")).cast("int").alias("shard"),
        "source", "turn", block.alias("block"),
        F.least(F.lit(length), F.col("words") - F.col("place") * length).alias("takes"))


def mixed_pieces(sizes: DataFrame, targets: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """What the mix takes: shard, source, turn, block, doc_id, first word (from 0) and number of words.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` in words.
    """
    length = rule.block_words
    laid = running_totals(sizes.where("size > 0").select("doc_id", "source", "size"), "source", "doc_id", {"start": "size"})
    last = F.floor((F.col("start") + F.col("size") - 1) / length)
    parts = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), last)))
    slots = _slots(targets, rule).withColumnRenamed("source", "slot_source").withColumnRenamed("block", "slot_block")
    # Slots spread out from few rows, so their number is not known when Spark picks the join.
    joined = parts.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_block")))
    first = F.greatest("start", F.col("block") * length)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * length + F.col("takes"))
    return joined.select(
        "shard", "source", "turn", "block", "doc_id", (first - F.col("start")).alias("first_word"), (end - first).alias("n_words")
    ).where("n_words > 0")


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _measured(docs: DataFrame) -> DataFrame:
    """doc_id, source and size of every document, stored so that texts are read once."""
    folder = work_dir(docs.sparkSession, "mixing")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                word_count("text").alias("size")).write.parquet(folder)
    return docs.sparkSession.read.schema("doc_id long, source string, size long").parquet(folder)


def mixture_report(docs: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """Per document how many of its words the mix takes.

    ``docs`` has a unique integer ``doc_id``, ``source`` and ``text``; further
    columns are ignored. Returns ``doc_id``, ``size``, ``source_size``, ``target``
    (of its source) and ``taken``, repeats counted. Null and blank texts have size
    0 and are never taken; a null source is a source of its own.
    """
    sizes = _measured(docs)
    targets = source_targets(sizes, rule)
    taken = mixed_pieces(sizes, targets, rule).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    of = targets.withColumnRenamed("source", "of_source")
    return sizes.join(of, F.col("source").eqNullSafe(F.col("of_source"))).join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """The mix itself, in the columns of ``docs``: one row per document and pass over its source.

    A document that a pass takes only in part keeps the taken words, in order and
    with the white space between them.
    """
    sizes = _measured(docs)
    pieces = mixed_pieces(sizes, source_targets(sizes, rule), rule).groupBy("doc_id", "turn").agg(
        F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("_pieces"), F.sum("n_words").alias("_n_taken")).select(
        F.col("doc_id").alias("_taken_id"), "_pieces", "_n_taken")
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    # White space before the first word makes an element of its own.
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.flatten(F.transform("_pieces", lambda piece: F.slice(
        words, (piece["first_word"] + 1 + lead).cast("int"), piece["n_words"].cast("int")))), "")
    whole = F.col("_n_taken") == word_count("text")
    taken = docs.join(pieces, F.col("doc_id") == F.col("_taken_id"))
    return taken.withColumn("text", F.when(whole, F.col("text")).otherwise(cut)).select(*docs.columns)


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the standard mix takes of every row of ``documents``."""
    return mixture_report(spark.read.parquet(f"{source_dir}/documents.parquet"))
