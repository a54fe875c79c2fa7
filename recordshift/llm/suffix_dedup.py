"""Removal of repeated passages with suffix arrays.

Every run of bytes of a given length that also starts in an earlier document is
removed. Documents are dealt over shards in the order of their ids. Each shard
sorts the suffixes of its text (Larsson and Sadakane's refinement in numpy),
takes the common prefixes of neighbours and so finds which strings repeat within
it. The sorted strings of different shards are merged by
binary search, which tells each shard what stands in an earlier one.

Most text repeats nowhere. Before any sorting, shards therefore exchange
anchors: of all short strings within a window, the one with the smallest hash.
Equal windows have equal anchors, so a window whose anchor occurs in a single
document needs no further look. Neighbouring windows with one anchor form a run,
and a hash of the run's text goes with the anchor. Inside a long repeat, whole runs
are equal, so shards exchange single strings only where texts around an anchor differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordshift.llm.words import mix, sliding_minimum, texts_of

SHARD_BYTES = 2 << 20
ANCHOR = 32
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position (a power of two)."""
    hashes, step, factor = _VALUES[data], 1, _BASE
    while step < length and len(hashes) > step:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor = factor * factor % (1 << 64)
        step *= 2
    return mix(hashes) if len(data) >= length else np.empty(0, np.uint64)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number, with zeros beyond the end."""
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k:len(data) + k]
    return words


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` sorted by the ``depth`` bytes (at least) that follow them.

    Also tells which of them differ within that depth from the one before.

    The first sort takes eight bytes at once. Every refinement sorts only groups
    that are still tied, by the rank of what follows, and so doubles the depth.
    """
    n = len(data)
    first = _eight_bytes(data)
    order = np.argsort(first)
    fresh = np.ones(n, bool)
    fresh[1:] = first[order[1:]] != first[order[:-1]]
    ranks = np.zeros(n + depth, np.int64)
    # A group is numbered by the place of its first member; what lies beyond the end ranks lowest.
    ranks[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0)) + 1
    reached = 8
    while reached < depth:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        members = order[places]
        keys = (ranks[members] << 32) | ranks[members + reached]
        by_key = np.argsort(keys)
        members, keys = members[by_key], keys[by_key]
        order[places] = members
        differs = np.ones(len(keys), bool)
        differs[1:] = keys[1:] != keys[:-1]
        fresh[places] = differs
        ranks[members] = np.maximum.accumulate(np.where(differs, places, 0)) + 1
        reached *= 2
    return order, fresh


def common_prefixes(data: np.ndarray, order: np.ndarray, fresh: np.ndarray, limit: int) -> np.ndarray:
    """Length, up to ``limit``, of the prefix that each suffix in ``order`` shares with the one before it.

    Compared directly, eight bytes at a time: Kasai's recurrence holds only for
    completely sorted suffixes, and these are sorted no deeper than needed.
    """
    n = len(data)
    result = np.where(fresh, 0, limit)
    words = _eight_bytes(np.r_[data, np.zeros(limit, np.uint8)])
    going = np.flatnonzero(fresh[1:]) + 1
    for offset in range(0, limit, 8):
        differs = words[order[going] + offset] ^ words[order[going - 1] + offset]
        equal = differs == 0
        ended, differs = going[~equal], differs[~equal]
        result[ended] = offset + sum((differs >> np.uint64(shift)) == 0 for shift in range(56, 0, -8))
        going = going[equal]
    result[going] = limit
    room = n - np.maximum(order[1:], order[:-1])
    result[1:] = np.minimum(np.minimum(result[1:], limit), room)
    return result


@dataclass
class Shard:
    """The texts of one shard in the order of their ids, and the anchor of every window."""

    table: pa.Table
    length: int

    def __post_init__(self) -> None:
        self.table = self.table.sort_by("doc_id")
        texts = texts_of(self.table.column("text"))
        self.data, self.offsets = texts.data, texts.offsets
        n = max(0, len(self.data) - self.length + 1)
        self.document = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.offsets))
        # Windows that lie within one document.
        inside = self.document[:n] == self.document[self.length - 1:] if n else np.empty(0, bool)
        self.short = string_hashes(self.data, ANCHOR)
        smallest = sliding_minimum(self.short, self.length - ANCHOR + 1) if n else np.empty(0, np.uint64)
        # Neighbouring windows mostly share their anchor, so runs of them are handled as one.
        change = np.ones(n, bool)
        change[1:] = (smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1]) | (self.document[1:n] != self.document[:max(n - 1, 0)])
        starts = np.flatnonzero(change)
        lengths = np.diff(np.r_[starts, n])[inside[starts]]
        # No run has more windows than a window has bytes, so its first and its last window hold all of its text.
        pieces = -(-lengths // self.length)
        skipped = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * self.length
        self.runs = np.repeat(starts[inside[starts]], pieces) + skipped
        self.lengths = np.minimum(np.repeat(lengths, pieces) - skipped, self.length)
        # Smallest hashes are all small; mixed again, they spread evenly over the buckets that compare them.
        anchors = mix(smallest[self.runs])
        texts = mix(self.windows(self.runs) * np.uint64(_BASE) + self.windows(self.runs + self.lengths - 1) + self.lengths.astype(np.uint64))
        order = np.lexsort((texts, anchors))
        new_anchor, new_text = (np.r_[True, x[order[1:]] != x[order[:-1]]][:len(order)] for x in (anchors, texts))
        first = order[new_anchor | new_text]
        # The distinct runs, by anchor, and which of them (and which anchor) each run is.
        self.anchors, self.texts = anchors[first], texts[first]
        self.run_text, self.run_anchor = np.empty((2, len(order)), np.int64)
        self.run_text[order] = np.cumsum(new_anchor | new_text) - 1
        self.run_anchor[order] = np.cumsum(new_anchor) - 1

    def windows(self, positions: np.ndarray) -> np.ndarray:
        """Hashes of the windows that start at ``positions``."""
        return mix(self.short[positions] * np.uint64(_BASE) + self.short[positions + self.length - ANCHOR])

    def repeated_within(self) -> np.ndarray:
        """Which runs have an anchor that occurs in several documents of this shard."""
        documents = self.document[self.runs].astype(np.int64)
        first = np.full(len(self.runs), np.iinfo(np.int64).max)
        last = np.full(len(self.runs), -1)
        np.minimum.at(first, self.run_anchor, documents)
        np.maximum.at(last, self.run_anchor, documents)
        return (first < last)[self.run_anchor]

    def repeats(self, wanted: np.ndarray, earlier: np.ndarray, asking: np.ndarray) -> Repeats:
        """The windows of the wanted runs, grouped by equal strings.

        An earlier shard has the whole text of the runs in ``earlier``; of those in ``asking`` it may have some windows.
        """
        runs, lengths = self.runs[wanted], self.lengths[wanted]
        # The text of those windows, region by region.
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, runs, 1)
        np.add.at(change, runs + lengths + self.length - 1, -1)
        region = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        text = self.data[region]
        order, fresh = suffix_order(text, self.length)
        shared = common_prefixes(text, order, fresh, self.length)
        # Only suffixes that are windows count; others within a group of equal strings cannot split it.
        run_of = np.full(len(self.data), -1, np.int32)
        run_of[np.repeat(runs - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = np.repeat(np.flatnonzero(wanted), lengths)
        group = np.cumsum(shared < self.length)
        keep = run_of[region[order]] >= 0
        positions, group = region[order[keep]], group[keep]
        if not len(group):
            return Repeats(self, positions, *np.empty((2, 0), np.int64), np.empty(0, bool))
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        known, asked = (np.logical_or.reduceat(flags[run_of[positions]], starts) for flags in (earlier, asking))
        return Repeats(self, positions, starts, np.flatnonzero(asked), known)


@dataclass
class Repeats:
    """Windows of a shard sorted by their strings; equal strings form the groups that begin at ``starts``.

    ``shared`` are the groups that earlier shards may have too, ``known`` tells which they are known to have.
    """

    shard: Shard
    positions: np.ndarray
    starts: np.ndarray
    shared: np.ndarray
    known: np.ndarray

    def strings(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each shared group's string, sorted, and the groups in that order."""
        hashes = self.shard.windows(self.positions[self.starts[self.shared]])
        order = np.argsort(hashes)
        return hashes[order], self.shared[order]

    def removed(self, earlier: np.ndarray) -> np.ndarray:
        """Which bytes lie in a window that also starts in an earlier document.

        ``earlier`` says for each group whether an earlier shard has its string.
        """
        n = len(self.shard.data)
        if not len(self.positions):
            return np.zeros(n, bool)
        documents = self.shard.document[self.positions]
        sizes = np.diff(np.r_[self.starts, len(self.positions)])
        first = np.repeat(np.minimum.reduceat(documents, self.starts), sizes)
        hit = self.positions[(first < documents) | np.repeat(earlier | self.known, sizes)]
        change = np.zeros(n + 1, np.int32)
        change[hit] += 1
        change[hit + self.shard.length] -= 1
        return np.cumsum(change[:-1]) > 0


def _dealt(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted hashes (and the end)."""
    edges = [np.uint64((b << 64) // buckets) for b in range(buckets)]
    return np.r_[np.searchsorted(hashes, np.array(edges, np.uint64)), len(hashes)]


_SENT = "bucket int, shard int, hashes binary"
_TOLD = "shard int, bucket int, flags binary"
# Bytes sent of each anchor and of each run's text, which only tells apart runs of one anchor.
_ANCHOR_BYTES, _TEXT_BYTES = 5, 6


def _packed(hashes: np.ndarray, width: int) -> np.ndarray:
    """The last ``width`` bytes of every hash. Within a bucket the leading bits are (nearly) equal."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def _unpacked(packed: np.ndarray) -> np.ndarray:
    full = np.zeros((len(packed), 8), np.uint8)
    full[:, :packed.shape[1]] = packed
    return full.view("<u8").ravel()


def _send(hashes: np.ndarray, packed: np.ndarray, buckets: int, shard: int) -> pa.Table:
    """One row per bucket with what is ``packed`` for each of the sorted hashes."""
    edges = _dealt(hashes, buckets)
    rows = [packed[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "shard": pa.array([shard] * buckets, pa.int32()),
                     "hashes": pa.array(rows, pa.binary())})


def _flags(table: pa.Table) -> np.ndarray:
    """What the buckets told a shard, in the order of its sorted hashes."""
    table = table.sort_by("bucket")
    parts = []
    for flags in table.column("flags").to_pylist():
        count = int.from_bytes(flags[:8], "little")
        parts.append(np.unpackbits(np.frombuffer(flags[8:], np.uint8), count=count).astype(bool))
    return np.concatenate(parts) if parts else np.empty(0, bool)


def sent_runs(shard: Shard, buckets: int, number: int) -> pa.Table:
    """The anchor and the text of every distinct run, for the buckets that compare them."""
    packed = np.hstack([_packed(shard.anchors, _ANCHOR_BYTES), _packed(shard.texts, _TEXT_BYTES)])
    return _send(shard.anchors, packed, buckets, number)


def told_of_runs(shard: Shard, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Of which runs an earlier shard has all of the text, and of which it may have a part."""
    earlier, asking = _flags(told).reshape(-1, 2).T
    return earlier[shard.run_text], asking[shard.run_text]


def _received(table: pa.Table, width: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows by shard, all that they hold, and the number of the row that each item came with."""
    table = table.sort_by("shard")
    rows = [np.frombuffer(raw, np.uint8).reshape(-1, width) for raw in table.column("hashes").to_pylist()]
    return table, np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in rows])


def _answer(table: pa.Table, shards: np.ndarray, flags: np.ndarray) -> pa.Table:
    parts = np.split(flags, np.searchsorted(shards, np.arange(1, table.num_rows)))
    return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "flags": pa.array(
        [part.size.to_bytes(8, "little") + np.packbits(part).tobytes() for part in parts], pa.binary())})


def _merge_runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Tells each shard two things of each run: an earlier shard has all of its text; or it may have a part of it."""
    table, packed, shards = _received(table, _ANCHOR_BYTES + _TEXT_BYTES)
    flags = np.zeros((len(packed), 2), bool)
    if len(packed):
        anchors, texts = _unpacked(packed[:, :_ANCHOR_BYTES]), _unpacked(packed[:, _ANCHOR_BYTES:])
        order = np.lexsort((texts, anchors))
        anchors, texts, ordered = anchors[order], texts[order], shards[order]
        new_anchor = np.r_[True, anchors[1:] != anchors[:-1]]
        # Equal runs follow each other by shard, and a shard sends each run once.
        new_text = new_anchor | np.r_[True, texts[1:] != texts[:-1]]
        starts = np.flatnonzero(new_anchor)
        differ = np.add.reduceat(new_text, starts, dtype=np.int64) > 1
        differ &= np.minimum.reduceat(ordered, starts) < np.maximum.reduceat(ordered, starts)
        flags[order, 0] = ~new_text
        # The first shard that has a run speaks for all later ones.
        flags[order, 1] = new_text & differ[np.cumsum(new_anchor) - 1]
    return _answer(table, shards, flags)


def _merge_strings(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Tells each shard which of its strings earlier shards have as well."""
    table, packed, shards = _received(table, 8)
    hashes = _unpacked(packed)
    order = np.argsort(hashes, kind="stable")
    flags = np.zeros(len(hashes), bool)
    flags[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return _answer(table, shards, flags)


def _in_shards(docs: DataFrame, n_shards: int, usual_bytes: int) -> DataFrame:
    """``shard``, ``doc_id`` and ``text``; every id in a shard is smaller than all in the next.

    A text counts once for every ``usual_bytes`` it holds, so that long texts do
    not pile up in one shard.
    """
    edges = []
    if n_shards > 1:
        times = F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / usual_bytes).cast("int")
        weighted = docs.select("doc_id", F.explode(F.sequence(F.lit(0), times)))
        edges = weighted.agg(F.percentile_approx("doc_id", [i / n_shards for i in range(1, n_shards)], 100 * n_shards)).first()[0]
    edges = np.array(edges, np.int64)

    @F.pandas_udf("int")
    def shard_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, doc_id.to_numpy()))

    return docs.select(shard_of(F.col("doc_id").cast("long")).alias("shard"), F.col("doc_id").cast("long").alias("doc_id"), "text")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each document once strings known from earlier documents are gone.

    ``docs`` has a unique integer ``doc_id`` and a ``text``; further columns are
    ignored. A byte is removed if any ``length`` bytes around it, taken from the
    text as it was, also start in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed
    runs) and ``kept``, the remaining bytes. Null texts count as empty; texts
    shorter than ``length`` stay whole; an empty table gives an empty result.
    """
    if length < ANCHOR:
        raise ValueError(f"repeats of under {ANCHOR} bytes are not looked for")
    n_docs, total = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = _in_shards(docs, max(1, round(total / SHARD_BYTES)), 1 + total // max(1, n_docs)).groupBy("shard")
    buckets = max(1, round(total / (8 * SHARD_BYTES)))

    def runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return sent_runs(Shard(table.select(["doc_id", "text"]), length), buckets, key[0].as_py())

    def strings(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        shard = Shard(table.select(["doc_id", "text"]), length)
        earlier, asking = told_of_runs(shard, told)
        hashes, _ = shard.repeats(asking, earlier, asking).strings()
        return _send(hashes, _packed(hashes, 8), buckets, key[0].as_py())

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, told: pa.Table) -> pa.Table:
        shard = Shard(table.select(["doc_id", "text"]), length)
        phase = np.array(told.column("phase").to_pylist())
        earlier, asking = told_of_runs(shard, told.filter(pa.array(phase == 1)))
        repeats = shard.repeats(shard.repeated_within() | earlier | asking, earlier, asking)
        _, order = repeats.strings()
        found = np.zeros(len(repeats.starts), bool)
        found[order] = _flags(told.filter(pa.array(phase == 2)))
        return pa.Table.from_batches(_results(shard, repeats.removed(found)))

    def _results(shard: Shard, removed: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts, spans, kept = [], [], []
        for start, end in zip(shard.offsets[:-1], shard.offsets[1:]):
            gone = removed[start:end]
            counts.append(int(gone.sum()))
            spans.append(int((gone[1:] > gone[:-1]).sum() + (gone[0] if len(gone) else 0)))
            kept.append(shard.data[start:end][~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [shard.table.column("doc_id").combine_chunks(), pa.array(np.diff(shard.offsets)), pa.array(counts, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    whole = shards.applyInArrow(runs, _SENT).groupBy("bucket").applyInArrow(_merge_runs, _TOLD)
    parts = shards.cogroup(whole.groupBy("shard")).applyInArrow(strings, _SENT).groupBy("bucket").applyInArrow(_merge_strings, _TOLD)
    told = whole.withColumn("phase", F.lit(1)).union(parts.withColumn("phase", F.lit(2)))
    return shards.cogroup(told.groupBy("shard")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every row of ``documents`` that repeat 50 bytes of an earlier one, with a digest of the rest."""
    left = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
