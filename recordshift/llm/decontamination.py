"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words of every item. Training documents are
streamed through it: after each word the automaton knows the longest run ending
there that also stands in an item. Where that run reaches the length limit (or
a whole short item), the words it covers are hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordshift.llm.words import ALPHANUMERIC, Words, slices, texts_of, words_of

# Words per automaton. Larger benchmarks are dealt over several automata, so that
# what a task holds stays bounded however many items there are.
BLOCK_WORDS = 500_000


@dataclass
class SuffixAutomaton:
    """All word runs of a set of items; states are numbered from 0, the empty run."""

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    suffix: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])

    def _state(self, length: int, steps: dict[int, int], suffix: int) -> int:
        self.steps.append(steps)
        self.suffix.append(suffix)
        self.length.append(length)
        return len(self.steps) - 1

    def _split(self, parent: int, word: int) -> int:
        """The target of ``parent`` under ``word``, split off if longer runs lead there too."""
        target = self.steps[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        twin = self._state(self.length[parent] + 1, dict(self.steps[target]), self.suffix[target])
        self.suffix[target] = twin
        while parent >= 0 and self.steps[parent].get(word) == target:
            self.steps[parent][word] = twin
            parent = self.suffix[parent]
        return twin

    def add(self, words: Iterable[int]) -> None:
        """Take in one more item."""
        last = 0
        for word in words:
            if word in self.steps[last]:
                last = self._split(last, word)
                continue
            state = self._state(self.length[last] + 1, {}, 0)
            parent = last
            while parent >= 0 and word not in self.steps[parent]:
                self.steps[parent][word] = state
                parent = self.suffix[parent]
            if parent >= 0:
                self.suffix[state] = self._split(parent, word)
            last = state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, state, length) of the longest known run that ends at each word, if any."""
        state = size = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.suffix[state]
                size = self.length[state]
            state = self.steps[state].get(word, 0)
            size = size + 1 if state else 0
            if size:
                yield end, state, size


class ItemIndex:
    """Finds which windows of which items occur in a document.

    A window is ``window`` consecutive words of an item; an item of fewer words is
    one window as a whole.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int) -> None:
        self.automaton = SuffixAutomaton()
        self.window = window
        for _, words in items:
            self.automaton.add(words)
        # Items by the automaton state that their windows end in, with the window's length.
        self.owners: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        pairs: set[tuple[int, int]] = set()
        for item, words in items:
            size = min(window, len(words))
            pairs.update(zip(words, words[1:]))
            for start in range(len(words) - size + 1):
                self.owners[self._state_of(words[start:start + size])][size].add(item)
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        self.lengths = sorted({size for sizes in self.owners.values() for size in sizes})
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        numbered = [(self._number(a), self._number(b)) for a, b in pairs]
        self.pairs = np.unique(np.array([a * len(self.vocabulary) + b for a, b in numbered], np.int64))

    def _number(self, word: int) -> int:
        return int(np.searchsorted(self.vocabulary, np.uint64(word)))

    def _state_of(self, words: list[int]) -> int:
        state = 0
        for word in words:
            state = self.automaton.steps[state][word]
        return state

    def stretches(self, hashes: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of words, each following on the last as in some item, long enough to hold a window.

        ``breaks`` marks words that begin a text. Every occurrence of a window lies
        within one such run, so the automaton needs to read nothing else.
        """
        if not len(self.vocabulary) or not len(hashes):
            return
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        follows = np.zeros(len(hashes), bool)
        both = np.flatnonzero(known[1:] & known[:-1] & ~breaks[1:]) + 1
        if len(both) and len(self.pairs):
            code = at[both - 1] * len(self.vocabulary) + at[both]
            slot = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            follows[both] = self.pairs[slot] == code
        starts = np.flatnonzero(known & ~follows)
        ends = np.flatnonzero(known & ~np.r_[follows[1:], False]) + 1
        long_enough = ends - starts >= self.shortest
        yield from zip(starts[long_enough].tolist(), ends[long_enough].tolist())

    def search(self, words: list[int]) -> tuple[np.ndarray, set[str]]:
        """Which of the words are hit, and the items whose windows occur."""
        change = np.zeros(len(words) + 1, np.int64)
        items: set[str] = set()
        automaton = self.automaton
        for end, state, size in automaton.matches(words):
            if size < self.shortest:
                continue
            for length in self.lengths:
                if length > size:
                    break
                # The state that stands for the last ``length`` words of the match.
                holder = state
                while automaton.length[automaton.suffix[holder]] >= length:
                    holder = automaton.suffix[holder]
                owners = self.owners.get(holder, {}).get(length)
                if owners:
                    items |= owners
                    change[end - length] += 1
                    change[end] -= 1
        return np.cumsum(change[:-1]) > 0, items


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[int]]]]:
    """The items with words, in blocks of at most ``BLOCK_WORDS`` words (a longer item is one of its own)."""
    items: list[tuple[str, list[int]]] = []
    held = 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = words_of(texts_of(pa.array([row[1]], pa.string())), ALPHANUMERIC).hashes.tolist()
        if not words:
            continue
        if items and held + len(words) > BLOCK_WORDS:
            yield items
            items, held = [], 0
        items.append((row[0], words))
        held += len(words)
    yield items


def _hits_in(index: ItemIndex, words: Words) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
    """(number of words, hit runs of words, items) of each text."""
    breaks = np.zeros(len(words.hashes) + 1, bool)
    breaks[words.first] = True
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    items: dict[int, set[str]] = defaultdict(set)
    for start, end in index.stretches(words.hashes, breaks[:-1]):
        hit, found = index.search(words.hashes[start:end].tolist())
        if found:
            text = int(np.searchsorted(words.first, start, side="right")) - 1
            edges = np.flatnonzero(np.diff(np.r_[False, hit, False]))
            first = start - int(words.first[text])
            spans[text] += [(first + int(a), first + int(b)) for a, b in zip(edges[::2], edges[1::2])]
            items[text] |= found
    for text, n in enumerate(np.diff(words.first).tolist()):
        yield n, spans.get(text, []), sorted(items.get(text, ()))


SPANS = "array<struct<first: int, last: int>>"


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where each document repeats benchmark items.

    ``docs`` has a unique integer ``doc_id`` and a ``text``, ``benchmark`` has
    ``item_id`` and ``text``; further columns are ignored. Words are runs of ASCII
    letters and digits and of characters beyond ASCII, with A-Z folded. A document
    word is hit if it lies in any occurrence of ``window`` consecutive words of an
    item, or of a whole item of fewer words.

    Returns ``doc_id``, ``n_words``, ``hit_spans`` (first word and the word after
    the last, counted from 0; spans found in different blocks of items may
    overlap) and ``items``. Documents that are null, empty or
    clean have no spans and no items; items without words match nothing.
    """
    spark = docs.sparkSession
    row = f"doc_id long, n_words long, hit_spans {SPANS}, items array<string>"
    span_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    parts = []
    for items in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, window)
            for batch in batches:
                for first, part in slices(texts_of(batch.column("text"))):
                    counts, spans, items = zip(*_hits_in(index, words_of(part, ALPHANUMERIC)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, len(part)), pa.array(counts, pa.int64()),
                         pa.array([[{"first": a, "last": b} for a, b in each] for each in spans], span_type),
                         pa.array(items, pa.list_(pa.string()))],
                        names=["doc_id", "n_words", "hit_spans", "items"])

        parts.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, row))
    hits = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            hits = hits.union(part)
        hits = hits.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("hit_spans")).alias("hit_spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return hits


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without what they repeat of the benchmark, in the same columns.

    Hit words are cut out of a text together with what stands between them. A
    document of which more than ``max_coverage`` of the words are hit is left out
    as a whole. All other texts, nulls included, stay as they are.
    """
    hits = benchmark_hits(docs, benchmark, window).where("size(hit_spans) > 0").select(
        F.col("doc_id").alias("_hit_doc_id"), F.col("n_words").alias("_n_words"), F.col("hit_spans").alias("_hit_spans"))
    found = docs.join(hits, F.col("doc_id").cast("long") == F.col("_hit_doc_id"), "left").drop("_hit_doc_id")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed, dropped = {}, set()
            counts, hit_spans = batch.column("_n_words"), batch.column("_hit_spans")
            for row in np.flatnonzero(hit_spans.is_valid().to_numpy(zero_copy_only=False)).tolist():
                spans = _united((span["first"], span["last"]) for span in hit_spans[row].as_py())
                if sum(end - start for start, end in spans) > max_coverage * counts[row].as_py():
                    dropped.add(row)
                    continue
                text = texts_of(batch.column("text").slice(row, 1))
                words = words_of(text, ALPHANUMERIC)
                changed[row] = _without(text.text(0), [(int(words.starts[start]), int(words.ends[end - 1])) for start, end in spans])
            batch = batch.select(columns)
            if changed:
                at = batch.schema.get_field_index("text")
                texts = batch.column(at).to_pylist()
                for row, text in changed.items():
                    texts[row] = text
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch.filter(pa.array([row not in dropped for row in range(batch.num_rows)], pa.bool_()))

    columns = docs.columns
    return found.mapInArrow(clean, docs.schema)


def _united(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch made one."""
    united: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if united and start <= united[-1][1]:
            united[-1] = (united[-1][0], max(end, united[-1][1]))
        else:
            united.append((start, end))
    return united


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """``text`` with the given byte ranges, sorted and apart, cut out."""
    kept, last = [], 0
    for start, end in spans:
        kept.append(text[last:start])
        last = end
    return b"".join([*kept, text[last:]]).decode("utf-8", "replace")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every row of ``documents`` repeats items of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words hit), ``n_items``,
    ``items_sha256`` (of the sorted item ids, comma-joined) and ``contaminated``.
    """
    hits = benchmark_hits(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    words = F.flatten(F.transform("hit_spans", lambda span: F.sequence(span["first"], span["last"] - 1)))
    n_hit = F.size(F.array_distinct(words)).cast("long")
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
