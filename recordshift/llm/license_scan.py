"""License notices in documents, found by fingerprints and aligned word by word.

Short word runs of every template are winnowed: of all runs in a window the one
with the smallest hash is kept. An inverted index from these fingerprints to
their places in the templates picks candidates in a document; a sequence
alignment within a band around the place then tells how much of the template is
there and where, allowing for changed, missing and added words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordshift.llm.license_templates import LICENSE_TEMPLATES
from recordshift.llm.words import ALPHANUMERIC, slices, texts_of, word_runs, words_of


@dataclass(frozen=True)
class LicenseRule:
    """Words per fingerprint, fingerprints per window, the alignment's band, and the least share of a template to report."""

    run_words: int = 3
    window: int = 4
    band: int = 12
    min_coverage: float = 0.7


def winnow(runs: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every window (the last one, where several are equal)."""
    if len(runs) <= window:
        return np.array([int(np.argmin(runs))]) if len(runs) else np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs[::-1], window)
    return np.unique(len(runs) - 1 - (views.argmin(axis=1) + np.arange(len(views))))


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most template words that match ``words`` in order, and the first and last place they match.

    Template word i is compared with the words from i + shift - band to i + shift + band.
    """
    width = 2 * band + 1
    # For each place in the band: matched words so far, and where the first of them was (negated, to prefer late starts).
    best = [(0, -(1 << 40), 0)] * (width + 1)
    top = (0, 0, 0)
    for i, word in enumerate(template.tolist()):
        row: list[tuple[int, int, int]] = []
        for k in range(width):
            at = i + shift - band + k
            here = max(best[k + 1], row[-1] if row else best[k + 1])
            if 0 <= at < len(words) and words[at] == word:
                count, first, _ = best[k]
                here = max(here, (count + 1, first if count else -at, -at))
            row.append(here)
        best = [*row, row[-1]]
        top = max(top, max(row))
    return top[0], -top[1], -top[2] + 1


class TemplateIndex:
    """Fingerprints of the templates and where they stand."""

    def __init__(self, templates: dict[str, str], rule: LicenseRule) -> None:
        self.rule = rule
        self.names = list(templates)
        words = words_of(texts_of(pa.array(list(templates.values()), pa.string())), ALPHANUMERIC)
        self.words = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template, hashes in enumerate(self.words):
            runs = word_runs(hashes, rule.run_words)
            for at in winnow(runs, rule.window).tolist():
                self.places[int(runs[at])].append((template, at))
        self.fingerprints = np.array(sorted(self.places), np.uint64)

    def matches(self, words: np.ndarray, runs: np.ndarray, at: np.ndarray) -> Iterator[tuple[str, int, int, float]]:
        """(template, first word, word after the last, coverage) for the fingerprints found at ``at``."""
        band = self.rule.band
        shifts: dict[int, set[int]] = defaultdict(set)
        for place in at.tolist():
            for template, where in self.places[int(runs[place])]:
                shifts[template].add(place - where)
        found = []
        for template, all_shifts in shifts.items():
            last = None
            for shift in sorted(all_shifts):
                # Fingerprints on nearby diagonals belong to one alignment.
                if last is not None and shift - last <= band // 2:
                    continue
                last = shift
                size = len(self.words[template])
                start = max(0, shift - band)
                count, first, end = align(self.words[template], words[start:shift + size + band], shift - start, band)
                if count >= self.rule.min_coverage * size:
                    found.append((count, template, start + first, start + end, count / size))
        taken: list[tuple[int, int]] = []
        # Where templates overlap, the one with the most words is the notice.
        for _, template, first, end, coverage in sorted(found, key=lambda x: (-x[0], -x[4], x[1], x[2])):
            if all(end <= a or b <= first for a, b in taken):
                taken.append((first, end))
                yield self.names[template], first, end, coverage


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None, rule: LicenseRule = LicenseRule()) -> DataFrame:
    """License notices in every document.

    ``docs`` has an integer ``doc_id`` and a ``text``; further columns are ignored.
    Returns one row per notice: ``doc_id``, ``template``, ``coverage`` (share of
    the template's words found in order), ``start_byte`` and ``end_byte`` in the
    UTF-8 text. Documents without a notice, null and empty ones have no rows.
    """
    templates = LICENSE_TEMPLATES if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, rule)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows: dict[str, list] = {"doc_id": [], "template": [], "coverage": [], "start_byte": [], "end_byte": []}
            for first, part in slices(texts_of(batch.column("text"))):
                words = words_of(part, ALPHANUMERIC)
                runs = word_runs(words.hashes, rule.run_words)
                hits = np.flatnonzero(np.isin(runs, index.fingerprints))
                texts = np.searchsorted(words.first, hits, side="right") - 1
                for text in np.unique(texts).tolist():
                    start, end = int(words.first[text]), int(words.first[text + 1])
                    at = hits[texts == text] - start
                    own = words.hashes[start:end]
                    for name, a, b, coverage in index.matches(own, runs[start:end], at[at <= len(own) - rule.run_words]):
                        rows["doc_id"].append(ids[first + text])
                        rows["template"].append(name)
                        rows["coverage"].append(coverage)
                        rows["start_byte"].append(int(words.starts[start + a] - part.offsets[text]))
                        rows["end_byte"].append(int(words.ends[start + b - 1] - part.offsets[text]))
            yield pa.RecordBatch.from_pydict(rows, schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("template", pa.string()), ("coverage", pa.float64()),
                        ("start_byte", pa.int64()), ("end_byte", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, template string, coverage double, start_byte long, end_byte long")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in all rows of ``documents``."""
    return license_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
