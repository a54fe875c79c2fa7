"""Toxic texts found by a string-kernel support vector machine.

Words are compared with the gap-weighted subsequence kernel: it counts common
subsequences of letters, less for every letter skipped, so an insult with extra
or missing characters still resembles the plain one. A text is described by how
closely its best matching word resembles each of a few landmark words (the
Nystrom method: the kernel is known through its values at the landmarks), and a
linear support vector machine over that description separates the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordshift.llm.words import SPACED, Texts, Words, slices, texts_of, words_of
from recordshift.session import work_dir

ORDER = 3  # letters in a counted subsequence
DECAY = 0.5  # weight of each position that a subsequence spans
PIECE = 24  # longer words are compared piece by piece, half a piece apart
WHOLE = 4  # landmarks of so few letters are not looked for within longer words
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"


@dataclass(frozen=True)
class ToxicityRule:
    """How the model is fitted.

    At most ``training_rows`` labelled rows are learned from. Landmarks are chosen
    from the ``candidates`` most telling words of at least ``min_documents`` rows
    whose log-likelihood ratio reaches ``evidence``; there are as many as the labels support. ``cost`` is what the support vector machine pays for an error.
    """

    training_rows: int = 10_000
    candidates: int = 2_000
    min_documents: int = 3
    evidence: float = 8.0
    cost: float = 10.0


def _letters(data: np.ndarray) -> np.ndarray:
    """Codes of case-folded characters; 0 for ASCII characters that are no letters."""
    codes = np.arange(256)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return np.where((codes >= 97) & (codes <= 122) | (codes >= 128), codes, 0).astype(np.uint8)[data]


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gap-weighted common subsequences of ``ORDER`` letters, row by row.

    Both arguments are matrices of letter codes with one word per row; code 0 is
    skipped as if it were not there.
    """
    n, width = right.shape
    # partial[k][:, j]: subsequences of k letters within the first j letters of the
    # right word, weighted by their span up to the current ends of both words.
    partial = [np.ones((n, width + 1), np.float32)] + [np.zeros((n, width + 1), np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(n, np.float32)
    present = right != 0
    for letter in left.T:
        there = letter != 0
        if not there.any():
            continue
        same = (right == letter[:, None]) & present & there[:, None]
        total += (same * partial[ORDER - 1][:, :-1]).sum(axis=1) * np.float32(DECAY ** 2)
        for k in range(ORDER - 1, 0, -1):
            gain = same * partial[k - 1][:, :-1] * np.float32(DECAY ** 2)
            running = np.zeros(n, np.float32)
            decay = np.where(there, np.float32(DECAY), np.float32(1))
            for j in range(width):
                running = np.where(present[:, j], running * np.float32(DECAY) + gain[:, j], running)
                partial[k][:, j + 1] = partial[k][:, j + 1] * decay + running
    return total


def _letter_sets(words: np.ndarray) -> np.ndarray:
    """One bit per letter that a word contains."""
    bits = np.where(words > 0, np.uint32(1) << (words % 32).astype(np.uint32), np.uint32(0))
    return np.bitwise_or.reduce(bits, axis=1)


def _matrix(words: list[str]) -> np.ndarray:
    rows = [word.encode()[:PIECE].ljust(PIECE, b"\0") for word in words]
    return _letters(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, PIECE))


class Landmarks:
    """Resemblance of words to the landmark words, between 0 and 1."""

    def __init__(self, words: list[str]) -> None:
        matrix = _matrix(words)
        self.width = int((matrix > 0).sum(axis=1).max(initial=1))
        self.matrix = matrix[:, :self.width]
        self.sets = _letter_sets(matrix)
        self.own = subsequence_kernel(self.matrix, self.matrix)
        # A few ASCII letters occur within many innocent words, so these must match as a whole.
        self.whole = ((matrix > 0).sum(axis=1) <= WHOLE) & (matrix < 128).all(axis=1)
        self.known = np.empty(0, np.uint64)
        # Row 0 stands for the many words that resemble no landmark.
        self.row_of = np.empty(0, np.int32)
        self.rows = np.zeros((1, len(words)), np.float32)

    def compare(self, words: np.ndarray) -> np.ndarray:
        """Kernel of each word with each landmark, as a share of the landmark's with itself.

        Words that lack more than one of a landmark's letters count as unlike it. With short
        landmarks, the share is that of the longer word's kernel with itself.
        """
        values = np.zeros((len(words), len(self.sets)), np.float32)
        sets = _letter_sets(words)
        for j, letters in enumerate(self.sets):
            near = np.flatnonzero(np.bitwise_count(letters & ~sets) <= 1)
            for start in range(0, len(near), 20_000):
                rows = near[start:start + 20_000]
                right = np.broadcast_to(self.matrix[j], (len(rows), self.width))
                if self.whole[j]:
                    values[rows, j] = self._compare_whole(words[rows], j)
                else:
                    values[rows, j] = np.minimum(subsequence_kernel(words[rows], right) / self.own[j], 1)
        return values

    def _compare_whole(self, words: np.ndarray, j: int) -> np.ndarray:
        landmark = self.matrix[j][self.matrix[j] > 0]
        letters = (words > 0).sum(axis=1)
        values = np.zeros(len(words), np.float32)
        near = np.flatnonzero((letters >= len(landmark)) & (letters <= 2 * len(landmark)))
        near_words = words[near]
        if len(landmark) >= ORDER:
            right = np.broadcast_to(self.matrix[j], (len(near), self.width))
            own = np.maximum(subsequence_kernel(near_words, near_words), self.own[j])
            values[near] = subsequence_kernel(near_words, right) / own
        else:  # too short for the kernel: the same letters or nothing
            values[near] = [np.array_equal(word[word > 0], landmark) for word in near_words]
        return values

    def profiles(self, texts: Texts) -> np.ndarray:
        """Best resemblance of any word of each text to each landmark (0 for texts without words)."""
        words = _joined_letters(words_of(texts, SPACED))
        hashes, at = np.unique(words.hashes, return_index=True)
        self._forget_others(hashes)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            self._learn(hashes[new], texts.data, words.starts[at[new]], words.ends[at[new]])
        rows = self.row_of[np.searchsorted(self.known, words.hashes)]
        like = np.flatnonzero(rows)
        result = np.zeros((len(texts), self.rows.shape[1]), np.float32)
        if len(like):
            text = np.repeat(np.arange(len(texts)), np.diff(words.first))[like]
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            result[text[starts]] = np.maximum.reduceat(self.rows[rows[like]], starts)
        return result

    def _forget_others(self, hashes: np.ndarray) -> None:
        """When the memory is full, keep only the words asked for now."""
        if len(self.known) > 1_000_000 or self.rows.size > 8_000_000:
            keep = np.isin(self.known, hashes)
            used, row_of = np.unique(np.r_[0, self.row_of[keep]], return_inverse=True)
            self.known, self.row_of, self.rows = self.known[keep], row_of[1:].astype(np.int32), self.rows[used]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Compare words not met before and remember them."""
        pieces = np.maximum(1, -(-(ends - starts - PIECE // 2) // (PIECE // 2)))
        owner = np.repeat(np.arange(len(hashes)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        index = (starts[owner] + nth * (PIECE // 2))[:, None] + np.arange(PIECE)
        letters = np.where(index < ends[owner][:, None], _letters(data[np.minimum(index, len(data) - 1)]), 0)
        values = np.maximum.reduceat(self.compare(letters), np.cumsum(pieces) - pieces)
        like = values.any(axis=1)
        row_of = np.where(like, len(self.rows) + np.cumsum(like) - 1, 0).astype(np.int32)
        known, row_of = np.concatenate([self.known, hashes]), np.concatenate([self.row_of, row_of])
        order = np.argsort(known)
        self.known, self.row_of, self.rows = known[order], row_of[order], np.concatenate([self.rows, values[like]])


def _joined_letters(words: Words) -> Words:
    """Words with each run of three or more single characters, as in ``s p a c e d``, made one word."""
    single = words.ends - words.starts == 1
    joins = np.zeros(len(single), bool)
    joins[1:] = single[1:] & single[:-1]
    joins[words.first[words.first < len(single)]] = False
    if not joins.any():
        return words
    begins = np.flatnonzero(~joins)
    lasts = np.r_[begins[1:], len(single)] - 1
    hashes = words.hashes[begins].copy()
    for k in np.flatnonzero(lasts > begins):
        for word in words.hashes[begins[k] + 1:lasts[k] + 1].tolist():
            hashes[k] = (int(hashes[k]) * 0x9E3779B97F4A7C15 + word) % (1 << 64)
    return Words(hashes, words.starts[begins], words.ends[lasts], np.searchsorted(begins, words.first))


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, and weights that turn a text's profile into a score."""

    words: list[str]
    weights: np.ndarray
    offset: float

    def scores(self, profiles: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_with_best(profiles) @ self.weights + self.offset, -30, 30)))


def _with_best(profiles: np.ndarray) -> np.ndarray:
    """Profiles and, last, the best resemblance to any landmark: one insult is enough to make a text toxic."""
    return np.c_[profiles, profiles.max(axis=1, initial=0)]


def _landmark_words(rows: DataFrame, rule: ToxicityRule) -> list[str]:
    """Words whose presence says most about the label, by the log-likelihood ratio.

    A word that resembles a better one is passed over, and so is a word that says
    little about the texts without a better one: it may be a chance word of a toxic
    text that was copied often. The more words are judged, the more it has to say.
    """
    text = F.lower("text")
    # Scripts without spaces are taken in pairs of characters.
    pairs = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(f"([{UNSPACED}]{{2,}})")), lambda run: F.transform(
        F.sequence(F.lit(1), F.length(run) - 1), lambda at: F.substring(run, at, F.lit(2)))))
    texts = rows.select("toxic", F.array_distinct(F.concat(F.split(text, rf"[^\p{{L}}]+|[{UNSPACED}]+"), pairs)).alias("words"))
    both = rows.agg(F.count("*"), F.sum("toxic")).first()
    n, toxic = both[0], both[1] or 0
    counts = texts.select("toxic", F.explode("words").alias("word")).where(F.length("word") > 1).groupBy("word").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("k")).where(F.col("n") >= rule.min_documents)

    def part(observed, expected):
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    share = toxic / max(n, 1)
    told = part(F.col("k"), F.col("n") * share) + part(F.col("n") - F.col("k"), F.col("n") * (1 - share))
    best = counts.where((F.col("k") > F.col("n") * share) & (told >= rule.evidence)).orderBy(told.desc(), F.length("word"), "word").limit(rule.candidates).select("word", told.alias("told")).collect() if 0 < toxic < n else []
    candidates, evidence = [row["word"] for row in best], np.array([row["told"] for row in best])
    place = {word: j for j, word in enumerate(candidates)}
    # One row per toxic text, of which there are ``training_rows`` at most.
    held = texts.where("toxic = 1").select(F.array_intersect("words", F.lit(candidates)).alias("words")).collect() if candidates else []
    has = np.zeros((len(held), len(candidates)), bool)
    for i, row in enumerate(held):
        has[i, [place[word] for word in row["words"]]] = True
    letters, totals, left, chosen = _matrix(candidates), has.sum(axis=0), np.ones(len(candidates), bool), []
    for j, word in enumerate(candidates):
        if left[j]:
            chosen.append(word)
            left &= (Landmarks([word]).compare(letters)[:, 0] < 0.4) & (
                evidence * (1 - has[has[:, j]].sum(axis=0) / totals) >= np.log(len(candidates)))
    return chosen


def _profiles_of(docs: DataFrame, words: list[str], carried: str) -> DataFrame:
    """The profile of each text, with one integer column carried along."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(words)
        for batch in batches:
            for first, part in slices(texts_of(batch.column("text"))):
                profiles = pa.array(list(landmarks.profiles(part)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column(carried).slice(first, len(part)), profiles], names=[carried, "profile"])

    return docs.select(F.col(carried).cast("long"), "text").mapInArrow(describe, f"{carried} long, profile array<float>")


def _separate(profiles: np.ndarray, labels: np.ndarray, kernel: np.ndarray, cost: float) -> tuple[np.ndarray, float]:
    """Weights and offset of a support vector machine with squared hinge loss, scaled to log-odds."""
    values, vectors = np.linalg.eigh(kernel)
    keep = values > 1e-3 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    x = np.c_[profiles @ whiten, profiles.max(axis=1), np.ones(len(profiles))]
    y = np.where(labels > 0, 1.0, -1.0)
    ridge = np.eye(x.shape[1]) / cost
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    active = np.ones(len(y), bool)
    for _ in range(50):
        w = np.linalg.solve(x[active].T @ x[active] + ridge, x[active].T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    slope, shift = calibrate(x @ w, labels > 0)
    return np.r_[whiten @ w[:-2], w[-2]] * slope, float(w[-1] * slope + shift)


def calibrate(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into log-odds of the label.

    Newton's method on the logistic loss; a step that would raise the loss is
    halved, so it cannot diverge, and the slope is never negative.
    """
    x = np.c_[margins, np.ones(len(margins))]
    sign, scale = np.where(positive, 1.0, -1.0), np.array([1.0, 0.0])

    def loss(scale: np.ndarray) -> float:
        return float(np.logaddexp(0, -sign * (x @ scale)).sum() + 5e-4 * scale @ scale)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (positive - p) - 1e-3 * scale)
        while loss(scale + step) > loss(scale) and np.abs(step).max() > 1e-9:
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        scale = scale + step
    return max(float(scale[0]), 0.0), float(scale[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rule: ToxicityRule = ToxicityRule()) -> ToxicityModel:
    """Fit the model on labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1; null rows are ignored). If there are more than ``training_rows``
    labels, that many are taken in a pseudo-random order of their ids. Without
    labels of both kinds every text scores the share of toxic labels (0 if none).
    """
    spark = docs.sparkSession
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(rule.training_rows)
    folder = work_dir(spark, "toxicity")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").write.parquet(folder)
    rows = spark.read.schema("toxic int, text string").parquet(folder)
    words = _landmark_words(rows, rule)
    if not words:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel([], np.zeros(1), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    found = _profiles_of(rows, words, "toxic").collect()
    kernel = Landmarks(words).compare(_matrix(words)).astype(float)
    profiles, targets = np.array([row["profile"] for row in found]), np.array([row["toxic"] for row in found])
    return ToxicityModel(words, *_separate(profiles, targets, (kernel + kernel.T) / 2, rule.cost))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more likely toxic) of every document.

    Whole texts are read, whatever their length. Null and empty texts get the
    score of a text that resembles no landmark.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(model.words) if model.words else None
        for batch in batches:
            for first, part in slices(texts_of(batch.column("text"))):
                profiles = landmarks.profiles(part) if landmarks else np.zeros((len(part), 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(model.scores(profiles).astype(float))],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, in one pass without a shuffle."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(model.words) if model.words else None
        for batch in batches:
            for first, part in slices(texts_of(batch.column("text"))):
                profiles = landmarks.profiles(part) if landmarks else np.zeros((len(part), 0))
                yield batch.slice(first, len(part)).filter(pa.array(model.scores(profiles) < limit))

    return docs.mapInArrow(keep, docs.schema)


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from four fifths of ``labels``.

    Returns ``doc_id``, ``held_out`` (the document's label, if any, was not learned
    from), ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~_held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
