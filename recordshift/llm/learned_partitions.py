"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into balanced parts
with few edges between them, and a small neural network learns to tell the parts
in which a vector's neighbours lie. It assigns every vector to its most probable
part and sends a query to several; candidates there are ranked by their exact
distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Vectors that one task compares with its queries.
BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class PartitionRule:
    """Sampled vectors at most, distinct vectors per part, neighbours in the graph, and the share of neighbours to reach."""

    sample: int = 8_000
    part_rows: int = 4_000
    max_parts: int = 256
    graph_neighbours: int = 10
    coverage: float = 0.98


def _nearest(queries: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` nearest vectors of every query, unordered."""
    squares = (vectors ** 2).sum(axis=1)
    return np.concatenate([
        np.argpartition(squares - 2 * queries[i:i + 256] @ vectors.T, min(count, len(vectors)) - 1, axis=1)[:, :count]
        for i in range(0, len(queries), 256)])


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """A part for every vector: equal parts first, then moves along the graph that keep them balanced."""
    part = np.zeros(len(vectors), np.int64)
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        # Halve the largest group across its main direction.
        rows = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ main)]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for number, rows in enumerate(groups):
        part[rows] = number
    room = int(1.2 * len(vectors) / parts) + 1
    for _ in range(20):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            target = votes[row].argmax()
            if sizes[target] < room:
                sizes[part[row]] -= 1
                sizes[target] += 1
                part[row] = target
                moved += 1
        if moved < len(vectors) // 500 + 1:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that gives each part's probability, and how many parts a query visits."""

    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    scale: float
    probes: int

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return _forward(self.layers, vectors * self.scale)[1]


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, bias, second, last = layers
    hidden = np.maximum(x @ first + bias, 0)
    logits = hidden @ second + last
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return hidden, odds / odds.sum(axis=1, keepdims=True)


def _train(x: np.ndarray, target: np.ndarray, hidden: int = 128, epochs: int = 40) -> tuple[np.ndarray, ...]:
    """Adam on the cross entropy with the neighbours' parts."""
    random = np.random.default_rng(7)
    layers = [random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, np.sqrt(1 / hidden), (hidden, target.shape[1])), np.zeros(target.shape[1])]
    mean, spread = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
            step += 1
            active, found = _forward(tuple(layers), x[rows])
            error = (found - target[rows]) / len(rows)
            back = (error @ layers[2].T) * (active > 0)
            for w, m, v, g in zip(layers, mean, spread, (x[rows].T @ back, back.sum(axis=0), active.T @ error, error.sum(axis=0))):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_router(vectors: np.ndarray, parts: int, rule: PartitionRule) -> Router:
    """Fit parts and network on sampled vectors; enough parts are visited to reach the wanted share of neighbours."""
    graph = _nearest(vectors, vectors, rule.graph_neighbours + 1)
    part = balanced_parts(vectors, graph, parts)
    target = np.zeros((len(vectors), parts))
    np.add.at(target, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
    scale = float(1 / (vectors.std() + 1e-30))
    layers = _train(vectors * scale, target)
    likely = _forward(layers, vectors * scale)[1]
    rank = np.empty(likely.shape, np.int64)
    np.put_along_axis(rank, np.argsort(-likely, axis=1), np.arange(parts)[None, :], axis=1)
    needed = np.take_along_axis(rank, likely.argmax(axis=1)[graph], axis=1)
    probes = next(n for n in range(1, parts + 1) if (needed < n).mean() >= rule.coverage)
    # One more, as the network knows the sample better than the rest.
    return Router(layers, scale, min(parts, probes + 1))


def _usable(vectors: DataFrame) -> DataFrame:
    numbers = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull()).where(numbers & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double")).alias("embedding"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)


def nearest_neighbours(vectors: DataFrame, is_query: str, count: int = 10, rule: PartitionRule = PartitionRule()) -> DataFrame:
    """The nearest found vectors of every query, by Euclidean distance.

    ``vectors`` has a unique integer ``vec_id`` and an ``embedding`` (numbers);
    further columns are ignored. ``is_query`` is an SQL condition on ``vec_id``.
    Vectors that are null, zero, hold a null or a non-finite number, or differ in
    length from most others take no part.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double
    precision; a query's own row is left out and equal distances rank by
    ``vec_id``. Equal vectors are searched as one, of which the first ids that can
    be among the results are kept.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors)
    rows = rows.where(F.size("embedding") == (rows.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 0))
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = rows.withColumn("nth", nth).where(F.col("nth") <= count + 1).groupBy("embedding").agg(
        F.array_sort(F.collect_list("vec_id")).alias("ids"))
    n = distinct.count()
    parts = int(min(rule.max_parts, max(1, n // rule.part_rows)))
    router = None
    if parts > 1:
        sample = distinct.orderBy(F.xxhash64(F.get("ids", F.lit(0)))).limit(rule.sample).select("embedding").toArrow()
        router = spark.sparkContext.broadcast(fit_router(_matrix(sample.column("embedding")), parts, rule))
    blocks = max(1, round(n / parts / BLOCK_ROWS))

    def assign(visits: bool):
        def run(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                if router is None:
                    chosen = np.zeros((batch.num_rows, 1), np.int64)
                else:
                    likely = router.value.probabilities(_matrix(batch.column("embedding")))
                    chosen = np.argsort(-likely, axis=1)[:, :router.value.probes if visits else 1]
                yield batch.append_column("parts", pa.array(list(chosen.astype(np.int32)), pa.list_(pa.int32())))
        return run

    indexed = distinct.mapInArrow(assign(False), "embedding array<double>, ids array<long>, parts array<int>").select(
        F.get("parts", F.lit(0)).alias("part"), F.pmod(F.xxhash64("ids"), F.lit(blocks)).cast("int").alias("block"), "ids", "embedding")
    queries = rows.where(is_query).select("vec_id", "embedding").mapInArrow(
        assign(True), "vec_id long, embedding array<double>, parts array<int>").select(
        F.explode("parts").alias("part"), "vec_id", "embedding").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if queries.num_rows and index.num_rows:
            wanted, known = _matrix(queries.column("embedding")), _matrix(index.column("embedding"))
            ids = index.column("ids").to_pylist()
            near = _nearest(wanted, known, count + 6)
            for query, vector, places in zip(queries.column("vec_id").to_pylist(), wanted, near):
                distances = np.sqrt(((known[places] - vector) ** 2).sum(axis=1))
                hits = sorted((float(d), i) for d, place in zip(distances, places) for i in ids[place] if i != query)
                if len(places) < len(known) and (len(hits) < count or hits[count - 1][0] >= distances.max() * (1 - 1e-9)):
                    # Vectors beyond those looked up may be as near as the last one taken.
                    distances = np.sqrt(((known - vector) ** 2).sum(axis=1))
                    last = np.partition(distances, len(places) - 1)[len(places) - 1] * (1 + 1e-9)
                    places = np.flatnonzero(distances <= last)
                    hits = sorted((float(distances[place]), i) for place in places for i in ids[place] if i != query)
                found += [(query, i, d) for d, i in hits[:count]]
        query_ids, vec_ids, scores = zip(*found) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    hits = queries.groupBy("part", "block").cogroup(indexed.groupBy("part", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten neighbours of every hundredth row of ``embeddings``."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 100 = 0")
