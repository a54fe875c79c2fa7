"""Merkle manifest of a dataset: one root digest proves every document.

Each source has its own tree, and the trees' roots form one more tree. A node is
labelled with the interval of leaf ranks that it covers. At level k, a node's
interval lies in bucket ``first div 16^k``, so a node finds its ancestor by an
equality join on tree and bucket, and containment confirms it. Its siblings are what
the parent's interval holds besides its own. Every join has sixteen rows per key at
most, however large a source is.

    leaves = documents.select("doc_id", "source", leaf_digest().alias("leaf"))
    manifest(leaves)        # root, subroot and proof of every document
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordshift.operators.keys import assign_ids
from recordshift.session import cut_lineage

ARITY = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_STEPS = "cast(array() as array<struct<left: string, right: string>>)"


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document row; ``replaced`` gives other values for some of its fields.

    A field counts as its length in bytes, a colon and its value, or ``-`` if it is
    null, so no two different rows have equal input.
    """
    values = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Inner nodes by level, from the lowest; each keeps the ``parts`` it was made from.

    ``leaves`` has ``tree``, ``size`` (leaves in the tree), ``first`` and ``last`` (both the rank) and ``digest``.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes, covered = [], leaves, 1
    while covered < largest:
        grouped = nodes.where(F.col("size") > covered).groupBy("tree", "size", F.expr(f"first div {covered * ARITY}").alias("bucket"))
        parts = grouped.agg(F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("parts"))
        nodes = cut_lineage(parts.select(
            "tree", "size", "bucket", F.col("parts")[0]["first"].alias("first"), F.element_at("parts", -1)["last"].alias("last"),
            digest(_joined(F.col("parts"))).alias("digest"), "parts"))
        levels.append(nodes)
        covered *= ARITY
    return levels


def _with_steps(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``leaves`` with ``steps``: for each level up to the root, the digests left and right of the path, joined."""
    above = None
    for level in range(len(levels), -1, -1):
        nodes = leaves if level == 0 else levels[level - 1]
        if above is None:
            above = nodes.withColumn("steps", F.expr(_NO_STEPS))
            continue
        parents = above.select(F.col("tree").alias("_tree"), F.col("bucket").alias("_bucket"), F.col("first").alias("_first"),
                               F.col("last").alias("_last"), F.col("parts").alias("_parts"), F.col("steps").alias("_steps"))
        inside = ((F.col("tree") == F.col("_tree")) & (F.expr(f"first div {ARITY ** (level + 1)}") == F.col("_bucket"))
                  & (F.col("first") >= F.col("_first")) & (F.col("last") <= F.col("_last")))
        siblings = F.struct(_joined(F.filter("_parts", lambda part: part["last"] < F.col("first"))).alias("left"),
                            _joined(F.filter("_parts", lambda part: part["first"] > F.col("last"))).alias("right"))
        steps = F.when(F.col("_tree").isNull(), F.expr(_NO_STEPS)).otherwise(F.concat(F.array(siblings), F.col("_steps")))
        above = nodes.join(parents, inside, "left").select(*nodes.columns, steps.alias("steps"))
    return above


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``size`` of their tree and their rank in it, as an interval of one."""
    numbered = assign_ids(rows, ["tree", *order], out="_rank")
    trees = numbered.groupBy(F.col("tree").alias("_tree")).agg(F.count(F.lit(1)).alias("size"), F.min("_rank").alias("_start"))
    rank = F.col("_rank") - F.col("_start")
    return numbered.join(trees, F.col("tree") == F.col("_tree")).select(*rows.columns, "size", rank.alias("first"), rank.alias("last"))


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree`` and the digest of its root: the node that covers every leaf."""
    tops = [nodes.where((F.col("first") == 0) & (F.col("last") == F.col("size") - 1)).select("tree", "digest") for nodes in (leaves, *levels)]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


def manifest(leaves: DataFrame) -> DataFrame:
    """The root of all documents and, for each one, the proof that it belongs to it.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf``, and may have ``received``: the
    digest of the document as it is now, where that can differ (``leaf`` if missing).
    Within a source, leaves ascend by ``doc_id`` (nulls first; equal ones by digest).
    Sources ascend by their bytes, null first; null and empty are different sources.
    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all sibling digests from
    the leaf up), ``folded_root`` (computed from ``received`` and the siblings) and ``verified``.
    """
    received = F.col("received") if "received" in leaves.columns else F.col("leaf")
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"), "doc_id",
                         F.col("leaf").alias("digest"), received.alias("received"))
    documents = cut_lineage(_ranked(rows, ["doc_id", "digest"]))
    levels = _levels(documents)
    subroots = _roots(documents, levels).select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    subroots = cut_lineage(_ranked(subroots, ["source_tree"]))
    upper = _levels(subroots)
    root = _roots(subroots, upper).select(F.col("tree").alias("_all"), F.col("digest").alias("root"))
    sources = _with_steps(subroots, upper).join(root, F.col("tree") == F.col("_all")).select(
        F.col("source_tree").alias("_source"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("_above"))
    proved = _with_steps(documents, levels).join(sources, F.col("tree") == F.col("_source")).withColumn("steps", F.concat("steps", "_above"))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    folded = F.aggregate("steps", F.col("received"), lambda below, step: digest(F.concat(step["left"], below, step["right"])))
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
