"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from recordshift.llm.merkle import leaf_digest, manifest


def plain_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for every leaf, the digests left and right of its path, level by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
    root, above = plain_tree([plain_digest("".join(run)) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1:])), *up] for run, up in zip(runs, above) for k in range(len(run))]


def test_every_document_has_a_proof(spark):
    # Sources of 1, 16, 17, 257 and 20 documents, one of them without a name.
    sizes = {"one": 1, "": 16, "b": 17, "Ä": 257, None: 20}
    rows = [(1000 * k + i, source, None if i % 7 == 0 else "en", i, None if i % 5 == 0 else f"Text {i % 3}", "x")
            for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, tree string")
    changed = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))  # altered for the test
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"), leaf_digest(text=changed).alias("received"))
    found = {row.doc_id: row for row in manifest(leaves).collect()}

    def leaf(row, text):
        return plain_digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    trees = {source: plain_tree([leaf(row, row[4]) for row in rows if row[1] == source]) for source in sizes}
    order = sorted(sizes, key=lambda source: (source is not None, (source or "").encode()))
    root, tops = plain_tree([trees[source][0] for source in order])
    assert len(found) == len(rows)
    for source, top in zip(order, tops):
        for row, steps in zip([row for row in rows if row[1] == source], trees[source][1]):
            steps, folded = steps + top, leaf(row, row[4].lower() if row[4] and row[0] % 3 == 0 else row[4])
            for left, right in steps:
                folded = plain_digest(left + folded + right)
            assert tuple(found[row[0]]) == (row[0], leaf(row, row[4]), trees[source][0], root,
                                            plain_digest("".join(left + right for left, right in steps)), folded, folded == root)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(None, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"))
    row = manifest(leaves).first()
    assert row.root == row.subroot == row.leaf == plain_digest("-----") and row.verified and row.proof_sha256 == plain_digest("")
    assert manifest(leaves.limit(0)).count() == 0
