"""Round trips through files: manifests as CSV, the store listing, file copies."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from recordshift.sources.manifest import roundtrip_manifests


def _manifest_rows():
    # Made-up file names chosen to stress CSV quoting, not real documents.
    names = ['a,b "quoted".pdf', "NA", "", None, "  outer  ", "line\nbreak.doc", "back\\slash.rtf", "文件.png",
             '"', "\\N", "x" * 400]
    rows = []
    for i, name in enumerate(names, start=1):
        kind = "scan" if i % 2 else "letter"
        rows.append((kind, i, 100 + i, name, None if i == 4 else f"{i:032x}", 7, dt.date(2020, 1, i),
                     "image_attachment", ".pdf", f"{i}.pdf"))
    return rows


def test_manifest_csv_roundtrip_keeps_every_value(spark):
    schema = ("kind string, id long, attached_file_id long, filename string, hash string, tgt_patient_id long, "
              "document_date date, source_table string, file_extension string, target_file string")
    df = spark.createDataFrame(_manifest_rows(), schema)
    back = roundtrip_manifests(spark, df, tempfile.mkdtemp(prefix="manifest-test-"))
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: (r[0], r[1]))
    assert got == sorted(_manifest_rows(), key=lambda r: (r[0], r[1]))


def _tree(root, files):
    for rel, size in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(b"x" * size)


def test_manifest_keeps_text_that_looks_like_null(spark):
    from recordshift.sources.manifest import MANIFEST_FIELDS, roundtrip_manifests

    names = ["\\N", "\\\\N", None, "", "a\\N", '\\"']
    schema = "kind string, id long, " + ", ".join(f"{n} {t.simpleString()}" for n, t in MANIFEST_FIELDS)
    rows = [("scan", i, i, name, "h", 1, None, "t", "pdf", name) for i, name in enumerate(names)]
    back = roundtrip_manifests(spark, spark.createDataFrame(rows, schema), tempfile.mkdtemp(prefix="manifest-test-"))
    assert {r.id: (r.filename, r.target_file) for r in back.collect()} == {i: (n, n) for i, n in enumerate(names)}


def test_append_rows_to_a_folder_types_rows_as_the_target(spark):
    from recordshift.sources.target import TARGET_SCHEMAS, append_rows

    base = tempfile.mkdtemp(prefix="append-test-")
    rows = spark.createDataFrame([(1, "Mr", 100), (2, None, None)], "id int, name string, order_by long")
    append_rows(rows, base, "titles")
    append_rows(rows.limit(1), base, "titles")
    back = spark.read.parquet(f"{base}/titles")
    assert back.schema == TARGET_SCHEMAS["titles"] or [f.dataType for f in back.schema] == [
        f.dataType for f in TARGET_SCHEMAS["titles"]]
    assert sorted(r.id for r in back.collect()) == [1, 1, 2]
    assert back.where("created_at is not null").count() == 0
