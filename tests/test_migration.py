"""Whole-migration properties: re-runs add nothing, a stopped run resumes exactly, keys resolve."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from recordshift.operators import keys
from recordshift.plans.config import DEFAULT_CONFIG
from recordshift.plans.migration import Migration
from recordshift.plans.runner import run_migration


class Stop(RuntimeError):
    pass


def _report(df):
    return {r.table_name: (r.rows_added, r.total_rows) for r in df.collect()}


@pytest.fixture(scope="module")
def first_run(spark, data_root):
    source = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="target-test-")
    return source, root, _report(run_migration(spark, source, root, DEFAULT_CONFIG, copy=False))


def test_first_run_report_matches_reference_sql(spark, first_run):
    from frames import rows_of_duckdb
    from recordshift.plans.reference_sql import MIGRATION_REPORT_SQL

    source, _, first = first_run
    want = rows_of_duckdb(MIGRATION_REPORT_SQL, source, ["table_name", "rows_added", "total_rows"])
    assert sorted((t, a, n) for t, (a, n) in first.items()) == sorted(want)


def test_second_run_adds_nothing(spark, first_run):
    source, root, first = first_run
    assert first["patients"][0] > 0 and first["appointments"][0] > 0
    second = _report(run_migration(spark, source, root, DEFAULT_CONFIG, copy=False))
    assert {t: v[0] for t, v in second.items()} == {t: 0 for t in first}
    assert {t: v[1] for t, v in second.items()} == {t: v[1] for t, v in first.items()}


@pytest.mark.parametrize("stop_at", [("04_patients", "episodes__added"), ("09_manifests", "manifests"), ("12_scans", "scan_documents__added"), ("14_final", "final.json")])
def test_stopped_run_resumes_to_the_same_state(spark, first_run, stop_at, monkeypatch):
    source, _, first = first_run
    root = tempfile.mkdtemp(prefix="resume-test-")

    def hook(step, table):
        if (step, table) == stop_at:
            raise Stop()

    with pytest.raises(Stop):
        run_migration(spark, source, root, DEFAULT_CONFIG, on_write=hook, copy=False)
    if stop_at[0] == "14_final":  # every step is stored, so nothing is numbered again
        monkeypatch.setattr(keys, "cut_lineage", None)
    resumed = _report(run_migration(spark, source, root, DEFAULT_CONFIG, copy=False))
    assert resumed == first


def test_translated_keys_resolve_and_ids_are_consecutive(spark, data_root):
    m = Migration(spark, f"{data_root}/odd")
    patients, contacts, links = m.patients, m.contacts, m.patient_contacts
    ids = sorted(r.id for r in patients.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert links.join(patients, links.patient_id == patients.id, "left_anti").count() == 0
    assert links.join(contacts, links.contact_id == contacts.id, "left_anti").count() == 0
    manifests = m.manifests
    for kind in ("scan", "letter"):
        kid = sorted(r.id for r in manifests.where(F.col("kind") == kind).select("id").collect())
        assert kid == list(range(1, len(kid) + 1))
    catalog = m.classified.count()
    dropped = m.classified.count() - manifests.count()
    assert dropped >= 0 and catalog > 0
    flags = m.primary_contacts.where(F.col("contact_type_id").isin(3, 11, 4)).groupBy("patient_id", "contact_type_id")
    assert flags.agg(F.sum("primary").alias("n")).where("n <> 1").count() == 0


def test_numbering_does_not_depend_on_partitioning(spark, data_root):
    source = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = {r.src_patient_id: r.id for r in Migration(spark, source).patients.collect()}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = {r.src_patient_id: r.id for r in Migration(spark, source).patients.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_schema_mismatch_is_reported_and_blocks_the_load(spark, data_root):
    from pyspark.sql import functions as F

    from recordshift import jobs
    from recordshift.plans.runner import SchemaMismatch
    from recordshift.sources.extract import SOURCE_TABLES

    source = f"{data_root}/sf0.001"
    copy = tempfile.mkdtemp(prefix="extract-test-")
    for name in SOURCE_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "insurance":
            df = df.withColumn("insurance_id", F.col("insurance_id").cast("string"))
        df.write.parquet(f"{copy}/{name}.parquet")
    report = {r.table_name: r for r in jobs.validate_source_extract(spark, copy).collect()}
    assert report["insurance"].schema_matches is False and report["insurance"].rows == 60
    assert all(r.schema_matches for n, r in report.items() if n != "insurance")
    with pytest.raises(SchemaMismatch):
        run_migration(spark, copy, tempfile.mkdtemp(prefix="target-test-"), DEFAULT_CONFIG, copy=False)


def test_manifests_and_dropped_rows_partition_the_catalog(spark, data_root):
    from recordshift.plans import documents as docs

    m = Migration(spark, f"{data_root}/odd")
    key = ["attached_file_id", "filename", "hash", "src_patient_id", "document_date"]
    kept = m.manifests.join(m.patient_ids.withColumnRenamed("id", "tgt_patient_id"), "tgt_patient_id").select(*key)
    dropped = docs.dropped_documents(m.classified, m.reconciled, m.patient_ids, m.initial["letters"],
                                     m.initial["scan_documents"]).select(*key)
    both = kept.unionByName(dropped)
    catalog = m.classified.select(*key)
    assert both.count() == catalog.count()
    assert both.exceptAll(catalog).count() == 0 and catalog.exceptAll(both).count() == 0


def test_full_run_copies_documents_and_a_resumed_run_keeps_them(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from recordshift.sources.extract import read_table

    source = f"{data_root}/sf0.001"
    base = tempfile.mkdtemp(prefix="run-copy-test-")
    store_root, patients_root = f"{base}/attachments", f"{base}/patients"
    for r in read_table(spark, source, "file_store").collect():
        path = os.path.join(store_root, r.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.truncate(r.size_bytes)
    cfg = DEFAULT_CONFIG.with_roots(store_root, patients_root)
    root = f"{base}/target"

    def stop_before_final(step, table):
        if step == "14_final":
            raise Stop()

    with pytest.raises(Stop):
        run_migration(spark, source, root, cfg, on_write=stop_before_final)
    copied = {os.path.join(d, f) for d, _, files in os.walk(patients_root) for f in files}
    assert copied and not [p for p in copied if p.endswith(".part")]
    run_migration(spark, source, root, cfg)
    status = spark.read.parquet(f"{root}/run-0001/copy_status/13_copy/*")
    assert status.where(F.col("status") != "copied").count() == 0
    assert {r.target_path for r in status.collect()} == copied
    for r in status.collect():
        assert os.path.getsize(r.target_path) == r.bytes


def test_second_run_loads_only_new_source_rows(spark, data_root):
    import datetime as dt
    import json

    from recordshift.sources.extract import SOURCE_SCHEMAS, SOURCE_TABLES

    source = f"{data_root}/sf0.001"
    copy = tempfile.mkdtemp(prefix="extract-grow-test-")
    for name in SOURCE_TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    root = tempfile.mkdtemp(prefix="target-grow-test-")
    first = _report(run_migration(spark, copy, root, DEFAULT_CONFIG, copy=False))

    # Made-up new source rows for the test: one person with one patient and one appointment.
    t0 = dt.datetime(2026, 3, 2, 10, 30)
    new = {
        "person": [(9_000_001, "Mr", "New", None, "Person", dt.date(1980, 1, 1), None, None, None, None, None, 1, None)],
        "patient": [(9_000_002, 9_000_001, None)],
        "appointment": [(9_000_003, 9_000_002, None, 7, t0, t0 + dt.timedelta(minutes=15), "", 2, None, 1, 1, t0, t0)],
    }
    for name, rows in new.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.mode("append").parquet(f"{copy}/{name}.parquet")

    second = _report(run_migration(spark, copy, root, DEFAULT_CONFIG, copy=False))
    added = {t: v[0] for t, v in second.items() if v[0]}
    assert added == {"patients": 1, "medical_histories": 1, "personal_histories": 1, "episodes": 1, "appointments": 1}
    assert second["patients"][1] == first["patients"][1] + 1
    with open(f"{root}/run-0002/final.json") as fh:
        final = spark.read.parquet(*json.load(fh)["appointments"])
    row = final.where("src_appointment_id = 9000003").first()
    assert row.id == first["appointments"][1] + 1 and row.patient_id == first["patients"][1] + 1
    assert row.appointment_status_id == 1
