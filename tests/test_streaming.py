"""Streaming loads against their batch counterparts, with out-of-order and repeated arrivals."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from recordshift.operators import keys
from recordshift.plans.config import DEFAULT_CONFIG
from recordshift.plans.documents import attachment_catalog, reconcile
from recordshift.sources.extract import SOURCE_SCHEMAS, Extract
from recordshift.sources.target import empty_table, initial_target
from recordshift.streaming import appointments
from recordshift.streaming.appointments import read_appointments, start_appointment_stream
from recordshift.streaming.catalog import read_catalog, read_source_stream, start_catalog_stream
from recordshift.streaming.reconcile import read_reconciliation, start_store_reconcile

T0 = dt.datetime(2026, 3, 1, 9, 0)


def _appt(aid, patient, status, updated, notes="n"):
    # A made-up appointment row for the test; ``updated`` days after T0 is its version.
    return (aid, patient, 1, 7, T0, T0 + dt.timedelta(minutes=15), notes, status, 1, 1, 1, T0,
            T0 + dt.timedelta(days=updated))


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_appointment_stream_applies_latest_version_whatever_the_order(spark):
    base = tempfile.mkdtemp(prefix="appt-stream-")
    schema = SOURCE_SCHEMAS["appointment"]
    patients = initial_target(spark)["patients"]
    descriptions = empty_table(spark, "appointment_descriptions")
    batches = [
        [_appt(1, 5, 2, 3, "third"), _appt(2, None, None, 1)],
        [_appt(1, 5, 1, 1, "first"), _appt(1, 5, 1, 1, "first"), _appt(3, 9, 3, 1)],
        [_appt(2, None, 6, 2, "later"), _appt(1, 5, 2, 3, "third")],
    ]
    for rows in batches:
        _arrive(spark, rows, schema, f"{base}/src")
        q = start_appointment_stream(
            read_source_stream(spark, f"{base}/src", "appointment"), patients, descriptions, DEFAULT_CONFIG,
            f"{base}/target", f"{base}/ckpt",
        )
        q.awaitTermination()
    got = {r.src_appointment_id: r for r in read_appointments(spark, f"{base}/target").collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].appointment_notes == "third" and got[2].appointment_notes == "later"
    assert got[2].appointment_status_id == 1 and got[3].appointment_status_id == 3
    assert len({r.id for r in got.values()}) == 3


def test_appointment_stream_numbers_keys_not_whole_rows(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="appt-keys-")
    numbered = []

    def assign_ids(df, *args, **kwargs):
        numbered.append(set(df.columns))
        return keys.assign_ids(df, *args, **kwargs)

    monkeypatch.setattr(appointments, "assign_ids", assign_ids)
    batch = spark.createDataFrame([_appt(1, 5, 2, 1, "one"), _appt(1, 5, 2, 2, "two")], SOURCE_SCHEMAS["appointment"])
    appointments.upsert_batch(appointments.AppointmentLog(spark, f"{base}/target"), 0, batch, initial_target(spark)["patients"],
                              empty_table(spark, "appointment_descriptions"), DEFAULT_CONFIG)
    assert [(r.id, r.appointment_notes) for r in read_appointments(spark, f"{base}/target").collect()] == [(1, "two")]
    assert numbered == [{"src_appointment_id", "src_last_updated"}]


def test_catalog_and_reconcile_streams_equal_batch(spark, data_root):
    source = f"{data_root}/odd"
    src = Extract(spark, source)
    base = tempfile.mkdtemp(prefix="doc-stream-")
    ia = src["image_attachments"]
    fs = src["file_store"]
    for part in range(3):
        ia.where(F.pmod(F.xxhash64("attached_file_id", "patient_id"), F.lit(3)) == part).write.mode("append").parquet(f"{base}/ia")
        fs.where(F.pmod(F.xxhash64("path"), F.lit(3)) == part).write.mode("append").parquet(f"{base}/fs")
    # The first file again: repeated arrivals must count once.
    ia.limit(50).write.mode("append").parquet(f"{base}/ia")
    fs.limit(50).write.mode("append").parquet(f"{base}/fs")
    start_catalog_stream(read_source_stream(spark, f"{base}/ia", "image_attachments"), src["attached_file"],
                         f"{base}/catalog", f"{base}/ck1").awaitTermination()
    start_store_reconcile(read_source_stream(spark, f"{base}/fs", "file_store"), f"{base}/counts",
                          f"{base}/ck2").awaitTermination()
    streamed = sorted(tuple(r) for r in read_catalog(spark, f"{base}/catalog").collect())
    batch_catalog = attachment_catalog(src)
    assert streamed == sorted(tuple(r) for r in batch_catalog.collect())
    from recordshift.plans.documents import store_listing

    want = sorted(tuple(r) for r in reconcile(batch_catalog, store_listing(fs)).collect())
    got = sorted(tuple(r) for r in read_reconciliation(spark, batch_catalog, f"{base}/counts").collect())
    assert got == want


def test_appointment_log_compaction_keeps_the_current_rows(spark):
    from recordshift.streaming.appointments import AppointmentLog

    base = tempfile.mkdtemp(prefix="appt-compact-")
    schema = SOURCE_SCHEMAS["appointment"]
    patients = initial_target(spark)["patients"]
    descriptions = empty_table(spark, "appointment_descriptions")

    def arrive(rows):
        _arrive(spark, rows, schema, f"{base}/src")
        start_appointment_stream(read_source_stream(spark, f"{base}/src", "appointment"), patients, descriptions,
                                 DEFAULT_CONFIG, f"{base}/target", f"{base}/ckpt").awaitTermination()

    arrive([_appt(1, 5, 2, 1, "one"), _appt(2, 5, 2, 1, "two")])
    arrive([_appt(1, 5, 2, 2, "one later")])
    before = sorted(tuple(r) for r in read_appointments(spark, f"{base}/target").collect())
    AppointmentLog(spark, f"{base}/target").compact()
    assert sorted(tuple(r) for r in read_appointments(spark, f"{base}/target").collect()) == before
    arrive([_appt(2, 5, 2, 3, "two later"), _appt(3, 9, 1, 1, "three")])
    got = {r.src_appointment_id: (r.id, r.appointment_notes) for r in read_appointments(spark, f"{base}/target").collect()}
    ids = {r[-1]: r[0] for r in before}
    assert got[1] == (ids[1], "one later") and got[2] == (ids[2], "two later")
    assert got[3][1] == "three" and got[3][0] not in ids.values()
