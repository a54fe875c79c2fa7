"""Schedule pipelines: current appointment versions, appointments, surgeries and statuses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordshift.functions.dates import anchor_time, date_part, ntz_literal, repair_date, status_by_date
from recordshift.operators.columns import align
from recordshift.operators.joins import crosswalk
from recordshift.operators.keys import new_ids
from recordshift.operators.tables import latest_version
from recordshift.plans.config import MigrationConfig
from recordshift.sources.target import TARGET_SCHEMAS

Source = Mapping[str, DataFrame]


# Appointment columns the schedule loads use; the rest are never read for them.
SCHEDULE_COLUMNS = (
    "appointment_id", "patient_id", "appointment_type_id", "start", "end", "notes", "appointmentstatus_id",
    "autoremind_status_id", "last_updated",
)


def current_appointments(src: Source, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per appointment id: the version with the greatest last_updated.

    Rows exported twice are equal copies and collapse; superseded versions drop
    out. ``columns`` prunes the scan to what the caller needs (the id and
    last_updated are always kept).
    """
    appts = src["appointment"]
    if columns is not None:
        keep = ["appointment_id", "last_updated", *[c for c in columns if c not in ("appointment_id", "last_updated")]]
        appts = appts.select(*keep)
    return latest_version(appts, "appointment_id", "last_updated")


def _audit(cfg: MigrationConfig) -> dict:
    ts = ntz_literal(cfg.run_ts)
    return {
        "created_user_id": F.lit(cfg.user_id).cast("long"),
        "updated_user_id": F.lit(cfg.user_id).cast("long"),
        "created_at": ts,
        "updated_at": ts,
    }


def _status(date_col: str, status_col: str, as_of: dt.date, cfg: MigrationConfig):
    return status_by_date(date_col, status_col, as_of, cfg.kept_status, cfg.upcoming_status, cfg.past_status)


def _translate_patient(appts: DataFrame, patients: DataFrame) -> DataFrame:
    """Adds ``tgt_patient_id``: the migrated patient of ``patient_id`` or NULL.

    Left join on the patient id; the placeholder patient's many rows form a hot
    key, which adaptive execution splits across tasks.
    """
    pw = crosswalk(patients, "src_patient_id").select(F.col("src_id").alias("_rs_p"), F.col("id").alias("tgt_patient_id"))
    return appts.join(pw, appts["patient_id"] == pw["_rs_p"], "left").drop("_rs_p")


def _with_patient(current: DataFrame, keys: DataFrame, patients: DataFrame) -> DataFrame:
    """Adds ``tgt_patient_id`` to current versions, looked up for their ``keys`` (appointment_id, patient_id).

    Only the keys are dealt out by patient; the rows with their notes stay
    where their appointment id puts them.
    """
    found = _translate_patient(keys.where(F.col("patient_id").isNotNull()), patients).where(F.col("tgt_patient_id").isNotNull())
    found = found.select(F.col("appointment_id").alias("_rs_a"), "tgt_patient_id")
    return current.join(found, current["appointment_id"] == found["_rs_a"], "left").drop("_rs_a")


def schedule_rows(
    current: DataFrame, patients: DataFrame, descriptions: DataFrame, cfg: MigrationConfig, keys: DataFrame | None = None
) -> DataFrame:
    """Target appointment rows (without id) for current appointment versions.

    ``keys`` has the appointment_id and patient_id of the same versions, where
    these can be had without the whole rows.
    """
    a = _with_patient(current, current if keys is None else keys, patients)
    dw = crosswalk(descriptions, "src_appointment_type_id").select(
        F.col("src_id").alias("_rs_t"), F.col("id").alias("appointment_description_id")
    )
    a = a.join(dw, a["appointment_type_id"] == dw["_rs_t"], "left")
    a = a.withColumn("appointment_date", date_part("start"))
    return a.select(
        F.col("tgt_patient_id").alias("patient_id"),
        F.lit(cfg.doctor_id).cast("long").alias("doctor_id"),
        F.lit(cfg.service_location_id).cast("long").alias("service_location_id"),
        "appointment_description_id",
        "appointment_date",
        anchor_time("start").alias("start_time"),
        anchor_time("end").alias("end_time"),
        F.col("notes").alias("appointment_notes"),
        _status("appointment_date", "appointmentstatus_id", cfg.as_of, cfg).alias("appointment_status_id"),
        F.col("autoremind_status_id").alias("reminders"),
        F.col("appointment_id").alias("src_appointment_id"),
    ).withColumns(_audit(cfg))


def load_appointments(
    current: DataFrame, appointments: DataFrame, patients: DataFrame, descriptions: DataFrame, cfg: MigrationConfig,
    keys: DataFrame | None = None,
) -> DataFrame:
    """New appointments (surgeries included), numbered after the target in source id order."""
    keys = current if keys is None else keys
    rows = schedule_rows(current, patients, descriptions, cfg, keys)
    ids = new_ids(keys.select(F.col("appointment_id").alias("src_appointment_id")), appointments, "src_appointment_id")
    return align(rows.join(ids, "src_appointment_id"), TARGET_SCHEMAS["appointments"])


def link_descriptions(appointments: DataFrame, current: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Next version of the appointments, each with the description of its current version's type.

    For appointments loaded before their descriptions. Types without a
    description give NULL; rows without lineage keep what they have.
    """
    walk = crosswalk(descriptions, "src_appointment_type_id").select("src_id", F.col("id").alias("_rs_description"))
    types = current.select(F.col("appointment_id").alias("_rs_a"), "appointment_type_id")
    described = types.join(walk, types["appointment_type_id"] == walk["src_id"], "left")
    j = appointments.join(described, appointments["src_appointment_id"] == described["_rs_a"], "left")
    value = F.when(F.col("_rs_a").isNotNull(), F.col("_rs_description")).otherwise(F.col("appointment_description_id"))
    return j.withColumn("appointment_description_id", value).select(*appointments.columns)


def surgery_rows(current: DataFrame, patients: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Target surgery rows (without id) for current appointments of the surgery type."""
    s = current.where(F.col("appointment_type_id") == F.lit(cfg.surgery_type_id))
    s = _translate_patient(s, patients)
    s = s.withColumn("admission_date", date_part("start"))
    s = s.withColumn("surgery_date", repair_date(date_part("start"), "admission_date"))
    return s.select(
        F.col("tgt_patient_id").alias("patient_id"),
        F.lit(cfg.doctor_id).cast("long").alias("doctor_id"),
        F.lit(cfg.service_hospital_id).cast("long").alias("service_hospital_id"),
        "admission_date",
        anchor_time("start").alias("admission_time"),
        anchor_time("start").alias("start_time"),
        anchor_time("end").alias("end_time"),
        F.col("notes").alias("surgery_notes"),
        "surgery_date",
        _status("surgery_date", "appointmentstatus_id", cfg.as_of, cfg).alias("surgery_status_id"),
        F.col("appointment_id").alias("src_appointment_id"),
    ).withColumns(_audit(cfg))


def load_surgeries(
    current: DataFrame, surgeries: DataFrame, patients: DataFrame, cfg: MigrationConfig, keys: DataFrame | None = None
) -> DataFrame:
    """New surgeries, numbered after the target in source id order."""
    rows = surgery_rows(current, patients, cfg)
    keys = (current if keys is None else keys).where(F.col("appointment_type_id") == cfg.surgery_type_id).select(F.col("appointment_id").alias("src_appointment_id"))
    return align(rows.join(new_ids(keys, surgeries, "src_appointment_id"), "src_appointment_id"), TARGET_SCHEMAS["surgeries"])


def refresh_appointments(appointments: DataFrame, as_of: dt.date, cfg: MigrationConfig) -> DataFrame:
    """Next version of the appointments table with statuses restated against ``as_of``."""
    return appointments.withColumn(
        "appointment_status_id", _status("appointment_date", "appointment_status_id", as_of, cfg)
    )


def refresh_surgeries(surgeries: DataFrame, as_of: dt.date, cfg: MigrationConfig) -> DataFrame:
    """Next version of the surgeries table: missing surgery dates repaired, statuses restated."""
    repaired = surgeries.withColumn("surgery_date", repair_date("surgery_date", "admission_date"))
    return repaired.withColumn("surgery_status_id", _status("surgery_date", "surgery_status_id", as_of, cfg))


def unresolved_appointment_patients(current: DataFrame, src: Source, patients: DataFrame) -> DataFrame:
    """Current appointments kept without a patient, with the first reason that applies."""
    a = _translate_patient(current.select("appointment_id", "patient_id"), patients)
    unresolved = a.where(F.col("tgt_patient_id").isNull())
    known = src["patient"].select(F.col("patient_id").alias("_rs_known")).distinct()
    j = unresolved.join(known, unresolved["patient_id"] == known["_rs_known"], "left")
    reason = (
        F.when(F.col("patient_id").isNull(), "patient_null")
        .when(F.col("_rs_known").isNull(), "patient_unknown")
        .otherwise("person_missing")
    )
    return j.select("appointment_id", "patient_id", reason.alias("reason"))
