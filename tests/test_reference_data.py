"""Reference-data pipelines on small built extracts (made-up rows for the test)."""

from __future__ import annotations

import decimal

from recordshift.plans.config import DEFAULT_CONFIG
from recordshift.plans.migration import Migration
from recordshift.plans import reference_data as rd
from recordshift.sources.extract import OPTIONAL_SCHEMAS, SOURCE_SCHEMAS
from recordshift.sources.target import initial_target, literal_table, TARGET_SCHEMAS


def _src(spark, **tables):
    out = {}
    for name, rows in tables.items():
        schema = SOURCE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
        out[name] = spark.createDataFrame(rows, schema)
    return out


def test_insurance_plans_replace_migrated_rows(spark):
    src = _src(spark, ins_plan_type=[(5, "HMO", "Gold"), (2, "PPO", None), (9, None, "x")])
    current = literal_table(spark, [(1, "kept by hand", None, None, None, None, None), (2, "old", None, None, None, None, 7)],
                            TARGET_SCHEMAS["insurance_plans"])
    got = sorted((r.id, r.name, r.src_plan_id) for r in rd.load_insurance_plans(src, current, DEFAULT_CONFIG).collect())
    assert got == [(1, "kept by hand", None), (2, None, 2), (3, "HMO - Gold", 5), (4, None, 9)]


def test_hospitals_need_address_and_city(spark):
    src = _src(
        spark,
        office=[(1, "North", 10, "1", "2"), (2, "NoAddress", None, None, None), (3, "NoCity", 11, None, None), (1 + 3, "Again", 10, None, None)],
        address=[(10, "a1", None, 100), (11, "a2", None, 999)],
        citystatezip=[(100, "Town", "ST", "12345")],
    )
    target = initial_target(spark)["hospitals"]
    rows = rd.load_hospitals(src, target, DEFAULT_CONFIG).collect()
    assert sorted((r.id, r.name, r.town, r.county, r.type_id, r.src_office_id) for r in rows) == [
        (1, "North", "Town", "ST", 4, 1), (2, "Again", "Town", "ST", 4, 4)]
    again = rd.load_hospitals(src, target.unionByName(rd.load_hospitals(src, target, DEFAULT_CONFIG)), DEFAULT_CONFIG)
    assert again.count() == 0


def test_contact_types_by_normalised_name(spark):
    src = _src(spark, referral_type=[(7, " gp "), (5, "Physio"), (6, "physio "), (8, None), (9, "Lawyer")])
    target = initial_target(spark)["contact_types"]
    got = sorted((r.id, r.name, r.src_referral_type_id, r.order_by) for r in rd.load_contact_types(src, target, DEFAULT_CONFIG).collect())
    assert got == [(12, "PHYSIO", 5, 100), (13, None, 8, 100), (14, "LAWYER", 9, 100)]


def test_descriptions_and_procedures_link_up(spark):
    src = _src(
        spark,
        appointment_type=[(193, "Surgery", 1), (7, "Follow-up", 0)],
        fee=[(7, "Review", "R1", decimal.Decimal("12.50"), 15, 0), (50, "Other", "O1", None, None, 1)],
    )
    t = initial_target(spark)
    desc = rd.load_appointment_descriptions(src, t["appointment_descriptions"], t["appointment_description_procedures"], DEFAULT_CONFIG)
    d = {r.src_appointment_type_id: r.id for r in desc.descriptions.collect()}
    assert d == {7: 2, 193: 3}
    links = {r.appointment_description_id: (r.id, r.minutes, r.procedure_id) for r in desc.links.collect()}
    assert links == {2: (1, 15, None), 3: (2, 15, None)}
    proc = rd.load_procedures(src, t["procedures"], desc.descriptions, desc.links, DEFAULT_CONFIG)
    p = {r.src_fee_id: (r.id, r.appointment_description_id, r.rate) for r in proc.procedures.collect()}
    assert p == {7: (1, 2, decimal.Decimal("12.50")), 50: (2, None, None)}
    assert {r.appointment_description_id: r.procedure_id for r in proc.links.collect()} == {2: 1, 3: None}


def test_migration_uses_descriptions_when_present(spark, data_root):
    from recordshift.sources.extract import Extract

    base = Extract(spark, f"{data_root}/sf0.001")
    tables = {name: base[name] for name in SOURCE_SCHEMAS}
    tables.update(_src(spark, appointment_type=[(193, "Surgery", 1), (7, "Follow-up", 0)]))
    m = Migration(spark, "", source=tables)
    m.descriptions
    appts = m.appointments
    typed = m.current_appointments.where("appointment_type_id in (7, 193)").count()
    assert appts.where("appointment_description_id is not null").count() == typed > 0


def test_patients_get_allergies_without_multiplying(spark, data_root):
    from recordshift.sources.extract import Extract

    base = Extract(spark, f"{data_root}/sf0.001")
    tables = {name: base[name] for name in SOURCE_SCHEMAS}
    # Made-up allergy rows for the test.
    tables.update(_src(spark, patient_allergy_tie=[(1, "Latex"), (1, "Aspirin"), (1, "Latex"), (1, None), (2, "Nuts")]))
    m = Migration(spark, "", source=tables)
    got = {r.src_patient_id: r.allergies for r in m.patients.collect()}
    plain = Migration(spark, f"{data_root}/sf0.001").patients.count()
    assert len(got) == plain
    assert got[1] == "Aspirin; Latex" and got.get(2) in ("Nuts", None)


def test_update_untouched_spares_edited_rows(spark):
    import datetime as dt

    from recordshift.operators.tables import update_untouched

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    target = spark.createDataFrame([(1, 5, 1, t0, t0), (2, 5, 1, t0, t1), (3, 6, 1, t0, t0)],
                                   "id long, k long, flag int, created_at timestamp_ntz, updated_at timestamp_ntz")
    changes = spark.createDataFrame([(5, 0), (6, 0)], "k long, flag int")
    got = {r.id: r.flag for r in update_untouched(target, changes, {"k": "k"}, {"flag": "flag"}, pick="flag").collect()}
    assert got == {1: 0, 2: 1, 3: 0}
