"""Reference-data pipelines: insurance plans, hospitals, contact types,
appointment descriptions and procedures.

They run when the extract carries their source tables (plan types, offices,
referral types, appointment types, fees).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordshift.functions.dates import ntz_literal
from recordshift.functions.text import label, normalize_key
from recordshift.operators.columns import align
from recordshift.operators.joins import new_rows
from recordshift.operators.keys import assign_ids, max_id
from recordshift.operators.tables import load_new, reload, update_from
from recordshift.plans.config import MigrationConfig
from recordshift.sources.target import TARGET_SCHEMAS

Source = Mapping[str, DataFrame]


def _audit(cfg: MigrationConfig) -> dict:
    ts = ntz_literal(cfg.run_ts)
    user = F.lit(cfg.user_id).cast("long")
    return {"created_user_id": user, "updated_user_id": user, "created_at": ts, "updated_at": ts}


def load_insurance_plans(src: Source, plans: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Next version of the plan table: migrated plans replaced by 'plan type - description' rows.

    Rows without lineage stay; the new load is numbered after their highest id
    in plan-type id order.
    """
    rows = src["ins_plan_type"].select(
        label("plan_type", "description").alias("name"), F.col("ins_plan_type_id").alias("src_plan_id")
    ).withColumns(_audit(cfg))
    return reload(plans, align(rows, TARGET_SCHEMAS["insurance_plans"]).drop("id"), "src_plan_id", ["src_plan_id"])


# Hospital type given to migrated offices.
HOSPITAL_TYPE_ID = 4


def load_hospitals(src: Source, hospitals: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """New hospitals from offices that have an address and a city (others are left out)."""
    office = src["office"]
    addr = src["address"].select(F.col("address_id").alias("_rs_a"), "address1", "address2", "citystatezip_id")
    csz = src["citystatezip"]
    j = office.join(addr, office["address_id"] == addr["_rs_a"], "left")
    j = j.join(csz, "citystatezip_id", "inner")
    rows = j.select(
        "name",
        F.lit(HOSPITAL_TYPE_ID).cast("long").alias("type_id"),
        "address1",
        "address2",
        F.col("state").alias("county"),
        F.col("city").alias("town"),
        F.col("zip").alias("postcode"),
        "phone",
        "fax",
        F.col("office_id").alias("src_office_id"),
    ).withColumns(_audit(cfg))
    return load_new(hospitals, rows, {"src_office_id": "src_office_id"}, ["src_office_id"])


def load_contact_types(src: Source, contact_types: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """New contact types: referral types whose normalised description is not yet a type name.

    One row per normalised name, carrying the lowest referral type id; a missing
    description counts as one name. The stored name is upper case and order_by
    is the title default.
    """
    ref = src["referral_type"].select(
        normalize_key("a_description").alias("name"), "referral_type_id"
    )
    per_name = ref.groupBy("name").agg(F.min("referral_type_id").alias("src_referral_type_id"))
    existing = contact_types.select(normalize_key("name").alias("_rs_name"))
    fresh = new_rows(per_name, existing, {"name": "_rs_name"})
    numbered = assign_ids(fresh, ["src_referral_type_id"], start=max_id(contact_types))
    ts = ntz_literal(cfg.run_ts)
    rows = numbered.withColumns({"order_by": F.lit(cfg.title_order_by), "created_at": ts, "updated_at": ts})
    return align(rows, TARGET_SCHEMAS["contact_types"])


@dataclass
class DescriptionLoad:
    descriptions: DataFrame   # new description rows
    links: DataFrame          # one procedure link row per new description


# Fixed settings of a new description's procedure link.
LINK_MINUTES = 15


def load_appointment_descriptions(
    src: Source, descriptions: DataFrame, links: DataFrame, cfg: MigrationConfig
) -> DescriptionLoad:
    """New appointment descriptions, each with one procedure link row (15 minutes, doctor 1)."""
    t = src["appointment_type"]
    rows = t.select(
        F.col("appointment_desc").alias("name"),
        F.col("appointment_desc").alias("code"),
        F.col("appointment_desc").alias("short_name"),
        F.col("flag_active").alias("is_default"),
        F.col("appointment_type_id").alias("src_appointment_type_id"),
    ).withColumns(_audit(cfg))
    start = max_id(descriptions)
    added = load_new(descriptions, rows, {"src_appointment_type_id": "src_appointment_type_id"}, ["src_appointment_type_id"])
    link_start = max_id(links)
    link_rows = added.select(
        (F.lit(link_start) + F.col("id") - F.lit(start)).cast("long").alias("id"),
        F.col("id").alias("appointment_description_id"),
        F.lit(None).cast("long").alias("procedure_id"),
        F.lit(LINK_MINUTES).alias("minutes"),
        F.lit(cfg.doctor_id).cast("long").alias("doctor_id"),
        "created_at",
        "updated_at",
    )
    return DescriptionLoad(added, align(link_rows, TARGET_SCHEMAS["appointment_description_procedures"]))


@dataclass
class ProcedureLoad:
    procedures: DataFrame    # next version of the procedure table
    links: DataFrame         # next version of the link table


def load_procedures(
    src: Source,
    procedures: DataFrame,
    descriptions: DataFrame,
    links: DataFrame,
    cfg: MigrationConfig,
    key_pair: tuple[str, str] = ("src_fee_id", "src_appointment_type_id"),
) -> ProcedureLoad:
    """New procedures from fees; then procedures and link rows are tied to descriptions.

    A procedure takes the description whose ``key_pair[1]`` equals its
    ``key_pair[0]`` (lowest description id when several match), and each link
    row takes the procedure now pointing at its description.
    """
    fee = src["fee"]
    rows = fee.select(
        F.col("short_description").alias("name"),
        "code",
        F.col("code").alias("short_name"),
        F.col("unit_fee").alias("rate"),
        F.col("min_per_unit_0_4").alias("minutes"),
        F.col("archived").alias("is_archive"),
        F.col("fee_id").alias("src_fee_id"),
    ).withColumns(_audit(cfg))
    added = load_new(procedures, rows, {"src_fee_id": "src_fee_id"}, ["src_fee_id"])
    table = procedures.unionByName(added)
    proc_key, desc_key = key_pair
    linked = update_from(table, descriptions, {proc_key: desc_key}, {"appointment_description_id": "id"})
    new_links = update_from(links, linked.where(F.col("appointment_description_id").isNotNull()),
                            {"appointment_description_id": "appointment_description_id"}, {"procedure_id": "id"})
    return ProcedureLoad(linked, new_links)
