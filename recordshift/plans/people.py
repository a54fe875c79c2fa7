"""People pipelines: titles, insurance companies, contacts, patients and their links.

Each function takes source and current target DataFrames and returns new rows
or next versions. Nothing here writes; the migration runner stores results.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordshift.functions.dates import ntz_literal
from recordshift.functions.text import cleaned_title, contact_names, name_key, normalize_key, patient_names
from recordshift.operators.columns import align, recode
from recordshift.operators.joins import attach_children, crosswalk, lookup_id, new_rows
from recordshift.operators.keys import assign_ids, max_id, new_ids
from recordshift.operators.tables import adopt_lineage, ensure_members, keep_lowest_id, spawn_children, vocabulary
from recordshift.plans.config import MigrationConfig
from recordshift.sources.target import TARGET_SCHEMAS

Source = Mapping[str, DataFrame]


def _has(src: Source, name: str) -> bool:
    has = getattr(src, "has", None)
    return has(name) if has is not None else name in src


def _audit(cfg: MigrationConfig) -> dict:
    ts = ntz_literal(cfg.run_ts)
    return {
        "created_user_id": F.lit(cfg.user_id).cast("long"),
        "updated_user_id": F.lit(cfg.user_id).cast("long"),
        "created_at": ts,
        "updated_at": ts,
    }


def with_place(df: DataFrame, src: Source, address_col: str = "address_id") -> DataFrame:
    """Left-join an address and its city row: adds address1, address2, city, state, zip."""
    addr = src["address"].select(
        F.col("address_id").alias("_rs_addr"), "address1", "address2", F.col("citystatezip_id").alias("_rs_csz")
    )
    csz = src["citystatezip"].select(F.col("citystatezip_id").alias("_rs_csz2"), "city", "state", "zip")
    out = df.join(addr, df[address_col] == addr["_rs_addr"], "left")
    out = out.join(csz, out["_rs_csz"] == csz["_rs_csz2"], "left")
    return out.drop("_rs_addr", "_rs_csz", "_rs_csz2")


# ---------------------------------------------------------------- titles


def raw_titles(src: Source) -> DataFrame:
    """Distinct raw salutes and professional titles, NULL included, in column ``raw_title``."""
    return vocabulary(
        [(src["person"], "salute"), (src["referrals"], "professional_title")], out="raw_title", keep_null=True
    )


def new_titles(src: Source, titles: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Cleaned titles not yet in the title table, numbered after it in code-point order."""
    names = raw_titles(src).select(cleaned_title("raw_title").alias("name"))
    fresh = ensure_members(titles, names, "name")
    ts = ntz_literal(cfg.run_ts)
    fresh = fresh.withColumns({"order_by": F.lit(cfg.title_order_by), "created_at": ts, "updated_at": ts})
    return align(fresh, TARGET_SCHEMAS["titles"])


def title_id_for(df: DataFrame, raw: str, titles: DataFrame, out: str = "title_id", default: int | None = None):
    """Resolve a raw title column to the lowest title id of its cleaned name; NULL stays unresolved."""
    key = F.when(F.col(raw).isNotNull(), cleaned_title(raw))
    return lookup_id(df, titles, key, "name", "id", out, default=default)


def title_lookup_map(src: Source, titles: DataFrame) -> DataFrame:
    """Every raw title with its cleaned name and resolved title id."""
    raw = raw_titles(src).withColumn("cleaned_name", cleaned_title("raw_title"))
    return title_id_for(raw, "raw_title", titles).select("raw_title", "cleaned_name", "title_id")


# ---------------------------------------------------------------- insurance companies


@dataclass
class CompanyLoad:
    new_rows: DataFrame      # rows added by step 1
    companies: DataFrame     # next version of the table (survivors)
    removed: DataFrame       # removed_id -> surviving_id pairs
    crosswalk: DataFrame     # src_insurance_id -> company_id


def load_insurance_companies(src: Source, companies: DataFrame, cfg: MigrationConfig) -> CompanyLoad:
    """Carriers with their address become companies; then companies with equal names merge.

    Names match ignoring case and trailing spaces. A row without lineage adopts
    the lowest lineage of its name; only the lowest id of a name survives.
    """
    ins = with_place(src["insurance"], src)
    rows = ins.select(
        F.col("carrier").alias("name"),
        "address1",
        "address2",
        F.col("city").alias("town"),
        F.col("zip").alias("postcode"),
        F.lit(0).alias("is_archive"),
        F.lit(0).alias("is_default"),
        F.lit(0).cast("long").alias("deleted_user_id"),
        F.col("insurance_id").alias("src_insurance_id"),
    ).withColumns(_audit(cfg))
    ids = new_ids(src["insurance"].select(F.col("insurance_id").alias("src_insurance_id")), companies, "src_insurance_id")
    added = align(rows.join(ids, "src_insurance_id"), TARGET_SCHEMAS["insurance_companies"])
    loaded = companies.unionByName(added)
    merged = adopt_lineage(loaded, name_key("name"), "src_insurance_id")
    survivors, removed = keep_lowest_id(merged, name_key("name"))
    surv = merged.select(F.col("id").alias("_rs_sid"), F.col("src_insurance_id").alias("surviving_src_insurance_id"))
    # The lineage a removed row had itself, not what it would have adopted.
    own = loaded.select(F.col("id").alias("_rs_rid"), F.col("src_insurance_id").alias("removed_src_insurance_id"))
    removed_map = removed.join(surv, removed["surviving_id"] == surv["_rs_sid"], "left").join(own, removed["id"] == own["_rs_rid"]).select(
        F.col("id").alias("removed_id"),
        "removed_src_insurance_id",
        "surviving_id",
        "surviving_src_insurance_id",
    )
    return CompanyLoad(added, survivors, removed_map, company_crosswalk(src, survivors, removed_map))


def company_crosswalk(src: Source, survivors: DataFrame, removed_map: DataFrame) -> DataFrame:
    """Each source insurance id -> the company carrying it, following merges."""
    ids = src["insurance"].select(F.col("insurance_id").alias("src_insurance_id")).distinct()
    direct = (
        survivors.where(F.col("src_insurance_id").isNotNull())
        .groupBy("src_insurance_id")
        .agg(F.min("id").alias("_rs_direct"))
    )
    merged = (
        removed_map.where(F.col("removed_src_insurance_id").isNotNull())
        .groupBy(F.col("removed_src_insurance_id").alias("src_insurance_id"))
        .agg(F.min("surviving_id").alias("_rs_merged"))
    )
    out = ids.join(direct, "src_insurance_id", "left").join(merged, "src_insurance_id", "left")
    return out.select("src_insurance_id", F.coalesce("_rs_direct", "_rs_merged").alias("company_id"))


def primary_insurance(src: Source) -> DataFrame:
    """One (insurance_id, plan_id) per person: lowest insurance, then its lowest plan, NULLs last.

    A grouped minimum over an ordered struct, combined map-side, so repeated tie
    rows and people with many links never multiply patients.
    """
    key = F.struct(
        F.col("insurance_id").isNull().alias("a"),
        F.col("insurance_id").alias("insurance_id"),
        F.col("plan_id").isNull().alias("b"),
        F.col("plan_id").alias("plan_id"),
    )
    best = src["person_ins_tie"].groupBy("person_id").agg(F.min(key).alias("_rs_best"))
    return best.select("person_id", "_rs_best.insurance_id", "_rs_best.plan_id")


# ---------------------------------------------------------------- contacts


def load_contacts(src: Source, contacts: DataFrame, titles: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """New referrers as contacts: names, address, phones, title and contact type."""
    ref = with_place(src["referrals"], src)
    ref = title_id_for(ref, "professional_title", titles, default=cfg.default_contact_title)
    first_name, display = contact_names("first", "middle", "last")
    rows = ref.select(
        recode("referral_type_id", cfg.contact_type_map, cfg.default_contact_type).cast("long").alias("contact_type_id"),
        "title_id",
        first_name.alias("first_name"),
        F.col("last").alias("sur_name"),
        display.alias("display_name"),
        "address1",
        "address2",
        F.col("city").alias("town"),
        F.col("state").alias("county"),
        F.col("zip").alias("postcode"),
        F.col("phone1").alias("work_phone"),
        F.col("phone2").alias("home_phone"),
        F.col("phone3").alias("mobile"),
        "email",
        F.col("web_site").alias("website"),
        F.lit(0).alias("is_archive"),
        F.col("referrals_id").alias("src_referral_id"),
    ).withColumns(_audit(cfg))
    ids = new_ids(src["referrals"].select(F.col("referrals_id").alias("src_referral_id")), contacts, "src_referral_id")
    return align(rows.join(ids, "src_referral_id"), TARGET_SCHEMAS["contacts"])


def complete_contacts(src: Source, contacts: DataFrame, contact_types: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Next version of the contacts with their county and the type that their referral type names.

    Type names are matched in normalised form, a missing name being a name too;
    contacts without a known referral type get the default type. Rows that the
    source does not know keep what they have.
    """
    names = contact_types.groupBy(normalize_key("name").alias("_rs_name")).agg(F.min("id").alias("_rs_type"))
    types = src["referral_type"].select(F.col("referral_type_id").alias("_rs_rt"), normalize_key("a_description").alias("_rs_desc"))
    types = types.join(names, types["_rs_desc"].eqNullSafe(names["_rs_name"])).select("_rs_rt", "_rs_type")
    ref = with_place(src["referrals"].select("referrals_id", "referral_type_id", "address_id"), src)
    ref = ref.join(types, ref["referral_type_id"] == types["_rs_rt"], "left").select(
        F.col("referrals_id").alias("_rs_r"), F.col("state").alias("_rs_county"),
        F.coalesce("_rs_type", F.lit(cfg.default_contact_type)).alias("_rs_type"))
    j = contacts.join(ref, contacts["src_referral_id"] == ref["_rs_r"], "left")
    found = F.col("_rs_r").isNotNull()
    return j.withColumns({
        "contact_type_id": F.when(found, F.col("_rs_type")).otherwise(F.col("contact_type_id")),
        "county": F.when(found, F.col("_rs_county")).otherwise(F.col("county")),
    }).select(*contacts.columns)


def retype_links(links: DataFrame, contacts: DataFrame) -> DataFrame:
    """Next version of the patient links, each with the type that its contact has now."""
    types = contacts.select(F.col("id").alias("_rs_c"), F.col("contact_type_id").alias("_rs_type"))
    j = links.join(types, links["contact_id"] == types["_rs_c"], "left")
    return j.withColumn("contact_type_id", F.coalesce("_rs_type", "contact_type_id")).select(*links.columns)


# ---------------------------------------------------------------- patients


@dataclass
class PatientLoad:
    new_rows: DataFrame
    start: int            # highest patient id before the load
    histories: dict       # child table -> new rows


HISTORY_TABLES = ("medical_histories", "personal_histories", "episodes")


def load_patients(
    src: Source,
    target: Mapping[str, DataFrame],
    titles: DataFrame,
    company_walk: DataFrame,
    cfg: MigrationConfig,
) -> PatientLoad:
    """New patients with person, address, primary insurance and title, one row per patient.

    Patients whose person is missing are left out. Every new patient also gets
    one medical history, personal history and episode.
    """
    pat = patient_candidates(src)
    pat = with_place(pat, src)
    pat = pat.join(primary_insurance(src), "person_id", "left")
    walk = company_walk.select(F.col("src_insurance_id").alias("_rs_ins"), F.col("company_id"))
    pat = pat.join(walk, pat["insurance_id"] == walk["_rs_ins"], "left")
    pat = title_id_for(pat, "salute", titles)
    pat = with_allergies(pat, src)
    given, display = patient_names("first", "middle", "last")
    rows = pat.select(
        "title_id",
        given.alias("first_name"),
        F.col("last").alias("surname"),
        display.alias("display_name"),
        display.alias("display_first_sur_name"),
        F.col("birthday").alias("dob"),
        F.when(F.col("pop_sex") == 1, F.lit(1)).otherwise(F.lit(2)).alias("gender"),
        F.when(F.col("death_date").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("rip"),
        F.col("death_date").alias("deceased_date"),
        "address1",
        "address2",
        F.col("city").alias("address4"),
        F.col("state").alias("county"),
        F.col("zip").alias("postcode"),
        F.col("phone1").alias("home_phone"),
        F.col("phone2").alias("work_phone"),
        F.col("phone3").alias("mobile"),
        F.col("email").alias("emails"),
        "allergies",
        F.col("patient_notes").alias("notes"),
        F.col("company_id").alias("primary_insurance_company_id"),
        F.col("plan_id").alias("primary_insurance_plan_id"),
        F.lit(cfg.doctor_id).cast("long").alias("doctor_id"),
        F.lit(cfg.shared_doctor).cast("long").alias("shared_doctor"),
        F.lit(cfg.patient_type_id).cast("long").alias("patient_type_id"),
        F.lit(0).cast("long").alias("deleted_user_id"),
        F.col("patient_id").alias("src_patient_id"),
        F.col("person_id").alias("src_person_id"),
    ).withColumns(_audit(cfg))
    patients = target["patients"]
    start, ids = max_id(patients), new_patient_ids(src, patients)
    added = align(rows.join(ids, "src_patient_id"), TARGET_SCHEMAS["patients"])
    histories = {name: spawn_history(ids, start, target[name], cfg) for name in HISTORY_TABLES}
    return PatientLoad(added, start, histories)


def with_allergies(patients: DataFrame, src: Source) -> DataFrame:
    """Adds ``allergies``: a patient's distinct allergy descriptions in order, blank ones left out."""
    if not _has(src, "patient_allergy_tie"):
        return patients.withColumn("allergies", F.lit(None).cast("string"))
    named = src["patient_allergy_tie"].where(F.trim("allergy_description") != "")
    return attach_children(patients, named, "patient_id", "patient_id", "allergy_description", "allergies")


def complete_patients(src: Source, patients: DataFrame) -> DataFrame:
    """Next version of the patients with county and allergies taken from the source.

    For patients loaded by a run that had neither. Rows that the source does not
    know keep what they have.
    """
    known = with_allergies(with_place(patient_candidates(src), src), src).select(
        F.col("patient_id").alias("_rs_p"), F.col("state").alias("_rs_county"), F.col("allergies").alias("_rs_allergies"))
    j = patients.join(known, patients["src_patient_id"] == known["_rs_p"], "left")
    found = F.col("_rs_p").isNotNull()
    return j.withColumns({
        "county": F.when(found, F.col("_rs_county")).otherwise(F.col("county")),
        "allergies": F.when(found, F.col("_rs_allergies")).otherwise(F.col("allergies")),
    }).select(*patients.columns)


def patient_candidates(src: Source) -> DataFrame:
    """Patients the load can migrate: those whose person exists (one row per patient)."""
    return src["patient"].join(src["person"], "person_id", "inner")


def new_patient_ids(src: Source, patients: DataFrame) -> DataFrame:
    """(src_patient_id, id) that the patient load gives its new rows, without building the rows.

    Reports that only translate patient ids thus need not clean names or look up
    titles and insurance.
    """
    return new_ids(patient_candidates(src).select(F.col("patient_id").alias("src_patient_id")), patients, "src_patient_id")


def spawn_history(new_patients: DataFrame, patients_start: int, child: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """One history row per new patient, numbered after the child's highest id in patient order."""
    constants = {"src_marker": 1, "created_user_id": cfg.user_id, "updated_user_id": cfg.user_id,
                 "created_at": cfg.run_ts, "updated_at": cfg.run_ts}
    return spawn_children(new_patients, patients_start, child, "patient_id", constants)


# ---------------------------------------------------------------- patient contacts


def load_patient_contacts(
    src: Source, links: DataFrame, patients: DataFrame, contacts: DataFrame, cfg: MigrationConfig
) -> DataFrame:
    """Referral ties whose both ends were migrated, with the contact's type; new ties only."""
    tie = src["patient_referrals_tie"]
    pw = crosswalk(patients, "src_patient_id").select(F.col("src_id").alias("_rs_p"), F.col("id").alias("patient_id_t"))
    cw = crosswalk(contacts, "src_referral_id", extra=["contact_type_id"]).select(
        F.col("src_id").alias("_rs_c"), F.col("id").alias("contact_id"), "contact_type_id"
    )
    rows = tie.join(pw, tie["patient_id"] == pw["_rs_p"], "inner").join(cw, tie["referrals_id"] == cw["_rs_c"], "inner")
    ts = ntz_literal(cfg.run_ts)
    rows = rows.select(
        F.col("patient_id_t").alias("patient_id"),
        "contact_id",
        "contact_type_id",
        F.lit(1).alias("primary"),
        F.col("patient_referrals_tie_id").alias("src_tie_id"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )
    fresh = new_rows(rows, links, {"src_tie_id": "src_tie_id"})
    return align(assign_ids(fresh, ["src_tie_id"], start=max_id(links)), TARGET_SCHEMAS["patient_contact_details"])


def unresolved_patient_links(src: Source, patients: DataFrame, contacts: DataFrame) -> DataFrame:
    """Ties the contact-link load drops, with the first reason that applies."""
    tie = src["patient_referrals_tie"]
    pw = patients.where(F.col("src_patient_id").isNotNull()).select(F.col("src_patient_id").alias("_rs_p")).distinct()
    cw = contacts.where(F.col("src_referral_id").isNotNull()).select(F.col("src_referral_id").alias("_rs_c")).distinct()
    j = tie.join(pw, tie["patient_id"] == pw["_rs_p"], "left").join(cw, tie["referrals_id"] == cw["_rs_c"], "left")
    reason = (
        F.when(F.col("patient_id").isNull(), "patient_null")
        .when(F.col("_rs_p").isNull(), "patient_unknown")
        .when(F.col("referrals_id").isNull(), "referrer_null")
        .when(F.col("_rs_c").isNull(), "referrer_unknown")
    )
    return (
        j.select("patient_referrals_tie_id", "patient_id", "referrals_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def set_primary_contacts(links: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Next version of the link table with one primary link per patient and contact type.

    For the configured types, links with a patient and a contact are ranked by
    link id within (patient, type): the first gets 1, the rest 0. Links edited
    after loading (created_at differs from updated_at) keep their flag.
    """
    eligible = (
        F.col("contact_type_id").isin(*cfg.primary_contact_types)
        & F.col("patient_id").isNotNull()
        & F.col("contact_id").isNotNull()
    )
    firsts = (
        links.where(eligible)
        .groupBy("patient_id", "contact_type_id")
        .agg(F.min("id").alias("_rs_first"))
    )
    j = links.join(firsts, ["patient_id", "contact_type_id"], "left")
    edited = ~F.col("created_at").eqNullSafe(F.col("updated_at"))
    flag = (
        F.when(eligible & ~edited, F.when(F.col("id") == F.col("_rs_first"), F.lit(1)).otherwise(F.lit(0)))
        .otherwise(F.col("primary"))
        .cast("int")
    )
    return j.withColumn("primary", flag).select(*links.columns)
