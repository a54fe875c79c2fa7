"""Ready-to-run jobs over a source extract folder, one per report or load step.

Every job takes a SparkSession and the folder holding the extract's Parquet
tables and returns a DataFrame with the step's output columns. Loads start from
the fresh target (seeded titles and contact types, everything else empty) with
the practice's default parameters; use ``recordshift.plans.migration.Migration``
to run against an existing target or with other parameters.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordshift.operators.changes import changed_rows
from recordshift.operators.references import shared_keys
from recordshift.operators.profile import Reference, column_profile, reference_report, schema_matches, table_summary
from recordshift.operators.search import INTEGER_TYPES, TEXT_TYPES, find_value
from recordshift.operators.tables import ensure_columns
from recordshift.plans import documents as docs
from recordshift.plans import people, schedule, upkeep
from recordshift.plans.config import DEFAULT_CONFIG
from recordshift.plans.migration import Migration
from recordshift.sources.extract import REFERENCE_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES, Extract, read_file_schema, stored_table, table_path
from recordshift.sources.manifest import roundtrip_manifests
from recordshift.sources.stored_tables import StoredTables
from recordshift.sources.target import BASE_SCHEMAS
from recordshift.session import work_dir


def _m(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> Migration:
    return migration if migration is not None else Migration(spark, source_dir)


def _stored(m: Migration, loaded: dict[str, DataFrame]) -> StoredTables:
    """A stored target that holds what earlier steps loaded, for steps that update rows in place."""
    tables = StoredTables(m.spark, work_dir(m.spark, "target"))
    for name, rows in loaded.items():
        tables.put(name, rows)
    return tables


# ---------------------------------------------------------------- people


def load_titles(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """New title rows from salutes and professional titles, cleaned and distinct."""
    m = _m(spark, source_dir, migration)
    m.titles
    return m.added["titles"].select("id", "name", "order_by", "created_at", "updated_at")


def title_lookup_map(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Raw title -> cleaned name -> title id, as contacts and patients resolve titles."""
    return _m(spark, source_dir, migration).title_map


COMPANY_COLUMNS = ["id", "name", "address1", "address2", "town", "postcode", "is_archive", "is_default", "src_insurance_id"]


def load_insurance_companies(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Insurance companies after loading carriers and merging equal names."""
    return _m(spark, source_dir, migration).company_load.companies.select(*COMPANY_COLUMNS)


def merge_insurance_companies(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Company rows removed by the name merge, with the surviving row."""
    return _m(spark, source_dir, migration).company_load.removed


def company_crosswalk(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Source insurance id -> target company id, following merges."""
    return _m(spark, source_dir, migration).company_load.crosswalk


def primary_insurance_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """The one insurance and plan per person that the patient load uses."""
    return people.primary_insurance(Extract(spark, source_dir))


CONTACT_COLUMNS = [
    "id", "contact_type_id", "title_id", "first_name", "sur_name", "display_name", "address1", "address2", "town",
    "postcode", "work_phone", "home_phone", "mobile", "email", "website", "is_archive", "src_referral_id",
]


def load_contacts(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Referring doctors and practices as new contacts."""
    m = _m(spark, source_dir, migration)
    m.contacts
    return m.added["contacts"].select(*CONTACT_COLUMNS)


PATIENT_COLUMNS = [
    "id", "title_id", "first_name", "surname", "display_name", "display_first_sur_name", "dob", "gender", "rip",
    "deceased_date", "address1", "address2", "address4", "postcode", "home_phone", "work_phone", "mobile", "emails",
    "notes", "primary_insurance_company_id", "primary_insurance_plan_id", "doctor_id", "shared_doctor",
    "patient_type_id", "src_patient_id", "src_person_id",
]


def load_patients(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Patients with person, address, primary insurance and title; one row per patient."""
    m = _m(spark, source_dir, migration)
    m.patients
    return m.added["patients"].select(*PATIENT_COLUMNS)


def load_patient_histories(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """One medical history, personal history and episode per new patient."""
    m = _m(spark, source_dir, migration)
    m.patients
    parts = [
        m.added[name].select(
            F.lit(name).alias("child_table"), "id", "patient_id", "src_marker", "created_user_id", "updated_user_id"
        )
        for name in people.HISTORY_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LINK_COLUMNS = ["id", "patient_id", "contact_id", "contact_type_id", "primary", "src_tie_id", "created_at", "updated_at"]


def load_patient_contacts(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Patient-to-referrer links whose both ends were migrated."""
    m = _m(spark, source_dir, migration)
    m.patient_contacts
    return m.added["patient_contact_details"].select(*LINK_COLUMNS)


def unresolved_patient_links(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Links the contact-link load drops, with the reason."""
    return _m(spark, source_dir, migration).unresolved_links


def set_primary_contacts(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """One primary link per patient for the GP, referrer and solicitor types."""
    return _m(spark, source_dir, migration).primary_contacts.select("id", "patient_id", "contact_type_id", "primary")


def complete_contacts(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Contacts with county and the type their referral type names; their links retyped, primary links set anew."""
    m = _m(spark, source_dir, migration)
    tables = _stored(m, {"contacts": m.contacts, "patient_contact_details": m.patient_contacts})
    upkeep.complete_contacts(tables, m.src, m.contact_types, m.cfg)
    contacts, links = tables["contacts"], tables["patient_contact_details"]
    return contacts.select(
        F.lit("contact").alias("kind"), F.col("src_referral_id").alias("src_id"), "contact_type_id", "county",
        F.lit(None).cast("int").alias("primary"),
    ).unionByName(links.select(
        F.lit("link").alias("kind"), F.col("src_tie_id").alias("src_id"), "contact_type_id",
        F.lit(None).cast("string").alias("county"), "primary",
    ))


# ---------------------------------------------------------------- reference data


def load_contact_types(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """New contact types from referral types, one per name."""
    m = _m(spark, source_dir, migration)
    m.contact_types
    return m.added["contact_types"].select("id", "name", "src_referral_type_id", "created_at", "updated_at")


def load_appointment_descriptions(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """New appointment descriptions, each with its procedure link row."""
    m = _m(spark, source_dir, migration)
    m.descriptions
    links = m.added["appointment_description_procedures"].select(
        F.col("id").alias("link_id"), F.col("appointment_description_id").alias("id"), "minutes", "doctor_id")
    return m.added["appointment_descriptions"].join(links, "id").select(
        "id", "name", "code", "short_name", "is_default", "src_appointment_type_id", "link_id", "minutes", "doctor_id",
        "created_at", "updated_at",
    )


def load_procedures(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Procedures from the fee schedule, with the description and the link row each is tied to."""
    load = _m(spark, source_dir, migration).procedures
    links = load.links.where("procedure_id is not null").groupBy(F.col("procedure_id").alias("id")).agg(F.min("id").alias("link_id"))
    return load.procedures.where("src_fee_id is not null").join(links, "id", "left").select(
        "id", "name", "code", "short_name", "rate", "minutes", "is_archive", "appointment_description_id", "link_id", "src_fee_id")


# ---------------------------------------------------------------- schedule


def appointment_current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every appointment."""
    return schedule.current_appointments(Extract(spark, source_dir))


APPOINTMENT_COLUMNS = [
    "id", "patient_id", "doctor_id", "service_location_id", "appointment_description_id", "appointment_date",
    "start_time", "end_time", "appointment_notes", "appointment_status_id", "reminders", "src_appointment_id",
]
SURGERY_COLUMNS = [
    "id", "patient_id", "doctor_id", "service_hospital_id", "admission_date", "admission_time", "start_time",
    "end_time", "surgery_notes", "surgery_date", "surgery_status_id", "src_appointment_id",
]


def load_appointments(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """All appointments in the target schedule, statuses reset by date."""
    m = _m(spark, source_dir, migration)
    m.appointments
    return m.added["appointments"].select(*APPOINTMENT_COLUMNS)


def load_surgeries(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Surgery appointments as target surgeries."""
    m = _m(spark, source_dir, migration)
    m.surgeries
    return m.added["surgeries"].select(*SURGERY_COLUMNS)


def link_appointment_descriptions(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Every appointment with the description of its type, for appointments loaded before the descriptions."""
    m = _m(spark, source_dir, migration)
    tables = _stored(m, {"appointments": m.appointments})
    upkeep.link_descriptions(tables, m.current_appointments, m.descriptions)
    return tables["appointments"].select("id", "src_appointment_id", "appointment_description_id")


# Reference date of the status refresh that follows the first load.
REFRESH_AS_OF = dt.date(2026, 7, 1)


def refresh_schedule_statuses(spark: SparkSession, source_dir: str, as_of: dt.date = REFRESH_AS_OF, migration: Migration | None = None) -> DataFrame:
    """Statuses of every target appointment and surgery restated against a new date."""
    m = _m(spark, source_dir, migration)
    tables = _stored(m, {"appointments": m.appointments, "surgeries": m.surgeries})
    upkeep.refresh_statuses(tables, as_of, m.cfg)
    return tables["appointments"].select(F.lit("appointment").alias("kind"), "id", F.col("appointment_status_id").alias("status")).unionByName(
        tables["surgeries"].select(F.lit("surgery").alias("kind"), "id", F.col("surgery_status_id").alias("status"))
    )


def unresolved_appointment_patients(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Appointments kept without a patient, with the reason."""
    m = _m(spark, source_dir, migration)
    current = schedule.current_appointments(m.src, ("appointment_id", "patient_id"))
    return schedule.unresolved_appointment_patients(current, m.src, m.patient_ids)


# ---------------------------------------------------------------- documents


def build_attachment_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every attached file with owner, document date and source branch."""
    return docs.attachment_catalog(Extract(spark, source_dir))


def catalog_clinical_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Note images, radiographs and patient photos with owner and date."""
    return docs.clinical_image_catalog(Extract(spark, source_dir))


def list_file_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored file with folder, base name and size."""
    return docs.store_listing(Extract(spark, source_dir)["file_store"])


def misplaced_store_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored files outside the folder the sharded path rule expects."""
    return docs.misplaced_files(list_file_store(spark, source_dir))


def reconcile_files(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Stored files against attachment metadata, per hash."""
    return _m(spark, source_dir, migration).reconciled


def classify_documents(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Catalog rows with extension, corrected extension and kind."""
    return _m(spark, source_dir, migration).classified


def document_extension_list(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Corrected extensions of stored catalog rows, with kind and row count."""
    m = _m(spark, source_dir, migration)
    return docs.extension_list(m.classified, m.reconciled)


def build_document_manifests(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Scan and letter manifests with new ids and target file names."""
    return _m(spark, source_dir, migration).manifests


def manifest_csv_roundtrip(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Both manifests written as CSV with header and read back with an explicit schema."""
    return roundtrip_manifests(spark, _m(spark, source_dir, migration).manifests, work_dir(spark, "manifests"))


def ensure_document_categories(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Letter and scan categories the manifests need and the category tables lack."""
    return _m(spark, source_dir, migration).categories_new


def dropped_document_report(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Catalog rows without a manifest row, with the reason."""
    m = _m(spark, source_dir, migration)
    return docs.dropped_documents(m.classified, m.reconciled, m.patient_ids, m.initial["letters"], m.initial["scan_documents"])


LETTER_COLUMNS = [
    "id", "patient_id", "description", "letter_category_id", "document_date", "src_file_id", "src_hash", "extension",
    "type", "status", "doctor_id", "created_user_id", "updated_user_id",
]
SCAN_COLUMNS = [
    "id", "patient_id", "description", "scan_category_id", "document_date", "src_file_id", "src_hash",
    "file_extension", "status", "doctor_id", "visible", "created_user_id", "updated_user_id",
]


def _manifest_migration(spark: SparkSession, source_dir: str) -> Migration:
    """A migration whose manifests are the ones read back from their CSV hand-over files."""
    m = _m(spark, source_dir)
    m.use_manifests(roundtrip_manifests(spark, m.manifests, work_dir(spark, "manifests")))
    return m


def load_letters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Letter manifest rows loaded into the letters table."""
    m = _manifest_migration(spark, source_dir)
    m.letters
    return m.added["letters"].select(*LETTER_COLUMNS)


def load_scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan manifest rows loaded into the scan documents table."""
    m = _manifest_migration(spark, source_dir)
    m.scans
    return m.added["scan_documents"].select(*SCAN_COLUMNS)


def check_document_settings(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """For every fixed setting of stored letters and scans, how many rows hold the expected value."""
    m = _m(spark, source_dir, migration)
    tables = _stored(m, {"letters": m.letters, "scan_documents": m.scans})
    return docs.check_settings(tables["letters"], "letters", docs.letter_settings(m.cfg)).unionByName(
        docs.check_settings(tables["scan_documents"], "scan_documents", docs.scan_settings(m.cfg)))


def load_clinical_images(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Note images, radiographs and patient photos as new letters and scans, after the attached documents."""
    m = _m(spark, source_dir, migration)
    common = ["id", "patient_id", "description", "category_id", "document_date", "src_file_id", "src_hash"]
    letters = m.clinical_images["letters"].withColumnRenamed("letter_category_id", "category_id").select(F.lit("letter").alias("kind"), *common)
    scans = m.clinical_images["scan_documents"].withColumnRenamed("scan_category_id", "category_id").select(F.lit("scan").alias("kind"), *common)
    return letters.unionByName(scans).join(m.clinical_manifests.select("kind", "id", "target_file"), ["kind", "id"])


def plan_document_copies(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Source and target path of every manifest document."""
    return _m(spark, source_dir, migration).copy_plan()


def copy_workload_by_shard(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Copy work per source shard folder: copies, distinct sources, bytes, missing."""
    m = _m(spark, source_dir, migration)
    return docs.copy_workload(m.manifests, m.listing, m.cfg.source_root)


def patient_document_volume(spark: SparkSession, source_dir: str, migration: Migration | None = None) -> DataFrame:
    """Letters, scans and bytes to copy per migrated patient with documents."""
    m = _m(spark, source_dir, migration)
    return docs.patient_volume(m.manifests, m.listing, m.cfg.source_root)


def shared_content_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hashes shared by several attached files, with owners and stored copies."""
    src = Extract(spark, source_dir)
    return docs.shared_content(src, docs.store_listing(src["file_store"]))


def store_debris_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored files whose name is not a content hash, by kind."""
    return docs.store_debris(list_file_store(spark, source_dir))


# Columns that follow from the target or from other tables, not from a row's own source.
_DERIVED_COLUMNS = {"id", "title_id", "patient_id", "contact_type_id", "appointment_description_id", "primary_insurance_company_id"}


def changed_since_migration(loaded: Migration, now: Migration) -> DataFrame:
    """Contacts, patients and appointments whose source has changed or vanished since they were loaded.

    A later migration skips them, so they need a decision before go-live.
    """
    tables = {"contacts": (load_contacts, "src_referral_id"), "patients": (load_patients, "src_patient_id"),
              "appointments": (load_appointments, "src_appointment_id")}
    found = []
    for name, (load, lineage) in tables.items():
        before, after = [load(m.spark, "", m) for m in (loaded, now)]
        columns = [c for c in before.columns if c not in _DERIVED_COLUMNS and c != lineage]
        found.append(changed_rows(before, after, lineage, columns).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


# ---------------------------------------------------------------- search and checks


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The extract's source tables; a table missing from the folder is left out."""
    src = Extract(spark, source_dir)
    return {name: src[name] for name in SOURCE_TABLES if src.has(name)}


def _stored_tables(spark: SparkSession, source_dir: str) -> dict[str, list[DataFrame]]:
    """The extract's tables with the columns and types that their files have; files that cannot be read are left out."""
    return {name: stored_table(spark, source_dir, name).parts for name in SOURCE_TABLES}


def unreadable_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files of the extract that searches and profiles leave out, with the reason."""
    rows = [(name, path, reason) for name in SOURCE_TABLES for path, reason in stored_table(spark, source_dir, name).unreadable.items()]
    return spark.createDataFrame(rows, "table_name string, path string, reason string")


def find_value_columns(spark: SparkSession, source_dir: str, value: str = "193") -> DataFrame:
    """Integer columns holding ``value`` exactly."""
    return find_value(spark, _stored_tables(spark, source_dir), value, INTEGER_TYPES)


def find_value_columns_partial(spark: SparkSession, source_dir: str, value: str = "0019") -> DataFrame:
    """Integer columns whose decimal text contains ``value`` (LIKE wildcards kept)."""
    return find_value(spark, _stored_tables(spark, source_dir), value, INTEGER_TYPES, partial=True)


def find_text_value_columns(spark: SparkSession, source_dir: str, value: str = "Dr.") -> DataFrame:
    """Text columns holding ``value`` exactly."""
    return find_value(spark, _stored_tables(spark, source_dir), value, TEXT_TYPES)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and approximate distinct values of every source column."""
    tables = {}
    for name, parts in _stored_tables(spark, source_dir).items():
        if parts:
            # A column with several types is profiled by its text.
            mixed = {c for part in parts for c, t in part.dtypes if any(dict(other.dtypes).get(c, t) != t for other in parts)}
            parts = [part.withColumns({c: F.col(c).cast("string") for c in mixed if c in part.columns}) for part in parts]
            tables[name] = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return column_profile(spark, tables)


def discover_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer columns that hold values of a key column anywhere in the extract."""
    src = Extract(spark, source_dir)
    names = (*SOURCE_TABLES, *[name for name in REFERENCE_TABLES if src.has(name)])
    return shared_keys({name: src[name] for name in names})


# References between source tables: (referring table, column) -> (referred table, key).
SOURCE_REFERENCES = [
    Reference("address.citystatezip_id", "address", "citystatezip_id", "citystatezip", "citystatezip_id"),
    Reference("insurance.address_id", "insurance", "address_id", "address", "address_id"),
    Reference("person.address_id", "person", "address_id", "address", "address_id"),
    Reference("referrals.address_id", "referrals", "address_id", "address", "address_id"),
    Reference("patient.person_id", "patient", "person_id", "person", "person_id"),
    Reference("person_ins_tie.person_id", "person_ins_tie", "person_id", "person", "person_id"),
    Reference("person_ins_tie.insurance_id", "person_ins_tie", "insurance_id", "insurance", "insurance_id"),
    Reference("patient_referrals_tie.patient_id", "patient_referrals_tie", "patient_id", "patient", "patient_id"),
    Reference("appointment.patient_id", "appointment", "patient_id", "patient", "patient_id"),
    Reference("image_attachments.patient_id", "image_attachments", "patient_id", "patient", "patient_id"),
    Reference("patient_referrals_tie.referrals_id", "patient_referrals_tie", "referrals_id", "referrals", "referrals_id"),
    Reference("image_attachments.attached_file_id", "image_attachments", "attached_file_id", "attached_file", "attached_file_id"),
]


def source_referential_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, resolved and dangling values of every source reference."""
    return reference_report(spark, _tables(spark, source_dir), SOURCE_REFERENCES)


def validate_source_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema match, rows, distinct rows, null and repeated first-column keys per source table."""
    parts = []
    for name in SOURCE_TABLES:
        actual = read_file_schema(spark, source_dir, name)
        df = spark.read.parquet(table_path(source_dir, name))
        parts.append(table_summary(name, df, schema_matches(actual, SOURCE_SCHEMAS[name])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Source column each lineage column records; None marks the fixed integer marker.
LINEAGE_SOURCES = {
    ("insurance_companies", "src_insurance_id"): ("insurance", "insurance_id"),
    ("contacts", "src_referral_id"): ("referrals", "referrals_id"),
    ("patients", "src_patient_id"): ("patient", "patient_id"),
    ("patients", "src_person_id"): ("person", "person_id"),
    ("patient_contact_details", "src_tie_id"): ("patient_referrals_tie", "patient_referrals_tie_id"),
    ("appointments", "src_appointment_id"): ("appointment", "appointment_id"),
    ("surgeries", "src_appointment_id"): ("appointment", "appointment_id"),
    ("letters", "src_file_id"): ("attached_file", "attached_file_id"),
    ("letters", "src_hash"): ("attached_file", "hash"),
    ("scan_documents", "src_file_id"): ("attached_file", "attached_file_id"),
    ("scan_documents", "src_hash"): ("attached_file", "hash"),
    ("medical_histories", "src_marker"): None,
    ("personal_histories", "src_marker"): None,
    ("episodes", "src_marker"): None,
}


def ensure_lineage_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lineage columns of every target table after adding the missing ones.

    Each lineage column takes the type of the source column it records (the
    marker is an integer). The step widens each target table as the target
    database defines it (no lineage columns) and keeps columns already present.
    """
    from recordshift.sources.target import literal_table

    schemas = {name: read_file_schema(spark, source_dir, name) for name in SOURCE_TABLES}
    wanted: dict[str, dict] = {}
    for (table, col), src in LINEAGE_SOURCES.items():
        dtype = T.IntegerType() if src is None else schemas[src[0]][src[1]].dataType
        wanted.setdefault(table, {})[col] = dtype
    rows = []
    for table, cols in wanted.items():
        bare = literal_table(spark, [], BASE_SCHEMAS[table])
        widened = ensure_columns(bare, cols)
        for col in cols:
            rows.append((table, col, widened.schema[col].dataType.simpleString(), True))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, nullable boolean")


def run_full_migration(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Every migration step in order into a fresh stored target; rows added and total per table."""
    from recordshift.plans.runner import run_migration

    return run_migration(spark, source_dir, target_root or work_dir(spark, "target"), DEFAULT_CONFIG)
