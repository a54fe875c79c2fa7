"""Every report and load step against its reference SQL, on the odd extract and on sf0.01.

One migration per extract is shared by all steps, as a full run would share it.
"""

from __future__ import annotations

import pytest

from frames import assert_same_rows
from recordshift import jobs
from recordshift.plans import reference_sql as sql
from recordshift.plans.migration import Migration

CASES = {
    "load_titles": sql.LOAD_TITLES_SQL,
    "title_lookup_map": sql.TITLE_LOOKUP_MAP_SQL,
    "load_insurance_companies": sql.INSURANCE_COMPANIES_SQL,
    "merge_insurance_companies": sql.MERGED_COMPANIES_SQL,
    "company_crosswalk": sql.COMPANY_CROSSWALK_SQL,
    "primary_insurance_per_person": sql.PRIMARY_INSURANCE_SQL,
    "load_contacts": sql.CONTACTS_SQL,
    "load_patients": sql.PATIENTS_SQL,
    "load_patient_histories": sql.PATIENT_HISTORIES_SQL,
    "load_patient_contacts": sql.PATIENT_CONTACTS_SQL,
    "unresolved_patient_links": sql.UNRESOLVED_LINKS_SQL,
    "set_primary_contacts": sql.PRIMARY_CONTACTS_SQL,
    "appointment_current_versions": sql.CURRENT_APPOINTMENTS_SQL,
    "load_appointments": sql.APPOINTMENTS_SQL,
    "load_surgeries": sql.SURGERIES_SQL,
    "refresh_schedule_statuses": sql.REFRESHED_STATUSES_SQL,
    "unresolved_appointment_patients": sql.UNRESOLVED_APPOINTMENTS_SQL,
    "build_attachment_catalog": sql.CATALOG_SQL,
    "list_file_store": sql.LISTING_SQL,
    "misplaced_store_files": sql.MISPLACED_FILES_SQL,
    "reconcile_files": sql.RECONCILED_FILES_SQL,
    "classify_documents": sql.CLASSIFIED_DOCUMENTS_SQL,
    "document_extension_list": sql.EXTENSION_LIST_SQL,
    "build_document_manifests": sql.MANIFESTS_SQL,
    "ensure_document_categories": sql.CATEGORIES_SQL,
    "dropped_document_report": sql.DROPPED_DOCUMENTS_SQL,
    "plan_document_copies": sql.COPY_PLAN_SQL,
    "copy_workload_by_shard": sql.COPY_WORKLOAD_SQL,
    "patient_document_volume": sql.PATIENT_VOLUME_SQL,
    "source_referential_report": sql.SOURCE_REFERENCES_SQL,
    "find_value_columns": sql.FIND_VALUE_SQL,
    "find_value_columns_partial": sql.FIND_VALUE_PARTIAL_SQL,
    "find_text_value_columns": sql.FIND_TEXT_VALUE_SQL,
    "validate_source_extract": sql.VALIDATE_EXTRACT_SQL,
    "ensure_lineage_columns": sql.LINEAGE_COLUMNS_SQL,
    "shared_content_files": sql.SHARED_CONTENT_SQL,
    "store_debris_report": sql.STORE_DEBRIS_SQL,
    "load_contact_types": sql.CONTACT_TYPES_SQL,
    "complete_contacts": sql.COMPLETED_CONTACTS_SQL,
    "load_appointment_descriptions": sql.APPOINTMENT_DESCRIPTIONS_SQL,
    "load_procedures": sql.PROCEDURES_SQL,
    "link_appointment_descriptions": sql.LINKED_DESCRIPTIONS_SQL,
    "catalog_clinical_images": sql.CLINICAL_IMAGES_SQL,
    "load_clinical_images": sql.LOADED_IMAGES_SQL,
    "check_document_settings": sql.DOCUMENT_SETTINGS_SQL,
    "discover_references": sql.DISCOVERED_REFERENCES_SQL,
}

_SHARED = {}


def _migration(spark, source_dir):
    if source_dir not in _SHARED:
        _SHARED[source_dir] = Migration(spark, source_dir)
    return _SHARED[source_dir]


def _run(name, spark, source_dir):
    fn = getattr(jobs, name)
    try:
        return fn(spark, source_dir, migration=_migration(spark, source_dir))
    except TypeError:
        return fn(spark, source_dir)


@pytest.mark.parametrize("extract", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", list(CASES))
def test_step_matches_reference_sql(spark, data_root, extract, name):
    source_dir = f"{data_root}/{extract}"
    assert_same_rows(_run(name, spark, source_dir), CASES[name], source_dir)


@pytest.mark.parametrize("name,statement", [("load_letters", sql.LETTERS_SQL), ("load_scan_documents", sql.SCANS_SQL),
                                            ("manifest_csv_roundtrip", sql.MANIFESTS_SQL)])
def test_csv_handover_steps(spark, data_root, name, statement):
    source_dir = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, source_dir), statement, source_dir)
