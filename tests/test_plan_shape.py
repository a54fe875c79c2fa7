"""Physical plans of the batch jobs: no cartesian products, no nested-loop joins,
no Python evaluation, and filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import re

import pytest

from recordshift import jobs

JOBS = [
    "load_titles", "title_lookup_map", "load_insurance_companies", "merge_insurance_companies", "company_crosswalk",
    "primary_insurance_per_person", "load_contacts", "load_patients", "load_patient_histories",
    "load_patient_contacts", "unresolved_patient_links", "set_primary_contacts", "appointment_current_versions",
    "load_appointments", "load_surgeries", "refresh_schedule_statuses", "unresolved_appointment_patients",
    "build_attachment_catalog", "list_file_store", "misplaced_store_files", "reconcile_files", "classify_documents",
    "document_extension_list", "build_document_manifests", "ensure_document_categories", "dropped_document_report",
    "plan_document_copies", "copy_workload_by_shard", "patient_document_volume", "find_value_columns",
    "find_value_columns_partial", "find_text_value_columns", "approx_column_profile", "source_referential_report",
    "validate_source_extract",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInArrow",
             "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_has_no_forbidden_nodes(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_pruned_scan_skips_unused_columns(spark, data_root):
    plan = _plan(jobs.appointment_current_versions(spark, f"{data_root}/sf0.001").select("appointment_id"))
    scan = re.search(r"FileScan parquet[^\n]*", plan).group(0)
    assert "notes" not in scan


def test_value_search_pushes_filters_to_the_scan(spark, data_root):
    df = jobs.find_value_columns(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in text or "PushedFilters: [IsNotNull" in text


@pytest.mark.parametrize("name", ["load_patients", "set_primary_contacts", "build_document_manifests", "load_appointments"])
def test_only_windows_are_over_partition_offsets(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows, "numbering offsets should appear as a window over partition counts"
    assert all("_rs_pid" in line for line in windows), windows
