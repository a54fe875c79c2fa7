"""Running the whole migration into a stored, resumable target.

The target root holds the target's tables and one folder per run (``run-0001``,
``run-0002``, ...) with the results of its steps. A run that stopped is resumed in
its own folder: what its steps stored is reused and only missing work is done. When
all steps are done, their new rows are added to the tables. The next run starts from
these, so running again adds only what is new in the source.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordshift.operators.profile import Reference, reference_report, schema_matches
from recordshift.plans import documents as docs
from recordshift.plans.config import MigrationConfig
from recordshift.plans.migration import MIGRATED_TABLES, Migration
from recordshift.sources.extract import SOURCE_SCHEMAS, SOURCE_TABLES, read_file_schema
from recordshift.sources.manifest import KINDS, write_manifest
from recordshift.sources.store import COPY_SCHEMA, copy_files
from recordshift.sources.stored_tables import StoredTables
from recordshift.sources.target import TARGET_SCHEMAS, InitialTarget, TargetStore, initial_target, literal_table

FINAL_MARKER = "final.json"
START_MARKER = "start.json"


class SchemaMismatch(RuntimeError):
    """A source table's files do not match its declared schema; nothing is loaded."""


def check_schemas(spark: SparkSession, source_dir: str) -> None:
    """Refuse to load when any source table's stored schema differs from its declaration."""
    bad = [
        name for name in SOURCE_TABLES
        if not schema_matches(read_file_schema(spark, source_dir, name), SOURCE_SCHEMAS[name])
    ]
    if bad:
        raise SchemaMismatch(f"schema differs from its declaration: {', '.join(bad)}")


def run_migration(
    spark: SparkSession,
    source_dir: str,
    target_root: str,
    cfg: MigrationConfig,
    on_write=None,
    copy: bool = True,
    source: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run (or resume) the migration under ``target_root``; report rows added and totals per table.

    Steps: titles, insurance companies, contacts, patients with histories,
    patient contacts and their quarantine, primary flags, appointments,
    surgeries, manifests (stored and as CSV files), categories, letters, scans
    and file copies with their status table. ``target_tables`` reads the result.
    ``source`` gives the source tables where they are not just those in ``source_dir``.
    """
    check_schemas(spark, source_dir)
    root, tables = TargetStore(spark, target_root), target_tables(spark, target_root)
    runs = [name for name in root.list_folders(root.root) if name.startswith("run-")]
    if not runs or TargetStore(spark, f"{root.root}/{runs[-1]}").get_text(FINAL_MARKER) is not None:
        runs.append(f"run-{len(runs) + 1:04d}")
    store = TargetStore(spark, f"{root.root}/{runs[-1]}")
    before = _rows_before(store, tables)

    m = Migration(spark, source_dir, cfg, target=tables, store=store, source=source, on_write=on_write)
    m.run()
    m.keep("05_patient_contacts", ["unresolved_patient_links"], lambda: {"unresolved_patient_links": m.unresolved_links})
    for kind in KINDS:
        if on_write is not None:
            on_write("09_manifests", f"{kind}_manifest_csv")
        store.write_with(f"{kind}_manifest_csv", "09_manifests", lambda path, k=kind: write_manifest(m.manifests, k, path))
    if copy:
        m.keep("13_copy", ["copy_status"], lambda: {"copy_status": _copied_in_chunks(store, m, cfg)})

    for table in TARGET_SCHEMAS:
        if whole := _steps(store, table):
            tables.replace(table, spark.read.parquet(whole[-1]))
        elif added := _steps(store, f"{table}__added"):
            tables.put(table, spark.read.parquet(*added))
    if on_write is not None:
        on_write("14_final", FINAL_MARKER)
    after = {table: tables[table].count() for table in MIGRATED_TABLES}
    store.put_text(FINAL_MARKER, json.dumps({table: [tables.path(table)] for table in TARGET_SCHEMAS if tables.has(table)}, sort_keys=True))
    rows = [(table, after[table] - before[table], after[table]) for table in MIGRATED_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, total_rows bigint")


def target_tables(spark: SparkSession, target_root: str) -> StoredTables:
    """The tables that runs under ``target_root`` have filled."""
    return StoredTables(spark, f"{target_root.rstrip('/')}/tables")


# Columns of target tables that hold ids of other target tables.
TARGET_REFERENCES = {
    "contacts": {"title_id": "titles", "contact_type_id": "contact_types"},
    "patients": {"title_id": "titles", "primary_insurance_company_id": "insurance_companies"},
    **{name: {"patient_id": "patients"} for name in ("medical_histories", "personal_histories", "episodes", "surgeries")},
    "patient_contact_details": {"patient_id": "patients", "contact_id": "contacts", "contact_type_id": "contact_types"},
    "appointments": {"patient_id": "patients", "appointment_description_id": "appointment_descriptions"},
    "procedures": {"appointment_description_id": "appointment_descriptions"},
    "appointment_description_procedures": {"appointment_description_id": "appointment_descriptions", "procedure_id": "procedures"},
    "letters": {"patient_id": "patients", "letter_category_id": "letter_categories"},
    "scan_documents": {"patient_id": "patients", "scan_category_id": "scan_categories"},
}


class BrokenReference(RuntimeError):
    """A target row refers to a row that does not exist."""


def key_report(tables: StoredTables) -> DataFrame:
    """Rows, nulls and distinct values of every id and reference in the target.

    Raises ``BrokenReference`` if a reference names no row of its table.
    """
    references = [Reference(f"{name}.{column}", name, column, to, "id") for name, columns in TARGET_REFERENCES.items() for column, to in columns.items()]
    stored = {name: tables[name] for name in TARGET_SCHEMAS}
    broken = [row.reference for row in reference_report(tables.spark, stored, references).where("dangling > 0").collect()]
    if broken:
        raise BrokenReference(", ".join(broken))
    reports = []
    for name, rows in stored.items():
        columns = ["id", *TARGET_REFERENCES.get(name, {})]
        counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col(c).isNull()).alias("nulls"),
                                    F.count_distinct(F.col(c)).alias("distinct_values")) for c in columns])
        reports.append(rows.agg(counts.alias("counts")).select(F.lit(name).alias("table_name"), F.inline("counts")))
    return reduce(DataFrame.unionByName, reports)


def _rows_before(store: TargetStore, tables: StoredTables) -> dict[str, int]:
    """Rows per table when the run began; a new target first gets the rows that every target holds."""
    text = store.get_text(START_MARKER)
    if text is None:
        for table, rows in InitialTarget.SEEDED.items():
            if not tables.has(table):
                tables.put(table, initial_target(tables.spark)[table])
        text = json.dumps({table: tables[table].count() for table in MIGRATED_TABLES})
        store.put_text(START_MARKER, text)
    return json.loads(text)


def _copied_in_chunks(store: TargetStore, m: Migration, cfg: MigrationConfig) -> DataFrame:
    """Copy the planned files in chunks of bounded size; a chunk whose statuses were stored is not copied again."""
    plan = m.keep("13_copy", ["copy_plan"], lambda: {"copy_plan": docs.copy_chunks(
        m.copy_plan(), m.listing, cfg.source_root, cfg.copy_chunk_bytes)})["copy_plan"]
    # A chunk number per ``copy_chunk_bytes`` of files.
    for chunk in sorted(row[0] for row in plan.select("chunk").distinct().collect()):
        m.keep(f"chunk-{chunk:06d}", ["copy_status__chunks"], lambda: {
            "copy_status__chunks": copy_files(plan.where(F.col("chunk") == chunk), cfg.target_root)})
    parts = store.list_folders(f"{store.root}/copy_status__chunks")
    return m.spark.read.schema(COPY_SCHEMA).parquet(*[f"{store.root}/copy_status__chunks/{part}" for part in parts]) if parts else (
        literal_table(m.spark, [], T.StructType.fromDDL(COPY_SCHEMA)))


def _steps(store: TargetStore, table: str) -> list[str]:
    """What the run's steps stored for ``table``, in their order."""
    return [path for step in store.list_folders(f"{store.root}/{table}") if (path := store.committed(table, step)) is not None]
