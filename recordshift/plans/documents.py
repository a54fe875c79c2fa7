"""Document pipelines: attachment catalog, store reconciliation, manifests, loads and copy plans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordshift.functions.dates import date_part, ntz_literal
from recordshift.functions.files import (
    correct_extension,
    document_kind,
    fallback_filename,
    file_extension,
    shard_of,
    sharded_path,
    split_path,
    target_filename,
    target_path,
)
from recordshift.operators.columns import align
from recordshift.operators.joins import crosswalk, join_roles, lookup_id, new_rows
from recordshift.operators.keys import assign_ids, max_id, running_total
from recordshift.operators.tables import ensure_members, union_tagged
from recordshift.plans.config import MigrationConfig
from recordshift.sources.target import LETTER_SETTINGS, SCAN_SETTINGS, TARGET_SCHEMAS

Source = Mapping[str, DataFrame]

CATALOG_KEY = ["attached_file_id", "filename", "hash", "src_patient_id", "document_date"]
CATALOG_COLUMNS = [*CATALOG_KEY, "source_table"]
MANIFEST_COLUMNS = [
    "kind", "id", "attached_file_id", "filename", "hash", "tgt_patient_id", "document_date", "source_table",
    "file_extension", "target_file",
]
# Order in which manifest rows of one kind are numbered.
MANIFEST_ORDER = ["attached_file_id", "tgt_patient_id", "source_table", "document_date", "filename"]

# Role columns of an imaging record and the catalog branch each one feeds.
IMAGING_ROLES = {
    "final_attached_file_id": "image_digirad_final",
    "original_attached_file_id": "image_digirad_original",
    "dicom_attached_file_id": "image_digirad_dicom",
}


def _has(src: Source, name: str) -> bool:
    has = getattr(src, "has", None)
    return has(name) if has is not None else name in src


def _files(src: Source) -> DataFrame:
    return src["attached_file"].select("attached_file_id", F.col("file_name").alias("filename"), "hash")


def attachment_catalog(src: Source) -> DataFrame:
    """Every attached file with owner, document date and source branch.

    Branches whose tables the extract lacks add no rows. Duplicates collapse
    within a branch (the branch is part of the row).
    """
    return union_tagged(catalog_branches(src), "source_table").select(*CATALOG_COLUMNS)


def catalog_branches(src: Source) -> dict[str, DataFrame]:
    """Catalog rows of each source branch (without source_table, duplicates kept)."""
    files = _files(src)
    ia = src["image_attachments"].where(F.col("patient_id").isNotNull())
    branches = {
        "image_attachment": ia.join(files, "attached_file_id", "inner").select(
            "attached_file_id", "filename", "hash", F.col("patient_id").alias("src_patient_id"),
            date_part("date").alias("document_date"),
        )
    }
    if _has(src, "notes") and _has(src, "notes_image_tie"):
        notes = src["notes"].join(src["notes_image_tie"], "notes_id", "inner")
        j = notes.join(files, "attached_file_id", "inner")
        name = fallback_filename("filename", "name")
        branches["image_notes"] = j.select(
            "attached_file_id", name.alias("filename"), "hash", F.col("patient_id").alias("src_patient_id"),
            date_part("created").alias("document_date"),
        )
    if _has(src, "digirad") and _has(src, "digirad_image"):
        roles = join_roles(src["digirad_image"], IMAGING_ROLES, "attached_file_id", "_rs_role")
        j = roles.join(src["digirad"], "digirad_id", "inner").join(files, "attached_file_id", "inner")
        for role in IMAGING_ROLES.values():
            branches[role] = j.where(F.col("_rs_role") == role).select(
                "attached_file_id", "filename", "hash", F.col("patient_id").alias("src_patient_id"),
                date_part("date").alias("document_date"),
            )
    if _has(src, "patient_photo"):
        branches["patient_photo"] = src["patient_photo"].join(files, "attached_file_id", "inner").select(
            "attached_file_id", "filename", "hash", F.col("patient_id").alias("src_patient_id"),
            date_part("date").alias("document_date"),
        )
    return branches


# File columns of each kind of clinical image and the catalog branch each one feeds.
CLINICAL_IMAGE_FILES = {
    "note": {"attached_file_id": "image_notes"},
    "radiograph": {
        "attached_file_id": "image_digirad_final",
        "original_attached_file_id": "image_digirad_original",
        "dicom_attached_file_id": "image_digirad_dicom",
    },
    "photo": {"attached_file_id": "patient_photo"},
}


def clinical_image_catalog(src: Source) -> DataFrame:
    """Catalog rows of note images, radiographs and patient photos.

    Each image is read once and gives one row per file of its kind; repeated rows
    collapse within a branch. A note image with an empty file name is named
    after its note.
    """
    roles = F.lit(None)
    for kind, files in CLINICAL_IMAGE_FILES.items():
        of_kind = F.array(*[F.struct(F.lit(branch).alias("branch"), F.col(c).alias("file")) for c, branch in files.items()])
        roles = F.when(F.col("kind") == kind, of_kind).otherwise(roles)
    images = src["clinical_image"].select("patient_id", "date", "name", F.explode(roles).alias("role"))
    j = images.join(_files(src), F.col("role.file") == F.col("attached_file_id"))
    note = F.col("role.branch") == "image_notes"
    return j.select(
        "attached_file_id",
        F.when(note, fallback_filename("filename", "name")).otherwise(F.col("filename")).alias("filename"),
        "hash",
        F.col("patient_id").alias("src_patient_id"),
        date_part("date").alias("document_date"),
        F.col("role.branch").alias("source_table"),
    ).distinct()


def store_listing(file_store: DataFrame) -> DataFrame:
    """path, folder, base_name and size of every stored file, names unchanged."""
    folder, base = split_path("path")
    return file_store.select("path", folder.alias("folder"), base.alias("base_name"), "size_bytes")


def misplaced_files(listing: DataFrame) -> DataFrame:
    """Stored files whose folder is not the first three characters of their name."""
    expected = shard_of("base_name")
    proper = listing.where(F.col("folder") == expected).select(F.col("base_name").alias("_rs_b")).distinct()
    wrong = listing.where(F.col("folder") != expected).withColumn("expected_folder", expected)
    j = wrong.join(proper, wrong["base_name"] == proper["_rs_b"], "left")
    return j.select("path", "folder", "base_name", "expected_folder", F.col("_rs_b").isNotNull().alias("has_proper_copy"))


def reconcile(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Per hash: catalog rows, stored files and status (matched, orphan_file, missing_file).

    Both sides are counted before the join, so the full outer join sees one row
    per distinct value on each side.
    """
    cat = catalog.where(F.col("hash").isNotNull()).groupBy("hash").agg(F.count(F.lit(1)).alias("catalog_rows"))
    st = listing.groupBy(F.col("base_name").alias("hash")).agg(F.count(F.lit(1)).alias("store_files"))
    return reconcile_counts(cat, st)


def reconcile_counts(cat: DataFrame, st: DataFrame) -> DataFrame:
    """Status per hash from per-hash catalog counts and stored-file counts."""
    j = cat.join(st, "hash", "full_outer")
    c = F.coalesce(F.col("catalog_rows"), F.lit(0)).cast("long")
    s = F.coalesce(F.col("store_files"), F.lit(0)).cast("long")
    status = F.when((c > 0) & (s > 0), "matched").when(s > 0, "orphan_file").otherwise("missing_file")
    return j.select("hash", c.alias("catalog_rows"), s.alias("store_files"), status.alias("status"))


def classify(catalog: DataFrame) -> DataFrame:
    """Catalog rows with raw and corrected extension and kind (scan or letter)."""
    raw = file_extension("filename")
    fixed = correct_extension(raw, "source_table")
    return catalog.select(
        *CATALOG_COLUMNS,
        raw.alias("raw_extension"),
        fixed.alias("file_extension"),
        document_kind(fixed).alias("kind"),
    )


def matched_hashes(reconciled: DataFrame) -> DataFrame:
    return reconciled.where(F.col("status") == "matched").select("hash")


def extension_list(classified: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Distinct corrected extensions of stored catalog rows, with their kind and row count."""
    stored = classified.join(matched_hashes(reconciled), "hash", "left_semi")
    return stored.groupBy("file_extension", "kind").agg(F.count(F.lit(1)).alias("rows"))


def _loaded_documents(letters: DataFrame, scans: DataFrame) -> DataFrame:
    return letters.select(F.lit("letter").alias("kind"), "src_file_id", "src_hash").unionByName(
        scans.select(F.lit("scan").alias("kind"), "src_file_id", "src_hash")
    )


def _patient_walk(patients: DataFrame) -> DataFrame:
    return crosswalk(patients, "src_patient_id").select(F.col("src_id").alias("_rs_p"), F.col("id").alias("tgt_patient_id"))


def document_manifests(
    classified: DataFrame, reconciled: DataFrame, patients: DataFrame, letters: DataFrame, scans: DataFrame
) -> DataFrame:
    """Scan and letter manifest rows: stored documents of migrated patients, not yet loaded.

    Ids continue each kind's target table in a fixed total order, so a re-run
    gives every document the same id and target file name.
    """
    rows = classified.join(matched_hashes(reconciled), "hash", "left_semi")
    pw = _patient_walk(patients)
    rows = rows.join(pw, rows["src_patient_id"] == pw["_rs_p"], "inner").drop("_rs_p")
    rows = new_rows(rows, _loaded_documents(letters, scans), {"kind": "kind", "attached_file_id": "src_file_id", "hash": "src_hash"})
    starts = {"letter": max_id(letters), "scan": max_id(scans)}
    numbered = assign_ids(rows, MANIFEST_ORDER, start=starts, group_by="kind")
    return numbered.withColumn("target_file", target_filename("id", "file_extension")).select(*MANIFEST_COLUMNS)


def dropped_documents(
    classified: DataFrame, reconciled: DataFrame, patients: DataFrame, letters: DataFrame, scans: DataFrame
) -> DataFrame:
    """Catalog rows that get no manifest row, with the first reason that applies."""
    status = reconciled.select(F.col("hash").alias("_rs_h"), F.col("status").alias("_rs_status"))
    j = classified.join(status, classified["hash"] == status["_rs_h"], "left")
    pw = _patient_walk(patients)
    j = j.join(pw, j["src_patient_id"] == pw["_rs_p"], "left")
    loaded = _loaded_documents(letters, scans).distinct().withColumn("_rs_loaded", F.lit(True))
    cond = [
        j["kind"] == loaded["kind"],
        j["attached_file_id"].eqNullSafe(loaded["src_file_id"]),
        j["hash"].eqNullSafe(loaded["src_hash"]),
    ]
    j = j.join(loaded, cond, "left")
    reason = (
        F.when(F.col("hash").isNull(), "hash_null")
        .when(~F.coalesce(F.col("_rs_status") == "matched", F.lit(False)), "no_stored_file")
        .when(F.col("tgt_patient_id").isNull(), "patient_not_migrated")
        .when(F.col("_rs_loaded").isNotNull(), "already_loaded")
    )
    return j.select(*[classified[c] for c in CATALOG_KEY], reason.alias("reason")).where(F.col("reason").isNotNull())


def new_categories(manifests: DataFrame, letter_categories: DataFrame, scan_categories: DataFrame) -> DataFrame:
    """Categories named by manifest source branches that each kind's table lacks."""
    names = manifests.select("kind", F.col("source_table").alias("name"))
    existing = letter_categories.select(F.lit("letter").alias("kind"), "name", "id").unionByName(
        scan_categories.select(F.lit("scan").alias("kind"), "name", "id")
    )
    fresh = ensure_members(existing, names, "name", group_by="kind")
    return fresh.select(
        "kind", "id", "name",
        F.lit(1).alias("system_generated"), F.lit(0).alias("is_default"), F.lit(0).alias("is_archive"),
    )


def category_rows(new: DataFrame, kind: str, cfg: MigrationConfig) -> DataFrame:
    """New category rows of one kind in its target table's schema."""
    ts = ntz_literal(cfg.run_ts)
    rows = new.where(F.col("kind") == kind).drop("kind").withColumns(
        {"created_user_id": F.lit(0).cast("long"), "updated_user_id": F.lit(0).cast("long"), "created_at": ts, "updated_at": ts}
    )
    return align(rows, TARGET_SCHEMAS[f"{kind}_categories"])


def letter_settings(cfg: MigrationConfig) -> dict[str, int | str]:
    """What every migrated letter holds."""
    return {**_authors(cfg), "extension": cfg.letter_extension, "type": cfg.letter_type, "status": cfg.letter_status, **LETTER_SETTINGS}


def scan_settings(cfg: MigrationConfig) -> dict[str, int | str]:
    """What every migrated scan holds."""
    return {**_authors(cfg), "file_extension": cfg.scan_file_extension, "status": cfg.scan_status, **SCAN_SETTINGS}


def _authors(cfg: MigrationConfig) -> dict[str, int]:
    return {"doctor_id": cfg.doctor_id, "created_user_id": cfg.user_id, "updated_user_id": cfg.user_id}


def check_settings(documents: DataFrame, table: str, settings: Mapping[str, int | str]) -> DataFrame:
    """For each setting, how many rows ``documents`` has and how many hold the expected value (NULL never does)."""
    counts = documents.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c) == F.lit(v)).alias(f"_rs_{c}") for c, v in settings.items()])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(str(v)).alias("expected"), F.col("rows"), F.col(f"_rs_{c}").alias("matching"))
                        for c, v in settings.items()])
    return counts.select(F.lit(table).alias("table_name"), F.inline(entries))


def _document_base(manifest: DataFrame, target: DataFrame, categories: DataFrame, category_col: str, cfg) -> DataFrame:
    fresh = new_rows(manifest, target, {"attached_file_id": "src_file_id", "hash": "src_hash"})
    fresh = lookup_id(fresh, categories, F.col("source_table"), "name", "id", category_col)
    ts = ntz_literal(cfg.run_ts)
    return fresh.select(
        "id",
        F.col("tgt_patient_id").alias("patient_id"),
        F.col("filename").alias("description"),
        category_col,
        "document_date",
        F.col("attached_file_id").alias("src_file_id"),
        F.col("hash").alias("src_hash"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def load_letters(manifest: DataFrame, letters: DataFrame, categories: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Letter manifest rows not yet loaded, with category, patient, date and fixed letter settings."""
    rows = _document_base(manifest, letters, categories, "letter_category_id", cfg).withColumns(
        {name: F.lit(value) for name, value in letter_settings(cfg).items()}
    )
    return align(rows, TARGET_SCHEMAS["letters"])


def load_scans(manifest: DataFrame, scans: DataFrame, categories: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Scan manifest rows not yet loaded, with category, patient, date and fixed scan settings."""
    rows = _document_base(manifest, scans, categories, "scan_category_id", cfg).withColumns(
        {name: F.lit(value) for name, value in scan_settings(cfg).items()}
    )
    return align(rows, TARGET_SCHEMAS["scan_documents"])


def copy_plan(manifests: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Source path in the sharded store and target path in the patient's folder, per document."""
    return manifests.select(
        "kind",
        "id",
        sharded_path(source_root, "hash").alias("source_path"),
        target_path(target_root, "tgt_patient_id", "kind", "target_file").alias("target_path"),
    )


def copy_chunks(plan: DataFrame, listing: DataFrame, source_root: str, chunk_bytes: int) -> DataFrame:
    """The copy plan with a ``chunk`` number; the stored files of a chunk take ``chunk_bytes`` at most.

    A single file larger than half of that can make its chunk larger by its own size.
    """
    sizes = _stored_sizes(listing, source_root)
    sized = plan.join(sizes, plan["source_path"] == sizes["_rs_src"], "left").select(*plan.columns, F.coalesce("_rs_size", F.lit(0)).alias("_rs_size"))
    totals = running_total(sized, ["target_path"], "_rs_size", "_rs_total")
    largest = totals.agg(F.max("_rs_size")).first()[0] or 0
    # A chunk starts where the sum passes a multiple of the width, so its last file can reach beyond it.
    width = max(chunk_bytes - largest, chunk_bytes // 2, 1)
    return totals.select(*plan.columns, F.floor(F.col("_rs_total") / width).cast("long").alias("chunk"))


def _stored_sizes(listing: DataFrame, source_root: str) -> DataFrame:
    return listing.select(
        F.concat(F.lit(source_root.rstrip("/") + "/"), F.col("path")).alias("_rs_src"), F.col("size_bytes").alias("_rs_size")
    )


def copy_workload(manifests: DataFrame, listing: DataFrame, source_root: str) -> DataFrame:
    """Per shard: planned copies, distinct sources, bytes of stored sources and missing sources."""
    plan = manifests.select(sharded_path(source_root, "hash").alias("source_path"), shard_of("hash").alias("shard"))
    sizes = _stored_sizes(listing, source_root)
    j = plan.join(sizes, plan["source_path"] == sizes["_rs_src"], "left")
    return j.groupBy("shard").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_path").alias("sources"),
        F.coalesce(F.sum("_rs_size"), F.lit(0)).cast("long").alias("bytes"),
        F.count(F.when(F.col("_rs_src").isNull(), F.lit(1))).alias("missing"),
    )


def patient_volume(manifests: DataFrame, listing: DataFrame, source_root: str) -> DataFrame:
    """Per migrated patient with documents: letters, scans and bytes to copy."""
    plan = manifests.select("kind", "tgt_patient_id", sharded_path(source_root, "hash").alias("source_path"))
    sizes = _stored_sizes(listing, source_root)
    j = plan.join(sizes, plan["source_path"] == sizes["_rs_src"], "left")
    return j.groupBy("tgt_patient_id").agg(
        F.count(F.when(F.col("kind") == "letter", F.lit(1))).alias("letters"),
        F.count(F.when(F.col("kind") == "scan", F.lit(1))).alias("scans"),
        F.coalesce(F.sum("_rs_size"), F.lit(0)).cast("long").alias("bytes"),
    )


def shared_content(src: Source, listing: DataFrame) -> DataFrame:
    """Hashes whose stored content several attachment rows share.

    One row per non-empty hash held by more than one attached file: how many
    attached files and owning patients it has and how many stored copies, so a
    copy run can see where one stored file feeds several patient folders.
    """
    files = src["attached_file"].where(F.col("hash").isNotNull() & (F.col("hash") != F.lit("")))
    per_hash = files.groupBy("hash").agg(F.countDistinct("attached_file_id").alias("attached_files"))
    shared = per_hash.where(F.col("attached_files") > 1)
    owners = (
        files.select("attached_file_id", "hash")
        .join(src["image_attachments"].where(F.col("patient_id").isNotNull()), "attached_file_id")
        .groupBy("hash")
        .agg(F.countDistinct("patient_id").alias("owners"))
    )
    stored = listing.groupBy(F.col("base_name").alias("hash")).agg(F.count(F.lit(1)).alias("stored_copies"))
    out = shared.join(owners, "hash", "left").join(stored, "hash", "left")
    return out.select(
        "hash",
        F.col("attached_files").cast("long").alias("attached_files"),
        F.coalesce("owners", F.lit(0)).cast("long").alias("owners"),
        F.coalesce("stored_copies", F.lit(0)).cast("long").alias("stored_copies"),
    )


# Names of operating-system files that sit in stores but hold no document.
SYSTEM_FILE_NAMES = ("Thumbs.db", ".DS_Store", "desktop.ini")
# A stored document is named by its content hash: 32 lower-case hex characters.
HASH_NAME_PATTERN = r"^[0-9a-f]{32}$"


def store_debris(listing: DataFrame) -> DataFrame:
    """Stored files that cannot be a document: their name is not a content hash.

    kind is 'resource_fork' (name starts with '._'), 'partial_copy' (ends with
    '.part'), 'system_file' (operating-system files) or 'other'.
    """
    base = F.col("base_name")
    kind = (
        F.when(base.startswith("._"), "resource_fork")
        .when(base.endswith(".part"), "partial_copy")
        .when(base.isin(*SYSTEM_FILE_NAMES), "system_file")
        .otherwise("other")
    )
    return listing.where(~base.rlike(HASH_NAME_PATTERN)).select("path", "base_name", kind.alias("kind"), "size_bytes")
