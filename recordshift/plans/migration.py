"""The clinic migration: every step in dependency order over one source extract.

``Migration`` computes each step once, on demand, from the source extract and
the current target. Without a store the steps stay lazy DataFrames (for one
report or check). With a ``TargetStore`` each step writes its result and later
steps read that, which cuts the plan lineage between steps and makes a stopped
run resumable. A step is a function that is called only if its result is not
stored yet, so a restart computes nothing twice. Ids depend only on the data
(numbering follows source keys), so redone steps reproduce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordshift.plans import documents as docs
from recordshift.plans import people, schedule
from recordshift.plans import reference_data as refdata
from recordshift.plans.config import DEFAULT_CONFIG, MigrationConfig
from recordshift.sources.extract import Extract
from recordshift.sources.target import TargetStore, initial_target

# Target tables in the order the migration fills them.
MIGRATED_TABLES = (
    "titles", "insurance_companies", "contacts", "patients", "medical_histories", "personal_histories",
    "episodes", "patient_contact_details", "appointments", "surgeries", "letter_categories",
    "scan_categories", "letters", "scan_documents",
)


class Migration:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        cfg: MigrationConfig = DEFAULT_CONFIG,
        target: dict[str, DataFrame] | None = None,
        store: TargetStore | None = None,
        source: object | None = None,
        on_write=None,
    ):
        """``on_write(step, table)``, when given, is called before each stored write (progress, tests)."""
        self.spark = spark
        self.on_write = on_write
        self.cfg = cfg
        self.src = source if source is not None else Extract(spark, source_dir)
        self.initial = target if target is not None else initial_target(spark)
        self.store = store
        self.added: dict[str, DataFrame] = {}

    # -- storage -------------------------------------------------------------

    def keep(self, step: str, names: list[str], make: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        """The tables ``names`` that ``make`` computes; with a store, computed and written only if not stored yet."""
        if self.store is None:
            return make()
        missing = [name for name in names if self.store.committed(name, step) is None]
        made = make() if missing else {}
        for name in missing:
            if self.on_write is not None:
                self.on_write(step, name)
            self.store.write(name, step, made[name])
        return {name: self.spark.read.parquet(self.store.committed(name, step)) for name in names}

    def _append(self, step: str, names: list[str], make: Callable[[], list[DataFrame]]) -> None:
        """Keep the new rows that ``make`` computes for the tables ``names``; the rows they already have are not touched."""
        stored = [f"{name}__added" for name in names]
        kept = self.keep(step, stored, lambda: dict(zip(stored, make())))
        self.added |= {name: kept[f"{name}__added"] for name in names}

    def _next(self, step: str, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The next version of ``name``: its current rows and the new ones that ``make`` computes."""
        self._append(step, [name], lambda: [make()])
        return self.initial[name].unionByName(self.added[name])

    def has(self, table: str) -> bool:
        """True when the source extract carries ``table``."""
        has = getattr(self.src, "has", None)
        return has(table) if has is not None else table in self.src

    # -- reference data (when the extract carries it) ------------------------

    @cached_property
    def insurance_plans(self) -> DataFrame:
        if not self.has("ins_plan_type"):
            return self.initial["insurance_plans"]
        return self.keep("02_insurance_plans", ["insurance_plans"], lambda: {
            "insurance_plans": refdata.load_insurance_plans(self.src, self.initial["insurance_plans"], self.cfg)})["insurance_plans"]

    @cached_property
    def hospitals(self) -> DataFrame:
        if not self.has("office"):
            return self.initial["hospitals"]
        return self._next("02_hospitals", "hospitals", lambda: refdata.load_hospitals(self.src, self.initial["hospitals"], self.cfg))

    @cached_property
    def contact_types(self) -> DataFrame:
        if not self.has("referral_type"):
            return self.initial["contact_types"]
        return self._next("03_contact_types", "contact_types", lambda: refdata.load_contact_types(
            self.src, self.initial["contact_types"], self.cfg))

    @cached_property
    def descriptions(self) -> DataFrame:
        if not self.has("appointment_type"):
            return self.initial["appointment_descriptions"]
        names = ["appointment_descriptions", "appointment_description_procedures"]

        def load() -> list[DataFrame]:
            new = refdata.load_appointment_descriptions(self.src, *[self.initial[name] for name in names], self.cfg)
            return [new.descriptions, new.links]

        self._append("06_descriptions", names, load)
        return self.initial[names[0]].unionByName(self.added[names[0]])

    @cached_property
    def procedures(self) -> refdata.ProcedureLoad:
        links = self.initial["appointment_description_procedures"]
        if self.has("appointment_type"):
            self.descriptions
            links = links.unionByName(self.added["appointment_description_procedures"])
        if not self.has("fee"):
            return refdata.ProcedureLoad(self.initial["procedures"], links)
        names = ["procedures", "appointment_description_procedures"]

        def load() -> dict[str, DataFrame]:
            new = refdata.load_procedures(self.src, self.initial["procedures"], self.descriptions, links, self.cfg)
            return dict(zip(names, (new.procedures, new.links)))

        kept = self.keep("06_procedures", names, load)
        return refdata.ProcedureLoad(*[kept[name] for name in names])

    # -- people --------------------------------------------------------------

    @cached_property
    def titles(self) -> DataFrame:
        return self._next("01_titles", "titles", lambda: people.new_titles(self.src, self.initial["titles"], self.cfg))

    @cached_property
    def title_map(self) -> DataFrame:
        return people.title_lookup_map(self.src, self.titles)

    @cached_property
    def company_load(self) -> people.CompanyLoad:
        names = ["insurance_companies__added", "insurance_companies", "insurance_companies__merged"]

        def load() -> dict[str, DataFrame]:
            new = people.load_insurance_companies(self.src, self.initial["insurance_companies"], self.cfg)
            return dict(zip(names, (new.new_rows, new.companies, new.removed)))

        kept = self.keep("02_insurance_companies", names, load)
        added, companies, merged = [kept[name] for name in names]
        self.added["insurance_companies"] = added
        return people.CompanyLoad(added, companies, merged, people.company_crosswalk(self.src, companies, merged))

    @cached_property
    def contacts(self) -> DataFrame:
        """All contacts. In a whole run, new ones take the type that their referral type names."""

        def load() -> DataFrame:
            new = people.load_contacts(self.src, self.initial["contacts"], self.titles, self.cfg)
            if self.store is None or not self.has("referral_type"):
                return new
            return people.complete_contacts(self.src, new, self.contact_types, self.cfg)

        return self._next("03_contacts", "contacts", load)

    @cached_property
    def patients(self) -> DataFrame:
        def load() -> list[DataFrame]:
            new = people.load_patients(self.src, self.initial, self.titles, self.company_load.crosswalk, self.cfg)
            return [new.new_rows, *[new.histories[name] for name in people.HISTORY_TABLES]]

        self._append("04_patients", ["patients", *people.HISTORY_TABLES], load)
        return self.initial["patients"].unionByName(self.added["patients"])

    @cached_property
    def patient_ids(self) -> DataFrame:
        """(src_patient_id, id) of every target patient after the patient load.

        A run that stores its steps takes them from the stored patients; a
        single report computes only the ids, which equal the load's.
        """
        if self.store is not None or "patients" in self.__dict__:
            return self.patients.select("src_patient_id", "id")
        current = self.initial["patients"].select("src_patient_id", "id")
        return current.unionByName(people.new_patient_ids(self.src, self.initial["patients"]))

    @cached_property
    def patient_contacts(self) -> DataFrame:
        """All patient links. In a whole run, new ones have their primary flags; earlier links keep theirs."""

        def load() -> DataFrame:
            earlier = self.initial["patient_contact_details"]
            new = people.load_patient_contacts(self.src, earlier, self.patient_ids, self.contacts, self.cfg)
            if self.store is None:
                return new
            return people.set_primary_contacts(earlier.unionByName(new), self.cfg).join(new.select("id"), "id", "left_semi")

        return self._next("05_patient_contacts", "patient_contact_details", load)

    @cached_property
    def unresolved_links(self) -> DataFrame:
        return people.unresolved_patient_links(self.src, self.patient_ids, self.contacts)

    @cached_property
    def primary_contacts(self) -> DataFrame:
        return people.set_primary_contacts(self.patient_contacts, self.cfg)

    # -- schedule ------------------------------------------------------------

    @cached_property
    def current_appointments(self) -> DataFrame:
        # Appointments and surgeries both read the current versions: store them once.
        return self.keep("07_appointments", ["current_appointments"], lambda: {
            "current_appointments": schedule.current_appointments(self.src, schedule.SCHEDULE_COLUMNS)})["current_appointments"]

    @cached_property
    def appointment_keys(self) -> DataFrame:
        """Id, patient and type of the current appointments, without reducing whole rows a second time."""
        columns = ("appointment_id", "patient_id", "appointment_type_id")
        if self.store is None:
            return schedule.current_appointments(self.src, columns)
        return self.current_appointments.select(*columns)

    @cached_property
    def appointments(self) -> DataFrame:
        """All appointments; new ones take the descriptions that the target had or this run loaded before them."""
        descriptions = self.__dict__.get("descriptions", self.initial["appointment_descriptions"])
        return self._next("07_appointments", "appointments", lambda: schedule.load_appointments(
            self.current_appointments, self.initial["appointments"], self.patient_ids, descriptions, self.cfg, self.appointment_keys))

    @cached_property
    def surgeries(self) -> DataFrame:
        return self._next("08_surgeries", "surgeries", lambda: schedule.load_surgeries(
            self.current_appointments, self.initial["surgeries"], self.patient_ids, self.cfg, self.appointment_keys))

    # -- documents -----------------------------------------------------------

    @cached_property
    def catalog(self) -> DataFrame:
        return docs.attachment_catalog(self.src)

    @cached_property
    def listing(self) -> DataFrame:
        return docs.store_listing(self.src["file_store"])

    @cached_property
    def reconciled(self) -> DataFrame:
        return docs.reconcile(self.catalog, self.listing)

    @cached_property
    def classified(self) -> DataFrame:
        return docs.classify(self.catalog)

    @cached_property
    def manifests(self) -> DataFrame:
        return self.keep("09_manifests", ["manifests"], lambda: {"manifests": docs.document_manifests(
            self.classified, self.reconciled, self.patient_ids, self.initial["letters"], self.initial["scan_documents"])})["manifests"]

    @cached_property
    def categories_new(self) -> DataFrame:
        return docs.new_categories(self.manifests, self.initial["letter_categories"], self.initial["scan_categories"])

    @cached_property
    def letter_categories(self) -> DataFrame:
        return self._next("10_categories", "letter_categories", lambda: docs.category_rows(self.categories_new, "letter", self.cfg))

    @cached_property
    def scan_categories(self) -> DataFrame:
        return self._next("10_categories", "scan_categories", lambda: docs.category_rows(self.categories_new, "scan", self.cfg))

    def use_manifests(self, manifests: DataFrame) -> None:
        """Load documents from these manifest rows (for example as read back from their CSV files)."""
        self.__dict__["manifests"] = manifests

    def manifest(self, kind: str) -> DataFrame:
        return self.manifests.where(F.col("kind") == kind)

    @cached_property
    def letters(self) -> DataFrame:
        return self._next("11_letters", "letters", lambda: docs.load_letters(
            self.manifest("letter"), self.initial["letters"], self.letter_categories, self.cfg))

    @cached_property
    def scans(self) -> DataFrame:
        return self._next("12_scans", "scan_documents", lambda: docs.load_scans(
            self.manifest("scan"), self.initial["scan_documents"], self.scan_categories, self.cfg))

    @property
    def takes_clinical_images(self) -> bool:
        return self.cfg.clinical_images and self.has("clinical_image")

    @cached_property
    def clinical_manifests(self) -> DataFrame:
        """Manifest rows of the clinical images, numbered after the attached documents."""

        def build() -> dict[str, DataFrame]:
            catalog = docs.clinical_image_catalog(self.src)
            return {"clinical_manifests": docs.document_manifests(
                docs.classify(catalog), docs.reconcile(catalog, self.listing), self.patient_ids, self.letters, self.scans)}

        return self.keep("13_clinical_images", ["clinical_manifests"], build)["clinical_manifests"]

    @cached_property
    def clinical_images(self) -> dict[str, DataFrame]:
        """New letters, scans and categories for the clinical images."""
        names = ["letter_categories", "scan_categories", "letters", "scan_documents"]

        def load() -> dict[str, DataFrame]:
            manifests = self.clinical_manifests
            new = docs.new_categories(manifests, self.letter_categories, self.scan_categories)
            letter_types, scan_types = [docs.category_rows(new, kind, self.cfg) for kind in ("letter", "scan")]
            letters = docs.load_letters(manifests.where("kind = 'letter'"), self.letters, self.letter_categories.unionByName(letter_types), self.cfg)
            scans = docs.load_scans(manifests.where("kind = 'scan'"), self.scans, self.scan_categories.unionByName(scan_types), self.cfg)
            return {f"{name}__added": rows for name, rows in zip(names, (letter_types, scan_types, letters, scans))}

        kept = self.keep("13_clinical_images", [f"{name}__added" for name in names], load)
        return {name: kept[f"{name}__added"] for name in names}

    def copy_plan(self) -> DataFrame:
        manifests = self.manifests.unionByName(self.clinical_manifests) if self.takes_clinical_images else self.manifests
        return docs.copy_plan(manifests, self.cfg.source_root, self.cfg.target_root)

    # -- whole run -----------------------------------------------------------

    def run(self) -> None:
        """Take every step in dependency order."""
        for step in ("titles", "company_load", "contacts", "patients", "patient_contacts", "descriptions", "appointments", "surgeries",
                     "manifests", "letter_categories", "scan_categories", "letters", "scans", "insurance_plans", "hospitals",
                     "contact_types", "procedures"):
            getattr(self, step)
        if self.takes_clinical_images:
            self.clinical_images
