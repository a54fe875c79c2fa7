"""Target tables: schemas, the initial state and a resumable versioned store.

Each migration step stores its result in a folder of its own; the result counts
only once Spark's job commit has written its ``_SUCCESS`` marker. A restarted run
reuses every committed result, and writing a stopped step again replaces what it left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recordshift.operators.columns import align

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AUDIT = (("created_user_id", _L), ("updated_user_id", _L), ("created_at", _TS), ("updated_at", _TS))

# Fixed settings of migrated letters and scans that the target application expects.
LETTER_SETTINGS = {
    "verified": 1, "completed": 1, "active": 1, "visible": 1, "available_editor_id": 2, "patient_communication": "", "from_where": "",
    "mail_flag": 0, "sms_flag": 0, "fax_flag": 0, "letter_flag": 0, "is_word_close": 0, "new": 0, "printed": 0, "removed": 0,
    "external_id": 0, "workflow_state_id": 0, "clinic_workflow_id": 0, "ngupload": 0, "add_from_letter": 0, "temp_status": 0,
    "dictate_it_key": 0, "followup": 0, "dictate_it_followup": 0, "from_dictate_it": 0, "skip_printtray": 0, "emailed": 0,
    "deleted_user_id": 0, "finalize": 0,
}
SCAN_SETTINGS = {
    "visible": 1, "file_path": "", "patient_communication": "", "mail_flag": 0, "sms_flag": 0, "fax_flag": 0, "letter_flag": 0,
    "is_imported": 0, "ngupload": 0, "deleted_user_id": 0,
}


def _settings(settings: dict[str, int | str]) -> list[tuple[str, T.DataType]]:
    return [(name, _S if isinstance(value, str) else _I) for name, value in settings.items()]


# Nullable source-id columns that record where each migrated row came from.
LINEAGE_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "insurance_companies": {"src_insurance_id": _L},
    "contacts": {"src_referral_id": _L},
    "patients": {"src_patient_id": _L, "src_person_id": _L},
    "medical_histories": {"src_marker": _I},
    "personal_histories": {"src_marker": _I},
    "episodes": {"src_marker": _I},
    "patient_contact_details": {"src_tie_id": _L},
    "appointments": {"src_appointment_id": _L},
    "surgeries": {"src_appointment_id": _L},
    "letters": {"src_file_id": _L, "src_hash": _S},
    "scan_documents": {"src_file_id": _L, "src_hash": _S},
    "contact_types": {"src_referral_type_id": _L},
    "appointment_descriptions": {"src_appointment_type_id": _L},
    "insurance_plans": {"src_plan_id": _L},
    "hospitals": {"src_office_id": _L},
    "procedures": {"src_fee_id": _L},
}

# Target schemas without lineage columns, as the target database defines them.
BASE_SCHEMAS: dict[str, T.StructType] = {
    "titles": _schema(("id", _L), ("name", _S), ("order_by", _I), ("created_at", _TS), ("updated_at", _TS)),
    "contact_types": _schema(("id", _L), ("name", _S), ("order_by", _I), ("created_at", _TS), ("updated_at", _TS)),
    "insurance_companies": _schema(
        ("id", _L), ("name", _S), ("address1", _S), ("address2", _S), ("town", _S), ("postcode", _S),
        ("is_archive", _I), ("is_default", _I), ("deleted_user_id", _L), *_AUDIT,
    ),
    "contacts": _schema(
        ("id", _L), ("contact_type_id", _L), ("title_id", _L), ("first_name", _S), ("sur_name", _S),
        ("display_name", _S), ("address1", _S), ("address2", _S), ("town", _S), ("county", _S), ("postcode", _S),
        ("work_phone", _S), ("home_phone", _S), ("mobile", _S), ("email", _S), ("website", _S),
        ("is_archive", _I), *_AUDIT,
    ),
    "patients": _schema(
        ("id", _L), ("title_id", _L), ("first_name", _S), ("surname", _S), ("display_name", _S),
        ("display_first_sur_name", _S), ("dob", _D), ("gender", _I), ("rip", _I), ("deceased_date", _D),
        ("address1", _S), ("address2", _S), ("address4", _S), ("county", _S), ("postcode", _S), ("home_phone", _S),
        ("work_phone", _S), ("mobile", _S), ("emails", _S), ("allergies", _S), ("notes", _S),
        ("primary_insurance_company_id", _L),
        ("primary_insurance_plan_id", _L), ("doctor_id", _L), ("shared_doctor", _L), ("patient_type_id", _L),
        ("deleted_user_id", _L), *_AUDIT,
    ),
    "medical_histories": _schema(("id", _L), ("patient_id", _L), *_AUDIT),
    "personal_histories": _schema(("id", _L), ("patient_id", _L), *_AUDIT),
    "episodes": _schema(("id", _L), ("patient_id", _L), *_AUDIT),
    "patient_contact_details": _schema(
        ("id", _L), ("patient_id", _L), ("contact_id", _L), ("contact_type_id", _L), ("primary", _I),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "appointment_descriptions": _schema(
        ("id", _L), ("name", _S), ("code", _S), ("short_name", _S), ("is_default", _I), *_AUDIT,
    ),
    "appointment_description_procedures": _schema(
        ("id", _L), ("appointment_description_id", _L), ("procedure_id", _L), ("minutes", _I), ("doctor_id", _L),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "procedures": _schema(
        ("id", _L), ("name", _S), ("code", _S), ("short_name", _S), ("rate", T.DecimalType(12, 2)), ("minutes", _I),
        ("is_archive", _I), ("appointment_description_id", _L), *_AUDIT,
    ),
    "insurance_plans": _schema(("id", _L), ("name", _S), *_AUDIT),
    "hospitals": _schema(
        ("id", _L), ("name", _S), ("type_id", _L), ("address1", _S), ("address2", _S), ("county", _S), ("town", _S),
        ("postcode", _S), ("phone", _S), ("fax", _S), *_AUDIT,
    ),
    "appointments": _schema(
        ("id", _L), ("patient_id", _L), ("doctor_id", _L), ("service_location_id", _L),
        ("appointment_description_id", _L), ("appointment_date", _D), ("start_time", _TS), ("end_time", _TS),
        ("appointment_notes", _S), ("appointment_status_id", _I), ("reminders", _L), *_AUDIT,
    ),
    "surgeries": _schema(
        ("id", _L), ("patient_id", _L), ("doctor_id", _L), ("service_hospital_id", _L), ("admission_date", _D),
        ("admission_time", _TS), ("start_time", _TS), ("end_time", _TS), ("surgery_notes", _S),
        ("surgery_date", _D), ("surgery_status_id", _I), *_AUDIT,
    ),
    "letter_categories": _schema(
        ("id", _L), ("name", _S), ("system_generated", _I), ("is_default", _I), ("is_archive", _I), *_AUDIT,
    ),
    "scan_categories": _schema(
        ("id", _L), ("name", _S), ("system_generated", _I), ("is_default", _I), ("is_archive", _I), *_AUDIT,
    ),
    "letters": _schema(
        ("id", _L), ("patient_id", _L), ("description", _S), ("letter_category_id", _L), ("document_date", _D),
        ("extension", _S), ("type", _S), ("status", _I), ("doctor_id", _L), *_settings(LETTER_SETTINGS), *_AUDIT,
    ),
    "scan_documents": _schema(
        ("id", _L), ("patient_id", _L), ("description", _S), ("scan_category_id", _L), ("document_date", _D),
        ("file_extension", _S), ("status", _I), ("doctor_id", _L), *_settings(SCAN_SETTINGS), *_AUDIT,
    ),
}


def with_lineage(name: str) -> T.StructType:
    """Target schema of ``name`` including its lineage columns."""
    fields = list(BASE_SCHEMAS[name].fields)
    for col, dtype in LINEAGE_COLUMNS.get(name, {}).items():
        fields.append(T.StructField(col, dtype, True))
    return T.StructType(fields)


TARGET_SCHEMAS: dict[str, T.StructType] = {name: with_lineage(name) for name in BASE_SCHEMAS}

# Rows a fresh target database already holds before the migration.
INITIAL_TITLES = ((1, "Unknown"), (2, "Mr"), (3, "Dr"))
INITIAL_CONTACT_TYPES = ((1, "Other"), (3, "GP"), (4, "Solicitor"), (11, "Referrer"))
INITIAL_DESCRIPTIONS = ((1, "Consultation"),)


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small table of literal rows built inside the JVM from one SQL statement."""
    casts = ", ".join(f"CAST({{}} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    if not rows:
        return spark.sql(f"SELECT {casts.format(*['NULL'] * len(schema.fields))} WHERE FALSE")
    cols = [f"c{i}" for i in range(len(schema.fields))]
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT {casts.format(*cols)} FROM VALUES {values} AS t({', '.join(cols)})")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return literal_table(spark, [], TARGET_SCHEMAS[name])


class InitialTarget(dict):
    """The target before the first run: seeded titles, contact types and descriptions, all else empty.

    Tables are built on first use, so a job pays only for the tables it reads.
    """

    SEEDED = {"titles": INITIAL_TITLES, "contact_types": INITIAL_CONTACT_TYPES, "appointment_descriptions": INITIAL_DESCRIPTIONS}

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark

    def __missing__(self, name: str) -> DataFrame:
        # Seeded rows hold an id and a name; their other columns are NULL.
        schema = TARGET_SCHEMAS[name]
        rows = [(*row, *[None] * (len(schema) - 2)) for row in self.SEEDED.get(name, ())]
        table = literal_table(self.spark, rows, schema)
        self[name] = table
        return table


def initial_target(spark: SparkSession) -> InitialTarget:
    """The target before the first run (tables built on first use)."""
    return InitialTarget(spark)


class TargetStore:
    """Versioned, resumable storage of target tables under one root folder.

    Layout: ``<root>/<table>/<step>/`` holds what one step wrote for a table. It is
    committed when its ``_SUCCESS`` marker exists.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._hconf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(self._hconf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def list_folders(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def committed(self, table: str, step: str) -> str | None:
        """Path of the committed version a step wrote for ``table``, if any."""
        path = f"{self.root}/{table}/{step}"
        return path if self.exists(f"{path}/_SUCCESS") else None

    def write(self, table: str, step: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the step's version of ``table`` unless one is committed; return the stored rows."""
        path = self.write_with(table, step, lambda path: df.write.mode("overwrite").parquet(path))
        return self.spark.read.schema(df.schema).parquet(path)

    def write_with(self, table: str, step: str, writer) -> str:
        """Run ``writer(path)``, which may find unfinished files there, unless the step is committed; return the path."""
        path = f"{self.root}/{table}/{step}"
        if self.committed(table, step) is None:
            writer(path)
        return path

    def put_text(self, name: str, text: str) -> None:
        """Write a small text file atomically (temporary name, then rename)."""
        tmp = self._Path(f"{self.root}/.{name}.{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        jvm = self.spark.sparkContext._jvm
        overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._hconf).rename(
            tmp, self._Path(f"{self.root}/{name}"), overwrite)

    def get_text(self, name: str) -> str | None:
        path = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            jvm = self.spark.sparkContext._jvm
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def subfolders(self) -> list[str]:
        return self.list_folders(self.root)


def append_rows(df: DataFrame, location: str, name: str, jdbc_properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append new rows to a target table, typed as its schema.

    ``location`` is a JDBC URL (rows go in batched inserts, one transaction
    per partition) or a folder (rows are appended as Parquet files under
    ``location/name``). Columns the rows lack are written as NULL. Lineage
    columns must already exist in a database table.
    """
    rows = align(df, TARGET_SCHEMAS[name]) if name in TARGET_SCHEMAS else df
    if location.startswith("jdbc:"):
        writer = rows.write.format("jdbc").option("url", location).option("dbtable", name).option("batchsize", batch_size)
        for key, value in (jdbc_properties or {}).items():
            writer = writer.option(key, value)
        writer.mode("append").save()
    else:
        rows.write.mode("append").parquet(f"{location.rstrip('/')}/{name}")
