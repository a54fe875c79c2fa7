"""The source extract: declared schemas and typed reads.

Every table is read with its declared schema, never an inferred one, so a
changed column type fails loudly instead of drifting through the migration.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
_D, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of the source tables, in column order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "citystatezip": _schema(("citystatezip_id", _L), ("city", _S), ("state", _S), ("zip", _S)),
    "address": _schema(("address_id", _L), ("address1", _S), ("address2", _S), ("citystatezip_id", _L)),
    "insurance": _schema(("insurance_id", _L), ("carrier", _S), ("address_id", _L)),
    "person": _schema(
        ("person_id", _L), ("salute", _S), ("first", _S), ("middle", _S), ("last", _S), ("birthday", _D),
        ("address_id", _L), ("phone1", _S), ("phone2", _S), ("phone3", _S), ("email", _S), ("pop_sex", _I),
        ("death_date", _D),
    ),
    "patient": _schema(("patient_id", _L), ("person_id", _L), ("patient_notes", _S)),
    "person_ins_tie": _schema(("person_id", _L), ("insurance_id", _L), ("plan_id", _L)),
    "referrals": _schema(
        ("referrals_id", _L), ("referral_type_id", _L), ("professional_title", _S), ("first", _S),
        ("middle", _S), ("last", _S), ("address_id", _L), ("phone1", _S), ("phone2", _S), ("phone3", _S),
        ("email", _S), ("web_site", _S),
    ),
    "patient_referrals_tie": _schema(("patient_referrals_tie_id", _L), ("patient_id", _L), ("referrals_id", _L)),
    "appointment": _schema(
        ("appointment_id", _L), ("patient_id", _L), ("resource_id", _L), ("appointment_type_id", _L),
        ("start", _TS), ("end", _TS), ("notes", _S), ("appointmentstatus_id", _I), ("autoremind_status_id", _L),
        ("created_user_id", _L), ("updated_user_id", _L), ("created", _TS), ("last_updated", _TS),
    ),
    "attached_file": _schema(("attached_file_id", _L), ("file_name", _S), ("hash", _S)),
    "image_attachments": _schema(("attached_file_id", _L), ("patient_id", _L), ("date", _TS)),
    "file_store": _schema(("path", _S), ("size_bytes", _L), ("modified", _TS)),
}

# Source tables of other attachment branches; extracts that include them add
# catalog rows (note images, imaging roles, patient photos).
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "notes": _schema(("notes_id", _L), ("patient_id", _L), ("name", _S), ("created", _TS)),
    "notes_image_tie": _schema(("notes_id", _L), ("attached_file_id", _L)),
    "digirad": _schema(("digirad_id", _L), ("patient_id", _L), ("date", _TS)),
    "digirad_image": _schema(
        ("digirad_id", _L), ("final_attached_file_id", _L), ("original_attached_file_id", _L),
        ("dicom_attached_file_id", _L),
    ),
    "patient_photo": _schema(("attached_file_id", _L), ("patient_id", _L), ("date", _TS)),
    # Files of note images, radiographs (up to three per image) and patient photos in one table.
    "clinical_image": _schema(
        ("clinical_image_id", _L), ("kind", _S), ("patient_id", _L), ("date", _TS), ("name", _S),
        ("attached_file_id", _L), ("original_attached_file_id", _L), ("dicom_attached_file_id", _L),
    ),
    # Allergies recorded per patient.
    "patient_allergy_tie": _schema(("patient_id", _L), ("allergy_description", _S)),
    # Reference data: plan types, offices, referral types, appointment types and fees.
    "ins_plan_type": _schema(("ins_plan_type_id", _L), ("plan_type", _S), ("description", _S)),
    "office": _schema(("office_id", _L), ("name", _S), ("address_id", _L), ("phone", _S), ("fax", _S)),
    "referral_type": _schema(("referral_type_id", _L), ("a_description", _S)),
    "appointment_type": _schema(("appointment_type_id", _L), ("appointment_desc", _S), ("flag_active", _I)),
    "fee": _schema(
        ("fee_id", _L), ("short_description", _S), ("code", _S), ("unit_fee", T.DecimalType(12, 2)),
        ("min_per_unit_0_4", _I), ("archived", _I),
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
# Tables beside them that an extract may hold under the names they have in the source.
REFERENCE_TABLES = ("referral_type", "appointment_type", "fee", "clinical_image")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SOURCE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_file_schema(spark: SparkSession, source_dir: str, name: str) -> T.StructType:
    """The schema stored in a table's files, without reading rows."""
    return spark.read.parquet(table_path(source_dir, name)).schema


@dataclass
class StoredTable:
    """A table as its files are: parts that agree in their columns' types, and files that cannot be read, with the reason."""

    parts: list[DataFrame]
    unreadable: dict[str, str]


def stored_table(spark: SparkSession, source_dir: str, name: str) -> StoredTable:
    """Read a table whatever types its files have.

    Spark compares the types of all files in parallel. Where they disagree or one is damaged, the
    files are halved until each half agrees, and those of equal types are read together.
    """
    path = table_path(source_dir, name)

    def schema_of(files: list[str]) -> T.StructType:
        return spark.read.option("mergeSchema", "true").parquet(*files).schema

    try:
        return StoredTable([spark.read.schema(schema_of([path])).parquet(path)], {})
    except (PySparkException, Py4JJavaError) as error:
        reason = str(error).splitlines()[0]
    try:
        # Only names are read: the content column is pruned.
        files = [row[0] for row in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").collect()]
    except (PySparkException, Py4JJavaError):
        return StoredTable([], {path: reason})
    alike: dict[str, list[str]] = {}
    unreadable: dict[str, str] = {}
    groups = [sorted(files)] if files else []
    while groups:
        group = groups.pop()
        try:
            alike.setdefault(schema_of(group).json(), []).extend(group)
        except (PySparkException, Py4JJavaError) as error:
            if len(group) == 1:
                unreadable[group[0]] = str(error).splitlines()[0]
            else:
                groups += [group[len(group) // 2:], group[:len(group) // 2]]
    parts = [spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*group) for schema, group in alike.items()]
    return StoredTable(parts, unreadable)


class Extract:
    """Lazy, typed access to the tables of one source extract folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def has(self, name: str) -> bool:
        """True when the extract holds the table (optional branches may be absent)."""
        if name in self._cache:
            return True
        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(table_path(self.source_dir, name))
        return path.getFileSystem(hconf).exists(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a source table from a database with its declared schema.

    With a numeric ``partition_column`` and bounds, Spark splits the read into
    ``num_partitions`` range queries run in parallel; columns are then cast to
    the declared types so the rest of the migration sees the same schema as
    with a Parquet extract.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    schema = SOURCE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])
