"""Document manifests as CSV hand-over files between migration steps.

The files keep every value exactly: NULL is written as ``\\N`` (text that starts
with a backslash gets one more, so it cannot be taken for NULL) and an empty string as ``""`` (Spark's default for empty text), quotes are doubled, values may span lines, outer spaces are
kept, and the reader uses an explicit schema instead of inferring types (so a
file named 'NA' stays text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"

MANIFEST_FIELDS = [
    ("attached_file_id", T.LongType()),
    ("filename", T.StringType()),
    ("hash", T.StringType()),
    ("tgt_patient_id", T.LongType()),
    ("document_date", T.DateType()),
    ("source_table", T.StringType()),
    ("file_extension", T.StringType()),
    ("target_file", T.StringType()),
]

KINDS = ("scan", "letter")

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def manifest_schema(kind: str) -> T.StructType:
    """Columns of one kind's manifest file: its id column first."""
    return T.StructType([T.StructField(f"{kind}_id", T.LongType(), True)] + [T.StructField(n, t, True) for n, t in MANIFEST_FIELDS])


def write_manifest(manifests: DataFrame, kind: str, path: str) -> None:
    """Write one kind's manifest rows as CSV with a header to ``path``; files of an earlier, stopped attempt are replaced."""
    cols = [F.col("id").alias(f"{kind}_id")] + [
        F.when(F.startswith(n, F.lit("\\")), F.concat(F.lit("\\"), n)).otherwise(F.col(n)).alias(n) if t == T.StringType() else F.col(n)
        for n, t in MANIFEST_FIELDS
    ]
    rows = manifests.where(F.col("kind") == kind).select(*cols)
    (
        rows.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .csv(path)
    )


def read_manifest(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read one kind's manifest back with its explicit schema, as manifest rows."""
    df = (
        spark.read.schema(manifest_schema(kind))
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return df.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), *[
        F.when(F.startswith(n, F.lit("\\")), F.substring(n, 2, 2**31 - 1)).otherwise(F.col(n)).alias(n) if t == T.StringType() else F.col(n)
        for n, t in MANIFEST_FIELDS
    ])


def roundtrip_manifests(spark: SparkSession, manifests: DataFrame, folder: str) -> DataFrame:
    """Write both manifests under ``folder`` and return the rows read back."""
    out = None
    for kind in KINDS:
        path = f"{folder.rstrip('/')}/document_{kind}_mapping"
        write_manifest(manifests, kind, path)
        back = read_manifest(spark, kind, path)
        out = back if out is None else out.unionByName(back)
    return out
