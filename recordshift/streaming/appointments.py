"""Target appointments kept current from the appointment extract read as a stream.

The target is stored as an append-only change log: every micro-batch appends,
under its batch id, only the rows that are new or carry a later version than
the stored one, clustered by a hash bucket of the source id. To decide, a
batch filters the log on the buckets its own keys fall in; the filter reaches
the Parquet reader, which skips files and row groups by their bucket range, so
a batch reads little more than the buckets it touches. An unseen appointment gets the next id after
the highest id so far (kept in a small per-batch marker); a later version
keeps its id; an older or repeated version adds nothing. A batch replayed after
a restart finds its committed part and is skipped. The current table is the
latest version of each appointment in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordshift.operators.columns import align
from recordshift.operators.keys import assign_ids
from recordshift.operators.tables import latest_version
from recordshift.plans.config import MigrationConfig
from recordshift.plans.schedule import SCHEDULE_COLUMNS, schedule_rows
from recordshift.sources.target import TARGET_SCHEMAS, TargetStore

VERSION_COL = "src_last_updated"
BUCKET_COL = "bucket"
LOG = "appointment_log"
_STEP = "batch-{:012d}"


def _log_schema() -> str:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in TARGET_SCHEMAS["appointments"].fields]
    return ", ".join(fields + [f"{VERSION_COL} timestamp_ntz", f"{BUCKET_COL} int"])


class AppointmentLog:
    """Committed batch parts of the appointment change log under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.store = TargetStore(spark, root)
        self.buckets = buckets

    def bucket(self, col: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets)).cast("int")

    def batches(self) -> list[int]:
        out = []
        for step in self.store.list_folders(f"{self.store.root}/{LOG}"):
            if step.startswith("batch-") and self.store.committed(LOG, step) is not None:
                out.append(int(step.split("-", 1)[1]))
        return sorted(out)

    def has(self, batch: int) -> bool:
        return self.store.committed(LOG, _STEP.format(batch)) is not None

    def _base(self, before: int | None = None) -> tuple[int, str] | None:
        """Newest committed compaction (covering batches up to its number) usable before ``before``."""
        best = None
        for step in self.store.list_folders(f"{self.store.root}/{LOG}"):
            if not step.startswith("base-"):
                continue
            upto = int(step.split("-", 1)[1])
            path = self.store.committed(LOG, step)
            if path is not None and (before is None or upto < before) and (best is None or upto > best[0]):
                best = (upto, path)
        return best

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        base = self._base(before)
        first = base[0] + 1 if base else 0
        paths = [base[1]] if base else []
        paths += [
            self.store.committed(LOG, _STEP.format(b))
            for b in self.batches()
            if b >= first and (before is None or b < before)
        ]
        if not paths:
            return self.spark.createDataFrame([], _log_schema())
        df = self.spark.read.schema(_log_schema()).parquet(*paths)
        return df if buckets is None else df.where(F.col(BUCKET_COL).isin(*buckets))

    def highest_id(self, before: int) -> int:
        done = [b for b in self.batches() if b < before]
        # Batch markers carry the highest id; a base adds no new ids.
        if not done:
            return 0
        return int(self.store.get_text(f"highest-id-{_STEP.format(done[-1])}") or 0)

    def append(self, batch: int, rows: DataFrame, highest: int) -> None:
        step = _STEP.format(batch)
        clustered = rows.repartition(BUCKET_COL).sortWithinPartitions(BUCKET_COL, "src_appointment_id")
        # The marker goes first: a batch stopped before its commit is numbered again from the
        # last committed one, and a committed batch always has its marker.
        self.store.put_text(f"highest-id-{step}", str(highest))
        self.store.write_with(LOG, step, lambda path: clustered.write.mode("overwrite").parquet(path))

    def current(self) -> DataFrame:
        """Latest version of every appointment in the log."""
        log = self.read().drop(BUCKET_COL)
        return latest_version(log, "src_appointment_id", VERSION_COL)

    def compact(self) -> None:
        """Fold the log up to its last committed batch into one base part of current rows.

        Later reads start from the base, so the log stops growing with every
        version ever appended. Older parts stay in place and are ignored.
        """
        done = self.batches()
        if not done:
            return
        upto = done[-1]
        rows = self.current().withColumn(BUCKET_COL, self.bucket("src_appointment_id"))
        clustered = rows.repartition(BUCKET_COL).sortWithinPartitions(BUCKET_COL, "src_appointment_id")
        self.store.write_with(LOG, f"base-{upto:012d}", lambda path: clustered.write.mode("overwrite").parquet(path))


def upsert_batch(
    log: AppointmentLog, batch_id: int, batch: DataFrame, patients: DataFrame, descriptions: DataFrame,
    cfg: MigrationConfig,
) -> None:
    """Append one micro-batch's new appointments and later versions to the log."""
    if log.has(batch_id):
        return
    keys = latest_version(batch.select("appointment_id", "patient_id", "last_updated"), "appointment_id", "last_updated")
    touched = [r[0] for r in batch.select(log.bucket("appointment_id")).distinct().collect()]
    stored = (
        log.read(before=batch_id, buckets=touched)
        .groupBy("src_appointment_id")
        .agg(F.max(F.struct(F.col(VERSION_COL).alias("v"), F.col("id").alias("id"))).alias("_rs_known"))
    )
    # Which versions to store, and under which id, is settled on keys; the rows themselves are reduced once.
    versions = keys.select(F.col("appointment_id").alias("src_appointment_id"), F.col("last_updated").alias(VERSION_COL))
    j = versions.where(F.col("src_appointment_id").isNotNull()).join(stored, "src_appointment_id", "left")
    later = j.where(F.col(VERSION_COL) > F.col("_rs_known.v")).withColumn("id", F.col("_rs_known.id")).drop("_rs_known")
    start = log.highest_id(batch_id)
    numbered = assign_ids(j.where(F.col("_rs_known").isNull()).drop("_rs_known"), ["src_appointment_id"], start=start)
    top = numbered.agg(F.max("id")).first()[0]
    current = latest_version(batch.select(*SCHEDULE_COLUMNS), "appointment_id", "last_updated")
    rows = schedule_rows(current, patients, descriptions, cfg, keys).join(later.unionByName(numbered), "src_appointment_id")
    cols = [f.name for f in TARGET_SCHEMAS["appointments"].fields] + [VERSION_COL, BUCKET_COL]
    out = rows.withColumn(BUCKET_COL, log.bucket("src_appointment_id")).select(*cols)
    log.append(batch_id, out, max(start, int(top or 0)))


def start_appointment_stream(
    appointments: DataFrame,
    patients: DataFrame,
    descriptions: DataFrame,
    cfg: MigrationConfig,
    target_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that upserts arriving appointment rows into the log under ``target_root``."""
    log = AppointmentLog(appointments.sparkSession, target_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        upsert_batch(log, epoch, batch, patients, descriptions, cfg)

    writer = appointments.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_appointments(spark: SparkSession, target_root: str) -> DataFrame:
    """The current target appointments (target columns only)."""
    return align(AppointmentLog(spark, target_root).current(), TARGET_SCHEMAS["appointments"])
