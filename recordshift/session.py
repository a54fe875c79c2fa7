"""Session helpers: a tuned local session for tests, and shared work folders.

Jobs never invent storage locations on a cluster. Lineage cuts and hand-over files
live under the folder the session names in ``spark.checkpoint.dir``; only a local
session without that setting falls back to a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the migration jobs at any scale: adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed join partitions (placeholder patient 1 and the in-house
# referrers hold a large share of the rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Lineage-cut files are removed once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "recordshift") -> SparkSession:
    """A local session configured like the cluster jobs expect (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, read from the session.

    ``spark.checkpoint.dir`` is honoured as configured. A local session without it
    gets a private temporary folder; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordshift-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def as_local_path(location: str) -> str:
    """A ``file:`` URI as a plain path (other schemes and plain paths are returned as they are).

    Spark reports folders as URIs; Python file operations on executors need the path.
    """
    parsed = urlparse(location)
    if parsed.scheme == "file":
        return unquote(parsed.path)
    return location


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's hand-over files."""
    root = as_local_path(checkpoint_root(spark)).rstrip("/")
    return f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the stored copy.

    Used where later steps must see exactly the same rows (numbering, hand-overs)
    and a recomputation after a lost executor must not re-derive them differently.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
