"""Comparing loaded rows with what their source would give now."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(loaded: DataFrame, now: DataFrame, lineage: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ``loaded`` that ``now`` has with other values, or no longer has.

    Rows are matched by the source id in the column ``lineage``; values of ``columns`` are
    compared exactly, NULL being equal to NULL. Returns ``src_id``, ``change``
    ('changed' or 'gone') and ``changed_columns``, names in order joined by commas (NULL if gone).
    """
    new = now.select(F.col(lineage).alias("_rs_id"), F.struct(*columns).alias("_rs_now"))
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_rs_now.{c}")), F.lit(c)) for c in sorted(columns)]), lambda c: c.isNotNull())
    joined = loaded.where(F.col(lineage).isNotNull()).join(new, F.col(lineage) == F.col("_rs_id"), "left")
    gone = F.col("_rs_id").isNull()
    return joined.select(
        F.col(lineage).alias("src_id"), F.when(gone, "gone").otherwise("changed").alias("change"),
        F.when(~gone, F.array_join(differing, ",")).alias("changed_columns"),
    ).where("change = 'gone' OR changed_columns <> ''")
