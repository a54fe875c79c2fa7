"""Running totals over tables of any size, in a pseudo-random order that reruns repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window partition holds on average.
BUCKET_ROWS = 10_000


def running_totals(rows: DataFrame, group: str, key: str, totals: dict[str, Column | str]) -> DataFrame:
    """``rows`` with running totals of the rows before each one in its group.

    The rows of a group are ordered by a hash of the column ``key`` (ties by the key itself, then
    by the summed values). ``totals`` names each new column and the integer it
    adds up. No task sorts a whole group: hash ranges divide it into buckets,
    whose sums are added up first, so one huge group is no harder than many small.
    """
    buckets = max(1, rows.count() // BUCKET_ROWS)
    hashed = rows.withColumns({f"_{name}": F.expr(value) if isinstance(value, str) else value for name, value in totals.items()})
    hashed = hashed.withColumn("_order", F.xxhash64(key)).withColumn(
        "_bucket", F.floor((F.shiftrightunsigned("_order", 32)) * buckets / F.lit(2.0 ** 32)).cast("int"))
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = hashed.groupBy(F.col(group).alias("_group"), "_bucket").agg(*[F.sum(f"_{name}").alias(f"_sum_{name}") for name in totals])
    offsets = sums.select("_group", F.col("_bucket").alias("_in"), *[
        F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_from_{name}") for name in totals])
    before = Window.partitionBy(group, "_bucket").orderBy("_order", key, *[f"_{name}" for name in totals]).rowsBetween(
        Window.unboundedPreceding, -1)
    within = hashed.withColumns({f"_within_{name}": F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)) for name in totals})
    joined = within.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_in")))
    return joined.select(*rows.columns, *[(F.col(f"_from_{name}") + F.col(f"_within_{name}")).alias(name) for name in totals])
