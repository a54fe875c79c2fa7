"""Checks of a source extract: column profiles, reference integrity and schema validation.

Every check is one aggregate per table (or per reference) with map-side
partial aggregation; nothing is collected beyond one summary row per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(spark: SparkSession, tables: Mapping[str, DataFrame], precision: int = 15) -> DataFrame:
    """(table_name, column_name, rows, nulls, approx_distinct) for every column.

    One aggregate per table counts rows and values exactly and keeps a HyperLogLog
    sketch of 2**``precision`` slots per column (a standard error of about 0.6%),
    merged map-side. An empty table has a row per column too.
    """
    parts = []
    for name, df in tables.items():
        sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(f"`{c}`")), precision)) for c in df.columns]
        summary = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"_rs_n{i}") for i, c in enumerate(df.columns)],
            *[sketch.alias(f"_rs_d{i}") for i, sketch in enumerate(sketches)],
        )
        entries = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"), F.col("rows"), (F.col("rows") - F.col(f"_rs_n{i}")).alias("nulls"),
                F.coalesce(F.col(f"_rs_d{i}"), F.lit(0)).cast("double").alias("approx_distinct"),
            )
            for i, c in enumerate(df.columns)
        ])
        parts.append(summary.select(F.lit(name).alias("table_name"), F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Reference:
    name: str            # 'table.column'
    table: str
    column: str
    target: str
    key: str


def reference_report(spark: SparkSession, tables: Mapping[str, DataFrame], refs: Sequence[Reference]) -> DataFrame:
    """Per reference: rows, NULL values, values that resolve to a key and dangling values.

    The referring column is counted per value first, so a value carried by a
    third of all rows is one row before the join with the referred keys.
    """
    parts = []
    for r in refs:
        counts = tables[r.table].groupBy(F.col(r.column).alias("_rs_v")).agg(F.count(F.lit(1)).alias("_rs_n"))
        keys = tables[r.target].select(F.col(r.key).alias("_rs_k")).where(F.col("_rs_k").isNotNull()).distinct()
        j = counts.join(keys, counts["_rs_v"] == keys["_rs_k"], "left")
        n = F.col("_rs_n")
        parts.append(
            j.agg(
                F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_rs_v").isNull(), n)), F.lit(0)).alias("nulls"),
                F.coalesce(F.sum(F.when(F.col("_rs_k").isNotNull(), n)), F.lit(0)).alias("resolved"),
                F.coalesce(F.sum(F.when(F.col("_rs_v").isNotNull() & F.col("_rs_k").isNull(), n)), F.lit(0)).alias(
                    "dangling"
                ),
            ).select(F.lit(r.name).alias("reference"), "rows", "nulls", "resolved", "dangling")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_matches(actual: T.StructType, declared: T.StructType) -> bool:
    """Same column names, order and types (nullability aside)."""
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in declared.fields]


def table_summary(name: str, df: DataFrame, matches: bool) -> DataFrame:
    """One row: rows, distinct whole rows, NULL first-column keys and repeated first-column keys.

    Two grouped aggregations: by the whole row (distinct rows) and then by the
    first column; both combine map-side.
    """
    key = df.columns[0]
    whole = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_rs_n"))
    per_key = whole.groupBy(F.col(f"`{key}`").alias("_rs_k")).agg(
        F.sum("_rs_n").alias("_rs_rows"), F.count(F.lit(1)).alias("_rs_distinct")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rs_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_rs_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("_rs_k").isNull(), F.col("_rs_rows"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count(F.when(F.col("_rs_k").isNotNull() & (F.col("_rs_rows") > 1), F.lit(1))).cast("long").alias(
            "repeated_keys"
        ),
    ).select(
        F.lit(name).alias("table_name"), F.lit(matches).alias("schema_matches"), "rows", "distinct_rows", "null_keys",
        "repeated_keys",
    )
