"""Joins that resolve names and translate keys between the source and the target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_rows(rows: DataFrame, target: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Rows whose key is not yet in the target (null-safe anti-join).

    ``keys`` maps row columns to target columns; several keys form a
    conjunction. NULL matches NULL, so a re-run never loads a row twice.
    """
    t = target.select(*[F.col(tc).alias(f"_rs_t{i}") for i, tc in enumerate(keys.values())])
    cond = [rows[rc].eqNullSafe(t[f"_rs_t{i}"]) for i, rc in enumerate(keys.keys())]
    return rows.join(t, on=cond, how="left_anti")


def lookup_id(
    df: DataFrame,
    dim: DataFrame,
    key: Column,
    dim_key: str,
    dim_id: str,
    out: str,
    default: int | None = None,
) -> DataFrame:
    """Resolve ``key`` to the lowest ``dim_id`` whose ``dim_key`` equals it.

    NULL never matches; unresolved rows get ``default`` (NULL when not given).
    """
    resolved = dim.where(F.col(dim_key).isNotNull()).groupBy(dim_key).agg(F.min(dim_id).alias("_rs_id"))
    joined = df.withColumn("_rs_key", key).join(
        resolved.withColumnRenamed(dim_key, "_rs_key"), on="_rs_key", how="left"
    )
    value = F.col("_rs_id") if default is None else F.coalesce(F.col("_rs_id"), F.lit(default))
    return joined.withColumn(out, value.cast("long")).drop("_rs_key", "_rs_id")


def crosswalk(target: DataFrame, src_col: str, id_col: str = "id", extra: Sequence[str] = ()) -> DataFrame:
    """(src, id) pairs of migrated rows: one row per source id, the highest id winning."""
    cols = [F.max(F.struct(F.col(id_col), *[F.col(c) for c in extra])).alias("_rs_best")]
    agg = target.where(F.col(src_col).isNotNull()).groupBy(src_col).agg(*cols)
    return agg.select(
        F.col(src_col).alias("src_id"),
        F.col(f"_rs_best.{id_col}").alias("id"),
        *[F.col(f"_rs_best.{c}").alias(c) for c in extra],
    )


def remap_key(
    df: DataFrame,
    walk: DataFrame,
    key: str,
    out: str,
    required: bool = False,
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Translate foreign key ``key`` through a crosswalk of (src_id, id[, extra]).

    Unmatched rows keep a NULL ``out`` (or are dropped when ``required``).
    ``extra`` copies further crosswalk columns under new names.
    """
    extra = dict(extra or {})
    w = walk.select(
        F.col("src_id").alias("_rs_src"),
        F.col("id").alias(out),
        *[F.col(c).alias(alias) for c, alias in extra.items()],
    )
    joined = df.join(w, df[key] == w["_rs_src"], "inner" if required else "left")
    return joined.drop("_rs_src")


def join_roles(df: DataFrame, role_cols: Mapping[str, str], id_col: str, tag_col: str) -> DataFrame:
    """One row per filled role column: the role's id in ``id_col`` and its tag.

    Replaces one join per role with a single unpivot, so the joined table is
    read once whatever the number of roles.
    """
    ids = [c for c in df.columns if c not in role_cols]
    long = df.unpivot(ids, list(role_cols), tag_col, id_col).where(F.col(id_col).isNotNull())
    tags = F.create_map(*[F.lit(x) for kv in role_cols.items() for x in kv])
    return long.withColumn(tag_col, F.element_at(tags, F.col(tag_col)))


def enrich(df: DataFrame, steps: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Chain of joins: each step is (table, column of the running frame, key of the table, how).

    The step's key column is dropped after the join; 'left' keeps unmatched
    rows, 'inner' keeps only rows that find their required row.
    """
    out = df
    for i, (dim, col, key, how) in enumerate(steps):
        renamed = dim.withColumnRenamed(key, f"_rs_k{i}")
        out = out.join(renamed, out[col] == renamed[f"_rs_k{i}"], how).drop(f"_rs_k{i}")
    return out


def attach_children(df: DataFrame, child: DataFrame, key: str, child_key: str, value: str, out: str,
                    separator: str = "; ") -> DataFrame:
    """Left-join a one-to-many child reduced to one value per parent, so parents never multiply.

    The child's distinct non-NULL values are sorted and joined with
    ``separator``; parents without children get NULL.
    """
    reduced = (
        child.where(F.col(value).isNotNull())
        .groupBy(F.col(child_key).alias("_rs_ck"))
        .agg(F.array_join(F.array_sort(F.collect_set(value)), separator).alias(out))
    )
    return df.join(reduced, df[key] == reduced["_rs_ck"], "left").drop("_rs_ck")
