"""Operators that compute the next state of a target table.

Targets are never changed in place: each operator takes the current table and
returns new rows or the next version, which the caller writes to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordshift.operators.columns import align, stamp
from recordshift.operators.joins import new_rows
from recordshift.operators.keys import assign_ids, max_id


def load_new(
    target: DataFrame,
    rows: DataFrame,
    keys: Mapping[str, str],
    order_by: Sequence[str],
    id_col: str = "id",
) -> DataFrame:
    """Incremental load: rows whose keys are not yet in the target, numbered after its highest id.

    Returns only the new rows, aligned to the target's schema; the next state of
    the target is ``target.unionByName(result)``.
    """
    fresh = new_rows(rows, target, keys)
    numbered = assign_ids(fresh, order_by, start=max_id(target, id_col), out=id_col)
    return align(numbered, target.schema)


def reload(target: DataFrame, rows: DataFrame, lineage: str, order_by: Sequence[str], id_col: str = "id") -> DataFrame:
    """Replace every migrated row: keep rows without lineage, number the new load after them."""
    kept = target.where(F.col(lineage).isNull())
    numbered = assign_ids(rows, order_by, start=max_id(kept, id_col), out=id_col)
    return kept.unionByName(align(numbered, target.schema))


def ensure_members(
    dim: DataFrame,
    names: DataFrame,
    name_col: str = "name",
    constants: Mapping[str, object] | None = None,
    id_col: str = "id",
    group_by: str | None = None,
) -> DataFrame:
    """Get-or-create: distinct names not yet in ``dim`` (exact match), numbered in name order.

    With ``group_by`` (for example a document kind), names are compared and
    numbered within each group, after that group's highest id.
    """
    keys = [group_by, name_col] if group_by else [name_col]
    distinct = names.select(*keys).where(F.col(name_col).isNotNull()).distinct()
    fresh = new_rows(distinct, dim, {k: k for k in keys})
    start = max_id(dim, id_col, group_by=group_by) if group_by else max_id(dim, id_col)
    numbered = assign_ids(fresh, [name_col], start=start, out=id_col, group_by=group_by)
    return numbered.withColumns({k: F.lit(v) for k, v in (constants or {}).items()})


def adopt_lineage(target: DataFrame, key: Column, lineage: str) -> DataFrame:
    """Rows without lineage take the lowest lineage of a row with an equal ``key``."""
    donors = (
        target.where(F.col(lineage).isNotNull())
        .withColumn("_rs_key", key)
        .where(F.col("_rs_key").isNotNull())
        .groupBy("_rs_key")
        .agg(F.min(lineage).alias("_rs_adopted"))
    )
    joined = target.withColumn("_rs_key", key).join(donors, on="_rs_key", how="left")
    return joined.withColumn(lineage, F.coalesce(F.col(lineage), F.col("_rs_adopted"))).select(*target.columns)


def keep_lowest_id(target: DataFrame, key: Column, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Among rows sharing a non-NULL ``key`` only the lowest id survives.

    Returns (surviving rows, removed rows with ``surviving_id``). Rows with a
    NULL key all survive. The lowest id per key is a grouped minimum, so a key
    shared by many rows is combined map-side.
    """
    keyed = target.withColumn("_rs_key", key)
    lowest = keyed.where(F.col("_rs_key").isNotNull()).groupBy("_rs_key").agg(F.min(id_col).alias("surviving_id"))
    joined = keyed.join(lowest, on="_rs_key", how="left")
    removed_flag = F.col("surviving_id").isNotNull() & (F.col(id_col) != F.col("surviving_id"))
    survivors = joined.where(~F.coalesce(removed_flag, F.lit(False))).select(*target.columns)
    removed = joined.where(removed_flag).drop("_rs_key")
    return survivors, removed


def update_from(
    target: DataFrame,
    other: DataFrame,
    on: Mapping[str, str],
    sets: Mapping[str, str | Column],
    pick: str = "id",
    guard: Column | None = None,
) -> DataFrame:
    """UPDATE .. JOIN: matched rows take new values, the rest stay as they are.

    ``on`` maps target columns to ``other`` columns; when ``other`` has several
    rows per key, the one with the lowest ``pick`` wins. ``sets`` maps target
    columns to ``other`` columns or expressions over them. ``guard`` (over the
    target's columns) limits which matched rows change.
    """
    o_keys = list(on.values())
    # Structs compare field by field, so the column that decides comes first.
    o_cols = [pick, *sorted({v for v in sets.values() if isinstance(v, str)} - {pick})]
    best = other.groupBy(*[F.col(k).alias(f"_rs_k{i}") for i, k in enumerate(o_keys)]).agg(
        F.min(F.struct(*[F.col(c) for c in o_cols])).alias("_rs_new")
    )
    cond = [target[t] == best[f"_rs_k{i}"] for i, t in enumerate(on.keys())]
    joined = target.join(best, on=cond, how="left")
    matched = F.col("_rs_new").isNotNull()
    if guard is not None:
        matched = matched & F.coalesce(guard, F.lit(False))
    out = []
    for c in target.columns:
        if c in sets:
            v = sets[c]
            new = F.col(f"_rs_new.{v}") if isinstance(v, str) else v
            dtype = target.schema[c].dataType
            out.append(F.when(matched, new.cast(dtype)).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)


def update_untouched(
    target: DataFrame, changes: DataFrame, on: Mapping[str, str], sets: Mapping[str, str | Column],
    created: str = "created_at", updated: str = "updated_at", pick: str = "id",
) -> DataFrame:
    """Keyed update of rows nobody edited after loading (``created`` equals ``updated``)."""
    return update_from(target, changes, on, sets, pick=pick, guard=F.col(created).eqNullSafe(F.col(updated)))


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    A grouped maximum over (version, row) combines map-side, so repeated rows
    and hot keys shrink before the shuffle; rows equal in key and version are
    taken to be equal copies.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = df.groupBy(key).agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_rs_row"))
    return best.select(key, *[F.col(f"_rs_row.{c}").alias(c) for c in [version, *others]]).select(*df.columns)


def union_tagged(branches: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """UNION of tagged branches: duplicates collapse within a branch only."""
    out = None
    for tag, branch in branches.items():
        tagged = branch.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out.distinct()


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenation by column name, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def vocabulary(columns: Sequence[tuple[DataFrame, str]], out: str = "value", keep_null: bool = False) -> DataFrame:
    """Distinct values of columns taken from several tables."""
    parts = [df.select(F.col(c).alias(out)) for df, c in columns]
    merged = union_all(parts)
    if not keep_null:
        merged = merged.where(F.col(out).isNotNull())
    return merged.distinct()


def ensure_columns(df: DataFrame, columns: Mapping[str, T.DataType]) -> DataFrame:
    """Add nullable columns that are missing; existing columns keep their type and values."""
    missing = {c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def spawn_children(new_parents: DataFrame, parents_start: int, child: DataFrame, parent_col: str,
                   constants: Mapping[str, object] | None = None, id_col: str = "id") -> DataFrame:
    """One child row per new parent, numbered after the child's highest id in parent-id order.

    New parent ids are consecutive after ``parents_start``, so each parent's
    rank is ``id - parents_start`` and no second numbering pass is needed.
    """
    base = max_id(child, id_col)
    rows = new_parents.select(
        (F.lit(base) + F.col(id_col) - F.lit(parents_start)).cast("long").alias(id_col),
        F.col(id_col).alias(parent_col),
    )
    return align(stamp(rows, constants or {}), child.schema)
