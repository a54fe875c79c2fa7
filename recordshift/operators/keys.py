"""Surrogate keys: highest id, consecutive numbering and first-in-group flags.

Numbering never runs in a single task. Rows are range-partitioned on the
ordering key and sorted inside each partition; each row's position is its
partition index plus its place in the partition. The stored result of that step
is the basis of the ids, so a lost executor cannot renumber anything. A table of
per-partition counts (at most one row per partition and group, a bound fixed by
the partition count, not by the data) gives every partition its offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordshift.session import cut_lineage

_POS = "_rs_pos"
_PID = "_rs_pid"
_FIRST = "_rs_first"
_BEFORE = "_rs_before"
_COUNT = "_rs_count"
# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_LOCAL_MASK = (1 << _PARTITION_SHIFT) - 1


def max_id(table: DataFrame, col: str = "id", group_by: str | None = None) -> int | dict:
    """Highest value of ``col`` (0 for an empty table); per group when ``group_by`` is given."""
    if group_by is None:
        value = table.agg(F.max(col)).first()[0]
        return int(value) if value is not None else 0
    return {r[0]: int(r[1]) for r in table.groupBy(group_by).agg(F.max(col)).collect() if r[1] is not None}


def _sort_exprs(cols: Sequence[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return out


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    start: int | Mapping[object, int] = 0,
    out: str = "id",
    group_by: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``order_by`` must be a total order (ties get an arbitrary but stable order).
    Plain column names sort ascending with NULLs first, in code-point order for
    text. With ``group_by``, numbering restarts in every group and ``start`` maps
    each group value to the id after which its numbers begin.
    """
    groups = [group_by] if group_by else []
    sort_exprs = _sort_exprs([*groups, *order_by])
    positioned = (
        (df.repartitionByRange(num_partitions, *sort_exprs) if num_partitions else df.repartitionByRange(*sort_exprs))
        .sortWithinPartitions(*sort_exprs)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    positioned = cut_lineage(positioned).withColumns(
        {_PID: F.shiftright(_POS, _PARTITION_SHIFT), _POS: F.col(_POS).bitwiseAND(F.lit(_LOCAL_MASK))}
    )
    counts = positioned.groupBy(_PID, *groups).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias(_FIRST))
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, *groups, _FIRST, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_BEFORE))
    if group_by is None:
        base = F.lit(int(start))
    else:
        starts = dict(start) if isinstance(start, Mapping) else {}
        default = 0 if isinstance(start, Mapping) else int(start)
        base = F.lit(default).cast("long")
        for value, s in starts.items():
            base = F.when(F.col(group_by) == F.lit(value), F.lit(int(s))).otherwise(base)
    numbered = positioned.join(F.broadcast(offsets), on=[_PID, *groups], how="inner")
    new_id = (base + F.col(_BEFORE) + (F.col(_POS) - F.col(_FIRST)) + F.lit(1)).cast("long")
    return numbered.withColumn(out, new_id).drop(_PID, _POS, _FIRST, _BEFORE)


def new_ids(keys: DataFrame, target: DataFrame, lineage: str, id_col: str = "id") -> DataFrame:
    """The id that each new row gets, by its source key: (``lineage``, ``id_col``).

    ``keys`` has the source keys, each once, in the column ``lineage``. Those that
    the target holds are left out; the rest continue its ids in key order. Only keys
    are sorted and stored here; the rows themselves join their ids on the way to the target.
    """
    known = target.select(F.col(lineage).alias("_rs_known"))
    fresh = keys.select(lineage).join(known, F.col(lineage).eqNullSafe(F.col("_rs_known")), "left_anti")
    return assign_ids(fresh, [lineage], start=max_id(target, id_col), out=id_col)


def running_total(df: DataFrame, order_by: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the rows before each one in ``order_by`` order."""
    order = _sort_exprs(order_by)
    ordered = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(_POS, F.monotonically_increasing_id()))
    ordered = ordered.withColumn(_PID, F.shiftright(_POS, _PARTITION_SHIFT))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    sums = ordered.groupBy(_PID).agg(F.sum(value).alias(_COUNT)).select(_PID, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_BEFORE))
    within = F.coalesce(F.sum(value).over(Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = ordered.withColumn(out, within).join(F.broadcast(sums), _PID)
    return totals.withColumn(out, F.col(out) + F.col(_BEFORE)).select(*df.columns, out)


def flag_first(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], out: str = "is_first"
) -> DataFrame:
    """``out`` is 1 for the first row of each group in ``order_by`` order, else 0.

    The first row is found with a grouped minimum, which combines map-side, and
    is joined back; a group holding a large share of the rows is split by the
    adaptive skew-join handling instead of landing in one window task.
    """
    key = F.struct(*[F.col(c) for c in order_by])
    groups = [F.col(c).alias(f"_rs_g{i}") for i, c in enumerate(partition_by)]
    firsts = df.groupBy(*groups).agg(F.min(key).alias("_rs_min"))
    cond = [F.col(c).eqNullSafe(F.col(f"_rs_g{i}")) for i, c in enumerate(partition_by)]
    joined = df.join(firsts, on=cond, how="left")
    flag = F.when(key.eqNullSafe(F.col("_rs_min")), F.lit(1)).otherwise(F.lit(0))
    return joined.select(*[F.col(c) for c in df.columns], flag.alias(out))


def exists(df: DataFrame, predicate: Column) -> bool:
    """True when some row satisfies ``predicate``; stops at the first match."""
    return not df.where(predicate).limit(1).isEmpty()


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*cols).distinct()
