"""Finding references between tables of an undocumented schema from their values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordshift.operators.tables import union_all
from recordshift.session import cut_lineage


def shared_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of an integer column and a key column of any table that share a value.

    A key column has rows, no NULL and no value twice. Returns ``table_name``,
    ``column_name``, ``key_table``, ``key_column``, ``distinct_values`` (of the
    column) and ``found_values`` (those that the key column holds too).

    Each table is read once and reduced to the distinct values of its columns.
    The columns of one value are then brought together; there are never more of
    them than the schema has, so no value makes a large group.
    """
    parts = []
    for name, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
        if columns:
            cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in columns])
            parts.append(df.select(F.lit(name).alias("table"), F.inline(cells)))
    cells = union_all(parts).groupBy(F.struct("table", "column").alias("place"), "value")
    values = cut_lineage(cells.agg(F.count("*").alias("rows")))
    columns = values.groupBy("place").agg(
        F.count("value").alias("distinct_values"),
        ((F.max("rows") == 1) & (F.count_if(F.col("value").isNull()) == 0)).alias("is_key"))
    # One row per column of the schema, so it is always small.
    keys = F.broadcast(columns.select("place", "is_key"))
    holders = values.where("value is not null").join(keys, "place").groupBy("value").agg(
        F.collect_list("place").alias("places"), F.collect_list(F.when(F.col("is_key"), F.col("place"))).alias("keys"))
    pairs = (
        holders.select(F.explode("places").alias("place"), "keys")
        .select("place", F.explode("keys").alias("key")).where("place <> key")
        .groupBy("place", "key").agg(F.count("*").alias("found_values"))
    )
    return pairs.join(columns, "place").select(
        F.col("place.table").alias("table_name"), F.col("place.column").alias("column_name"),
        F.col("key.table").alias("key_table"), F.col("key.column").alias("key_column"), "distinct_values", "found_values")
