"""Value search: which columns of which tables hold a given value.

One scan per table answers for all of its candidate columns at once: the OR of
the per-column predicates filters rows (and, for exact numeric values, lets the
Parquet reader skip row groups by their min/max statistics), and a global
aggregate with map-side partial results flags each column that matched.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types searched by default: 32- and 64-bit integers.
INTEGER_TYPES = ("int", "bigint")
TEXT_TYPES = ("string",)

_INTEGER_RANGES = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}
_INTEGER_TEXT = re.compile(r"\s*[+-]?\d+\s*")


def convert_value(value: str, type_name: str) -> object | None:
    """``value`` converted to a column type, or None when it does not convert.

    Integers accept optional sign and outer spaces only ('1.5', 'abc' and
    out-of-range numbers do not convert); text is taken as it is.
    """
    if value is None:
        return None
    if type_name in _INTEGER_RANGES:
        if not _INTEGER_TEXT.fullmatch(value):
            return None
        number = int(value.strip())
        low, high = _INTEGER_RANGES[type_name]
        return number if low <= number <= high else None
    if type_name == "string":
        return value
    return None


def _predicate(c: str, dtype: T.DataType, value: str, partial: bool) -> Column | None:
    col = F.col(f"`{c}`")
    if partial:
        return col.cast("string").like("%" + value.replace("\\", "\\\\") + "%")
    converted = convert_value(value, dtype.simpleString())
    if converted is None:
        return None
    return col == F.lit(converted).cast(dtype)


def find_value(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Sequence[DataFrame]],
    value: str,
    types: Sequence[str] = INTEGER_TYPES,
    partial: bool = False,
) -> DataFrame:
    """(table_name, column_name) of every column of the given types holding ``value``.

    Exact search compares with ``value`` converted to the column's type; a value
    that does not convert matches nothing. Partial search matches the column's
    decimal text against LIKE '%value%', where '%' and '_' inside ``value`` stay
    wildcards. NULL never matches. A table can come in several parts, in which its
    columns may have different types.
    """
    parts = []
    for name, df in [(name, part) for name, table in tables.items() for part in ([table] if isinstance(table, DataFrame) else table)]:
        preds = {}
        for f in df.schema.fields:
            if f.dataType.simpleString() not in types:
                continue
            p = _predicate(f.name, f.dataType, value, partial)
            if p is not None:
                preds[f.name] = p
        if not preds:
            continue
        any_hit = None
        for p in preds.values():
            any_hit = p if any_hit is None else (any_hit | p)
        flags = df.where(any_hit).agg(
            *[F.max(F.coalesce(p, F.lit(False)).cast("int")).alias(f"_rs_{i}") for i, p in enumerate(preds.values())]
        )
        entries = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_rs_{i}").alias("hit")) for i, c in enumerate(preds)]
        )
        found = flags.select(F.inline(entries)).where(F.col("hit") == 1)
        parts.append(found.select(F.lit(name).alias("table_name"), "column_name"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
