"""Projections, constants, filters and casts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: output name -> source column or expression.

    One input may feed several outputs; unlisted columns are dropped.
    """
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def stamp(df: DataFrame, constants: Mapping[str, object], types: Mapping[str, str] | None = None) -> DataFrame:
    """Add fixed values (defaults, audit users and times) as literal columns."""
    types = dict(types or {})
    cols = {}
    for name, value in constants.items():
        if isinstance(value, dt.datetime):
            lit = F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
        else:
            lit = F.lit(value)
        if name in types:
            lit = lit.cast(types[name])
        cols[name] = lit
    return df.withColumns(cols)


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=list(cols))


def subset(df: DataFrame, col: str, value: object) -> DataFrame:
    """Rows where ``col`` equals ``value``."""
    return df.where(F.col(col) == F.lit(value))


def split_by(df: DataFrame, col: str | Column, values: Sequence[object]) -> tuple[DataFrame, DataFrame]:
    """(rows whose value is in ``values``, all other rows, NULL included)."""
    c = F.col(col) if isinstance(col, str) else col
    hit = c.isin(*values)
    return df.where(hit), df.where(~F.coalesce(hit, F.lit(False)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default, per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def recode(col: str | Column, mapping: Mapping[object, object], default: object = None) -> Column:
    """CASE recode: each key maps to its value, anything else (NULL too) to ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def _conversions(df: DataFrame, schema: T.StructType) -> dict[str, tuple[Column, Column]]:
    """Per column of ``schema``: its value in that type, and whether it has one but cannot be converted exactly."""
    found = {}
    for field in schema.fields:
        if field.name not in df.columns:
            found[field.name] = F.lit(None).cast(field.dataType), F.lit(False)
            continue
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)) and df.schema[field.name].dataType == T.StringType():
            value = F.when(~F.startswith(F.ltrim(value), F.lit("0000-00-00")), value)
        cast = value.try_cast(field.dataType)
        bad = value.isNotNull() & cast.isNull()
        if isinstance(field.dataType, T.DecimalType):  # further digits would be rounded away
            bad = bad | F.coalesce(value.try_cast(T.DecimalType(38, 18)) != cast, F.lit(False))
        found[field.name] = cast, bad
    return found


REJECTED = "rejected"


def conform(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Cast to ``schema`` in its column order; return (good rows, rejected rows).

    A row with a value that does not convert exactly is not altered: it goes to the
    second frame with its original values and ``rejected``, the (column_name, value) pairs at fault.
    Missing columns are added as NULL, and so are zero dates (``0000-00-00``).
    """
    found = _conversions(df, schema)
    faults = F.filter(F.array(*[F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")))
                                for c, (_, bad) in found.items() if c in df.columns]), lambda fault: fault.isNotNull())
    flagged = df.withColumn(REJECTED, faults)
    good = flagged.where(F.size(REJECTED) == 0).select(*[cast.alias(c) for c, (cast, _) in found.items()])
    return good, flagged.where(F.size(REJECTED) > 0)


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order and type; absent columns become NULL."""
    present = set(df.columns)
    exprs = [
        f"CAST({'`' + f.name + '`' if f.name in present else 'NULL'} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema.fields
    ]
    return df.selectExpr(*exprs)
