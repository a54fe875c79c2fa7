"""Importing a source extract that was delivered as text.

Every table gets its declared types. A row with a value that cannot be converted
exactly is put in quarantine as it came, so nothing is rounded, shifted or lost.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recordshift.operators.columns import REJECTED, conform
from recordshift.sources.extract import OPTIONAL_SCHEMAS, SOURCE_SCHEMAS, table_path


class RowsLost(RuntimeError):
    """Imported and quarantined rows are not all rows."""


def import_text_tables(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write ``tables``, whose columns are text, as a typed extract to ``folder``; return the rejected values.

    The extract can be migrated from ``folder``. Rejected rows lie below ``folder/quarantine``, one
    table each. Returns each distinct rejected value: ``table_name``, ``row_id`` (the
    row's first column), ``column_name`` and ``value``.
    """
    reports = []
    for name, texts in tables.items():
        schema = SOURCE_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name]
        seen, kept, quarantine = Observation(), Observation(), f"{folder}/quarantine/{name}"
        # The rows are counted in the passes that write them.
        good, _ = conform(texts.observe(seen, F.count(F.lit(1)).alias("rows")), schema)
        good.observe(kept, F.count(F.lit(1)).alias("rows")).write.parquet(table_path(folder, name))
        conform(texts, schema)[1].write.parquet(quarantine)
        rejected = texts.sparkSession.read.parquet(quarantine)
        if kept.get["rows"] + rejected.count() != seen.get["rows"]:
            raise RowsLost(name)
        reports.append(rejected.select(F.lit(name).alias("table_name"), F.col(schema.fields[0].name).cast("long").alias("row_id"),
                                       F.inline(REJECTED)).distinct())
    return reduce(DataFrame.unionByName, reports)
