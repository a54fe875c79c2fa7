"""Stored target tables: updates touch only the blocks that change, new columns need no rewriting."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordshift.plans import upkeep
from recordshift.plans.config import DEFAULT_CONFIG
from recordshift.sources.stored_tables import StoredTables
from recordshift.sources.target import TARGET_SCHEMAS


def files(tables: StoredTables, name: str) -> dict[str, set[str]]:
    """The data files of each block."""
    return {block.name: {file.name for file in block.glob("*.parquet")} for block in Path(tables.path(name)).glob("id_block=*")}


def appointments(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "id long, appointment_date date, appointment_status_id int").select(
        *[F.col(f.name) if f.name in ("id", "appointment_date", "appointment_status_id") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in TARGET_SCHEMAS["appointments"]])


@pytest.fixture
def tables(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path / "target"), block_rows=10)
    days = [(i, dt.date(2026, 1, 1) + dt.timedelta(days=i), 1) for i in range(1, 41)]
    tables.put("appointments", appointments(spark, days))
    return tables


def test_a_later_date_changes_statuses_in_their_blocks_only(tables):
    before = files(tables, "appointments")
    upkeep.refresh_statuses(tables, dt.date(2026, 1, 15), DEFAULT_CONFIG)
    after = files(tables, "appointments")
    # Days 2 to 14 are past now: ids 1 to 13, in the first two blocks.
    assert {row.id: row.appointment_status_id for row in tables["appointments"].collect()} == {i: 4 if i < 14 else 1 for i in range(1, 41)}
    assert [before[f"id_block={k}"] == after[f"id_block={k}"] for k in range(4)] == [False, False, True, True]
    upkeep.refresh_statuses(tables, dt.date(2026, 1, 15), DEFAULT_CONFIG)
    assert files(tables, "appointments") == after


def test_statuses_are_restated_without_joining_rows(tables, monkeypatch):
    def join(*_args, **_kwargs):
        raise AssertionError("a status depends on its own row only")

    monkeypatch.setattr(type(tables["appointments"]), "join", join)
    upkeep.refresh_statuses(tables, dt.date(2026, 1, 15), DEFAULT_CONFIG)
    assert tables["appointments"].where("appointment_status_id = 4").count() == 13


def test_new_rows_keep_the_files_of_full_blocks(spark, tables):
    before = files(tables, "appointments")
    new = appointments(spark, [(40, None, 3), (41, None, None)])
    for _ in range(2):  # a stopped write can be repeated
        tables.put("appointments", new)
        rows = {row.id: row.appointment_status_id for row in tables["appointments"].collect()}
        assert tables["appointments"].count() == 41 and rows[40] == 3 and rows[39] == 1 and rows[41] is None
    assert [before[f"id_block={k}"] == files(tables, "appointments")[f"id_block={k}"] for k in range(4)] == [True, True, True, False]


def test_rows_with_higher_ids_leave_every_stored_file_in_place(spark, tables):
    tables.put("appointments", appointments(spark, [(41, None, 1)]))
    before = files(tables, "appointments")
    for new in ([(42, None, 3), (43, None, 1)], []):
        tables.put("appointments", appointments(spark, new))
    after = files(tables, "appointments")
    assert all(before[block] <= after[block] for block in before) and before != after
    assert sorted(row.id for row in tables["appointments"].collect()) == list(range(1, 44))


def test_added_columns_read_as_null(spark, tables):
    before = files(tables, "appointments")
    for _ in range(2):
        tables.add_columns("appointments", {"src_room_id": T.LongType(), "id": T.StringType()})
    assert tables["appointments"].schema["src_room_id"].dataType == T.LongType() and tables["appointments"].schema["id"].dataType == T.LongType()
    assert tables["appointments"].where("src_room_id is null").count() == 40 and files(tables, "appointments") == before
    tables.put("appointments", appointments(spark, [(50, None, 1)]).withColumn("src_room_id", F.lit(7).cast("long")))
    assert tables["appointments"].where("src_room_id = 7").count() == 1
    assert tables["surgeries"].count() == 0


def test_a_replaced_table_has_no_other_rows(spark, tables):
    tables.replace("appointments", appointments(spark, [(25, None, 2)]))
    assert [(row.id, row.appointment_status_id) for row in tables["appointments"].collect()] == [(25, 2)]
