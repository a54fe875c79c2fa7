"""An extract delivered as text: exact values are imported, all others quarantined with their rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from recordshift.sources.extract import read_table
from recordshift.sources.text_import import import_text_tables


def test_values_that_do_not_convert_exactly_are_quarantined(spark, tmp_path):
    # Made-up fees, some with unusable values.
    fees = [("1", "A", "a", "12.50", "15", "0"), ("2", "B", "", "12345678901.00", "15", "0"), ("3", "C", None, "1.005", "7.5", "0"),
            ("4", " D ", "d", "00000000012.5", None, "1"), ("1", "A", "a", "12.50", "15", "0")]
    people = [("1", "0000-00-00"), ("2", "2020-02-31"), ("3", "2020-02-29"), ("4", None)]
    tables = {
        "fee": spark.createDataFrame(fees, "fee_id string, short_description string, code string, unit_fee string, min_per_unit_0_4 string, archived string"),
        "person": spark.createDataFrame(people, "person_id string, birthday string"),
    }
    rejected = import_text_tables(tables, str(tmp_path / "extract"))
    assert {tuple(row) for row in rejected.collect()} == {
        ("fee", 2, "unit_fee", "12345678901.00"), ("fee", 3, "unit_fee", "1.005"), ("fee", 3, "min_per_unit_0_4", "7.5"),
        ("person", 2, "birthday", "2020-02-31")}
    imported = read_table(spark, str(tmp_path / "extract"), "fee").collect()
    assert sorted((row.fee_id, row.short_description, row.unit_fee) for row in imported) == [
        (1, "A", Decimal("12.50")), (1, "A", Decimal("12.50")), (4, " D ", Decimal("12.50"))]
    assert {row.person_id: row.birthday for row in read_table(spark, str(tmp_path / "extract"), "person").collect()} == {
        1: None, 3: dt.date(2020, 2, 29), 4: None}
