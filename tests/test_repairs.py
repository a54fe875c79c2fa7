"""Rules for damaged or unusual input: zero dates, odd columns, ties and special characters."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordshift import jobs
from recordshift.operators.columns import conform
from recordshift.operators.profile import column_profile
from recordshift.operators.search import find_value
from recordshift.operators.tables import update_from
from recordshift.plans.config import DEFAULT_CONFIG
from recordshift.plans.people import load_insurance_companies
from recordshift.sources.target import TARGET_SCHEMAS


def test_update_takes_the_row_with_the_lowest_pick(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    other = spark.createDataFrame([(1, 2, "alpha"), (1, 1, "zeta")], "key int, id int, code string")
    assert update_from(target, other, {"k": "key"}, {"v": "code"}).collect() == [(1, "zeta")]


def test_zero_dates_become_null(spark):
    rows = spark.createDataFrame([("0000-00-00",), ("2020-02-30",), ("2020-02-03",), (None,)], "day string")
    good, bad = conform(rows, T.StructType([T.StructField("day", T.DateType())]))
    assert sorted(str(r.day) for r in good.collect()) == ["2020-02-03", "None", "None"]
    assert [r.day for r in bad.collect()] == ["2020-02-30"]


def test_partial_search_takes_a_backslash_literally(spark):
    tables = {"t": spark.createDataFrame([("a1\\\\9b".replace("\\\\", "\\"), 19)], "x string, n int")}
    assert find_value(spark, tables, "1\\9", ("string", "int"), partial=True).collect() == [("t", "x")]


def test_search_reads_the_columns_that_the_files_have(spark, tmp_path):
    spark.range(3).select(F.col("id").cast("string").alias("patient_id"), (F.col("id") + 193).alias("extra")).write.parquet(
        str(tmp_path / "patient.parquet"))
    (tmp_path / "address.parquet").write_text("")
    assert jobs.find_value_columns(spark, str(tmp_path), "193").collect() == [("patient", "extra")]


def test_search_goes_on_past_mixed_types_and_damaged_files(spark, tmp_path):
    folder = tmp_path / "patient.parquet"
    spark.range(190, 200).selectExpr("id AS patient_id", "'x' AS note").coalesce(1).write.parquet(str(folder))
    spark.range(190, 200).selectExpr("cast(id AS string) AS patient_id", "id AS note").coalesce(1).write.mode("append").parquet(str(folder))
    (folder / "part-damaged.parquet").write_text("PAR1 cut off")  # made unreadable for the test
    assert sorted(jobs.find_value_columns(spark, str(tmp_path), "193").collect()) == [("patient", "note"), ("patient", "patient_id")]
    found = [row.path for row in jobs.unreadable_source_files(spark, str(tmp_path)).where("table_name = 'patient'").collect()]
    assert [path.rsplit("/", 1)[1] for path in found] == ["part-damaged.parquet"]
    profile = {row.column_name: row.rows for row in jobs.approx_column_profile(spark, str(tmp_path)).collect()}
    assert profile == {"patient_id": 20, "note": 20}


def test_profile_has_rows_for_an_empty_table(spark):
    rows = column_profile(spark, {"t": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted(tuple(r) for r in rows) == [("t", "a", 0, 0, 0.0), ("t", "b", 0, 0, 0.0)]


def test_removed_company_keeps_its_own_lineage(spark):
    schema = TARGET_SCHEMAS["insurance_companies"]
    stored = spark.createDataFrame([{"id": 1, "name": "Acme"}, {"id": 2, "name": "ACME "}], schema)
    source = {
        "insurance": spark.createDataFrame([(7, "acme", None)], "insurance_id long, carrier string, address_id long"),
        "address": spark.createDataFrame([], "address_id long, address1 string, address2 string, citystatezip_id long"),
        "citystatezip": spark.createDataFrame([], "citystatezip_id long, city string, state string, zip string"),
    }
    removed = load_insurance_companies(source, stored, DEFAULT_CONFIG).removed.collect()
    assert {(r.removed_id, r.removed_src_insurance_id, r.surviving_id) for r in removed} == {(2, None, 1), (3, 7, 1)}
