"""Generic operators against brute-force versions on small built inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from recordshift.operators.changes import changed_rows
from recordshift.operators.joins import new_rows
from recordshift.operators.keys import assign_ids, flag_first, max_id
from recordshift.operators.profile import Reference, column_profile, reference_report
from recordshift.operators.search import convert_value, find_value
from recordshift.operators.tables import adopt_lineage, keep_lowest_id, latest_version


def test_assign_ids_equals_sorted_rank(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(-10**12, 10**12), 500) + [None]
    rows = [(k, rnd.choice(["a", "b", None])) for k in keys]
    df = spark.createDataFrame(rows, "k long, tag string")
    for parts in (1, 3, 8):
        got = {r.k: r.id for r in assign_ids(df, ["k"], start=41, num_partitions=parts).collect()}
        order = sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))
        assert got == {k: 42 + i for i, k in enumerate(order)}


def test_assign_ids_per_group_with_starts(spark):
    rows = [("scan", i, f"n{i}") for i in range(30)] + [("letter", i, f"n{i}") for i in range(5, 12)]
    df = spark.createDataFrame(rows, "kind string, a long, name string")
    out = assign_ids(df, ["a", "name"], start={"scan": 100, "letter": 0}, group_by="kind", num_partitions=4)
    got = {(r.kind, r.a): r.id for r in out.collect()}
    assert got == {**{("scan", i): 101 + i for i in range(30)}, **{("letter", i): i - 4 for i in range(5, 12)}}


def test_assign_ids_empty_and_max_id(spark):
    empty = spark.createDataFrame([], "k long")
    assert assign_ids(empty, ["k"]).count() == 0
    assert max_id(empty, "k") == 0


def test_new_rows_is_null_safe(spark):
    rows = spark.createDataFrame([(1, "h"), (1, None), (None, None), (2, "x")], "f long, h string")
    target = spark.createDataFrame([(1, None), (None, None)], "sf long, sh string")
    got = sorted(tuple(r) for r in new_rows(rows, target, {"f": "sf", "h": "sh"}).collect())
    assert got == [(1, "h"), (2, "x")]


def test_flag_first_with_hot_group(spark):
    rows = [(1, i) for i in range(200)] + [(2, 5), (2, 3), (None, 9), (None, 8)]
    df = spark.createDataFrame(rows, "g long, o long")
    got = {(r.g, r.o): r.is_first for r in flag_first(df, ["g"], ["o"]).collect()}
    assert sum(got.values()) == 3
    assert got[(1, 0)] == 1 and got[(2, 3)] == 1 and got[(None, 8)] == 1


def test_latest_version_picks_greatest_and_collapses_copies(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 3, "c"), (1, 2, "b"), (2, 5, None), (2, 5, None)]
    df = spark.createDataFrame(rows, "k long, v long, x string")
    got = sorted(tuple(r) for r in latest_version(df, "k", "v").collect())
    assert got == [(1, 3, "c"), (2, 5, None)]


def test_adopt_then_keep_lowest(spark):
    rows = [(1, "Acme ", None), (2, "acme", 20), (3, "ACME", 30), (4, None, 40), (5, None, 50), (6, " acme", 60)]
    df = spark.createDataFrame(rows, "id long, name string, src long")
    key = F.lower(F.rtrim("name"))
    adopted = adopt_lineage(df, key, "src")
    assert {r.id: r.src for r in adopted.collect()}[1] == 20
    survivors, removed = keep_lowest_id(adopted, key)
    assert sorted(r.id for r in survivors.collect()) == [1, 4, 5, 6]
    assert sorted((r.id, r.surviving_id) for r in removed.collect()) == [(2, 1), (3, 1)]


def test_convert_value_rules():
    assert convert_value("193", "int") == 193
    assert convert_value(" -7 ", "bigint") == -7
    assert convert_value("1.5", "int") is None
    assert convert_value("abc", "bigint") is None
    assert convert_value(str(2**31), "int") is None
    assert convert_value(str(2**31), "bigint") == 2**31


def test_find_value_exact_partial_and_text(spark):
    a = spark.createDataFrame([(1670170, 3, "Dr."), (None, 193, "dr.")], "x long, y int, t string")
    b = spark.createDataFrame([(5, "Dr. ")], "z int, u string")
    tables = {"a": a, "b": b}
    exact = sorted(tuple(r) for r in find_value(spark, tables, "193").collect())
    assert exact == [("a", "y")]
    assert find_value(spark, tables, "1.5").count() == 0
    partial = sorted(tuple(r) for r in find_value(spark, tables, "67017", partial=True).collect())
    assert partial == [("a", "x")]
    wild = sorted(tuple(r) for r in find_value(spark, tables, "1_3", partial=True).collect())
    assert wild == [("a", "y")]
    text = sorted(tuple(r) for r in find_value(spark, tables, "Dr.", types=("string",)).collect())
    assert text == [("a", "t")]


def test_column_profile_counts(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "A", "a ", None]), rnd.randrange(5000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, s string, n long")
    got = {r.column_name: r for r in column_profile(spark, {"t": df}).collect()}
    assert got["id"].rows == 3000 and got["id"].nulls == 0
    assert abs(got["id"].approx_distinct - 3000) <= 0.05 * 3000
    exact_s = len({r[1] for r in rows if r[1] is not None})
    assert abs(got["s"].approx_distinct - exact_s) <= 1
    assert got["s"].nulls == sum(1 for r in rows if r[1] is None)
    exact_n = len({r[2] for r in rows})
    assert abs(got["n"].approx_distinct - exact_n) <= 0.05 * exact_n


def test_reference_report_balances(spark):
    child = spark.createDataFrame([(1,), (1,), (None,), (7,)] + [(2,)] * 50, "p long")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    rep = reference_report(spark, {"c": child, "p": parent}, [Reference("c.p", "c", "p", "p", "k")]).collect()[0]
    assert (rep.rows, rep.nulls, rep.resolved, rep.dangling) == (54, 1, 52, 1)


def test_enrich_exists_and_spawn_children(spark):
    from recordshift.operators.joins import enrich
    from recordshift.operators.keys import exists
    from recordshift.operators.tables import spawn_children

    people = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "pid long, addr long")
    addr = spark.createDataFrame([(10, "A St", 5)], "addr long, line string, city_id long")
    city = spark.createDataFrame([(5, "Town")], "city_id long, city string")
    left = enrich(people, [(addr, "addr", "addr", "left"), (city, "city_id", "city_id", "left")])
    assert sorted((r.pid, r.city) for r in left.collect()) == [(1, "Town"), (2, None), (3, None)]
    inner = enrich(people, [(addr, "addr", "addr", "inner")])
    assert [r.pid for r in inner.collect()] == [1]
    assert exists(people, F.col("addr") == 99) and not exists(people, F.col("addr") == 7)
    parents = spark.createDataFrame([(11,), (12,), (13,)], "id long")
    child = spark.createDataFrame([(4, 1, 1)], "id long, patient_id long, src_marker int")
    kids = spawn_children(parents, 10, child, "patient_id", {"src_marker": 1})
    assert sorted(tuple(r) for r in kids.collect()) == [(5, 11, 1), (6, 12, 1), (7, 13, 1)]


def test_column_operators(spark):
    from recordshift.operators.columns import conform, fill_defaults, map_columns, recode, require, split_by, stamp, subset
    import datetime as dt
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, "7", None), (2, "x", "b"), (None, "9", "c")], "a long, n string, s string")
    assert map_columns(df, {"x": "a", "y": "a", "z": F.upper("s")}).columns == ["x", "y", "z"]
    stamped = stamp(df, {"u": 1, "t": dt.datetime(2026, 1, 1)}).select("u", "t").first()
    assert (stamped.u, stamped.t) == (1, dt.datetime(2026, 1, 1))
    assert require(df, ["a", "s"]).count() == 1
    assert subset(df, "s", "b").count() == 1
    hit, rest = split_by(df, "s", ["b"])
    assert hit.count() == 1 and rest.count() == 2
    assert sorted(r.s for r in fill_defaults(df, {"s": "-"}).collect()) == ["-", "b", "c"]
    assert [r[0] for r in df.select(recode("a", {1: 10}, 20)).collect()] == [10, 20, 20]
    good, bad = conform(df, T.StructType([T.StructField("a", T.LongType()), T.StructField("n", T.IntegerType())]))
    assert {tuple(r) for r in good.collect()} == {(1, 7), (None, 9)}
    assert [r.a for r in bad.collect()] == [2]


def test_union_vocabulary_roles_and_reload(spark):
    from recordshift.operators.joins import join_roles
    from recordshift.operators.tables import reload, union_tagged, update_from, vocabulary

    a = spark.createDataFrame([(1,), (1,), (2,)], "v long")
    b = spark.createDataFrame([(1,)], "v long")
    tagged = {tuple(r) for r in union_tagged({"a": a, "b": b}, "src").collect()}
    assert tagged == {(1, "a"), (1, "b"), (2, "a")}
    words = spark.createDataFrame([("x",), (None,)], "w string")
    assert sorted(r.value for r in vocabulary([(words, "w"), (words, "w")]).collect()) == ["x"]
    assert vocabulary([(words, "w")], keep_null=True).count() == 2
    img = spark.createDataFrame([(9, 100, None, 102)], "rec long, final long, original long, dicom long")
    roles = sorted(tuple(r) for r in join_roles(img, {"final": "f", "original": "o", "dicom": "d"}, "file", "role").collect())
    assert roles == [(9, "d", 102), (9, "f", 100)]
    target = spark.createDataFrame([(1, "hand", None), (2, "old", 5), (3, "old2", 6)], "id long, name string, src long")
    rows = spark.createDataFrame([("new", 6), ("newer", 5)], "name string, src long")
    nxt = {tuple(r) for r in reload(target, rows, "src", ["src"]).collect()}
    assert nxt == {(1, "hand", None), (2, "newer", 5), (3, "new", 6)}
    other = spark.createDataFrame([(5, 70), (5, 60)], "src long, id long")
    upd = update_from(target, other, {"src": "src"}, {"name": "id"}, guard=F.col("id") > 1)
    assert {tuple(r) for r in upd.collect()} == {(1, "hand", None), (2, "60", 5), (3, "old2", 6)}


def test_changed_rows_name_their_columns(spark):
    schema = "k long, a string, b int"
    loaded = spark.createDataFrame([(1, "x", 1), (2, "x", None), (3, "x", 3), (None, "own", 0), (4, None, 4)], schema)
    now = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (4, None, 5), (9, "new", 9)], schema)
    found = changed_rows(loaded, now, "k", ["b", "a"])
    assert {tuple(row) for row in found.collect()} == {(2, "changed", "a,b"), (3, "gone", None), (4, "changed", "b")}
    assert changed_rows(loaded, loaded, "k", ["a", "b"]).count() == 0
