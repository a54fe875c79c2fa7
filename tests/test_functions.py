"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recordshift.functions import (
    anchor_time,
    cleaned_title,
    contact_names,
    correct_extension,
    document_kind,
    file_extension,
    patient_names,
    split_path,
    status_by_date,
    strip_text,
    target_path,
)


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_cleaning_order(spark):
    values = ["Ph.D.", "Ph.D", "Dr. ", None, " Ms ", " Mr.\t", "", "...", "DR", "Dr.　"]
    got = _one_col(spark, values, cleaned_title)
    assert got == ["PhD", "Ph.D", "Dr.", "", "Ms", "Mr.", "", "", "DR", "Dr."]


def test_strip_text_matches_python_whitespace(spark):
    values = [" a b ", "\x1cx\x1f", "​z​", "\u0085q ", "  "]
    got = _one_col(spark, values, strip_text)
    assert got == [v.strip() for v in values]


def test_file_extension_rules(spark):
    names = ["x.tar.GZ", "a.", ".rc", "..a", None, "  ", " \t", "report.PDF", "no_suffix", "a.b c",
             "scan. ", "multi\nline.Doc", "文件.JPG", "..x.y"]
    got = _one_col(spark, names, file_extension)
    assert got == [".gz", ".", "", "", "", "", "", ".pdf", "", ".b c", ". ", ".doc", ".jpg", ".y"]


def test_corrected_extension_and_kind(spark):
    rows = [(".jpg", "image_attachment"), (".docx", "image_attachment"), ("", "image_notes"),
            (".2019", "image_attachment"), (".txt", "patient_photo"), (".dcm", "image_attachment")]
    df = spark.createDataFrame(rows, "e string, s string")
    fixed = correct_extension("e", "s")
    got = [tuple(r) for r in df.select(fixed, document_kind(fixed)).collect()]
    assert got == [(".png", "scan"), (".docx", "letter"), (".png", "scan"), (".png", "scan"),
                   (".txt", "letter"), (".dcm", "scan")]


def test_contact_and_patient_names(spark):
    rows = [("Ann", None, "Lee"), (None, None, "Acme Clinic"), ("Bo", "K", None), (" Al ", " ", "Z")]
    df = spark.createDataFrame(rows, "f string, m string, l string")
    first, display = contact_names("f", "m", "l")
    pfirst, pdisplay = patient_names("f", "m", "l")
    got = [tuple(r) for r in df.select(first, display, pfirst, pdisplay).collect()]
    assert got == [
        ("Ann", "Ann  Lee", "Ann", "Ann Lee"),
        ("", "Acme Clinic", None, None),
        ("Bo K", "Bo K", "Bo K", None),
        ("Al   ", "Al    Z", "Al   ", "Al    Z"),
    ]


def test_anchor_time_keeps_time_of_day(spark):
    ts = [dt.datetime(2021, 4, 30, 23, 45, 7, 123456), None, dt.datetime(2016, 1, 1, 0, 0)]
    got = _one_col(spark, ts, anchor_time, "timestamp_ntz")
    assert got == [dt.datetime(1970, 2, 1, 23, 45, 7, 123456), None, dt.datetime(1970, 2, 1, 0, 0)]


def test_status_by_date(spark):
    as_of = dt.date(2026, 1, 1)
    rows = [(dt.date(2026, 1, 1), 2), (dt.date(2025, 12, 31), 2), (dt.date(2027, 1, 1), 3), (None, 5),
            (dt.date(2020, 1, 1), None), (dt.date(2030, 1, 1), 6)]
    df = spark.createDataFrame(rows, "d date, s int")
    got = [r[0] for r in df.select(status_by_date("d", "s", as_of)).collect()]
    assert got == [1, 4, 3, 5, None, 1]


def test_split_and_target_paths(spark):
    df = spark.createDataFrame([("abc/abcdef",), ("Thumbs.db",), ("a/b/c",)], "p string")
    folder, base = split_path("p")
    assert [tuple(r) for r in df.select(folder, base).collect()] == [("abc", "abcdef"), ("", "Thumbs.db"), ("a/b", "c")]
    docs = spark.createDataFrame([(7, "letter", "1.doc"), (8, "scan", "2.pdf")], "p long, k string, f string")
    got = [r[0] for r in docs.select(target_path("/t/", "p", "k", "f")).collect()]
    assert got == ["/t/7/letters/1.doc", "/t/8/scans/verified/2.pdf"]
