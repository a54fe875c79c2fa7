"""Column expressions against plain-Python versions of the same rules on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordshift.functions import cleaned_title, file_extension, strip_text

ALPHABET = st.sampled_from(list("ab.Z. \t\n 　​Ä文/\\_-1"))
TEXT = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))


def py_extension(name):
    if name is None or name.strip() == "":
        return ""
    last = name.rfind(".")
    if last <= 0 or all(ch == "." for ch in name[:last]):
        return ""
    return name[last:].lower()


def py_clean_title(value):
    if value is not None and value.endswith("."):
        value = value.replace(".", "")
    return (value or "").strip()


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_text_rules_match_python(spark, values):
    assert _apply(spark, values, file_extension) == [py_extension(v) for v in values]
    assert _apply(spark, values, cleaned_title) == [py_clean_title(v) for v in values]
    assert _apply(spark, values, strip_text) == [(v or "").strip() for v in values]
