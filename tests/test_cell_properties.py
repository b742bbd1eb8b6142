"""Cell parsing and bounce rules against plain-Python versions on generated text."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwise.functions.cells import decimal_text, digits_number
from ledgerwise.functions.rules import BOUNCE_CATEGORIES, bounce_category

CELL = st.text(alphabet=st.sampled_from(list("0123456789 ,.-/+abcdEXIsRndtwrmoflkgN")), max_size=14)
REASON_WORDS = st.sampled_from([
    "Insufficient", "insufficient", "INSUFFICIENT", "connectivity", "Others", "signature",
    "EXCEED", "exceeds", "amount", "Words", "differ", "date", "Date", "blocked", "Block",
    "drawer", "Draw", "refer", "funds", "bank", "ಹಣ", " ", "",
])
REASONS = st.lists(REASON_WORDS, max_size=4).map(" ".join)


def python_digits(cell):
    d = re.sub(r"[^0-9]", "", cell or "")
    if d == "":
        return 0
    n = int(d)
    return n if n < 2**63 else None


def python_decimal(cell):
    t = (cell or "").replace(",", "").strip(" ")
    if t == "":
        return None
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def python_category(text):
    if text == "":
        return "NA"
    for name, pattern, _ in BOUNCE_CATEGORIES:
        if re.search(pattern, text):
            return name
    return text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(CELL, min_size=20, max_size=60))
def test_digits_and_decimals(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select("c", digits_number(F.col("c")).alias("n"), decimal_text(F.col("c")).alias("d")).collect()
    for r in rows:
        assert r["n"] == python_digits(r["c"]), r["c"]
        assert r["d"] == python_decimal(r["c"]), r["c"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(REASONS, min_size=20, max_size=60))
def test_bounce_categories(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", bounce_category(F.col("t")).alias("c")).collect():
        assert r["c"] == python_category(r["t"]), r["t"]
