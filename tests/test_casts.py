"""The lenient integer and strict float rules for raw reading texts."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wxetl.functions.casts import lenient_int, strict_float, strip_final_cr

CASES = [
    # text, int, float
    ("12", 12, 12.0),
    (" 12 ", 12, 12.0),
    ("12.", 12, 12.0),
    ("+5", 5, 5.0),
    ("12.7", 12, 12.7),
    ("-12.7", -12, -12.7),
    (".5", 0, 0.5),
    ("-.5", 0, -0.5),
    ("1e2", None, 100.0),
    ("3000000000", None, 3.0e9),
    ("NaN", None, "nan"),
    ("-nan", None, "nan"),
    ("Inf", None, math.inf),
    ("-Infinity", None, -math.inf),
    ("abc", None, None),
    ("", None, None),
    ("M", None, None),
    ("---", None, None),
    ("−4.2", None, None),
    ("1f", None, None),
    ("0x1p3", None, None),
    (".", None, None),
    ("9999", 9999, 9999.0),
    ("2147483647.9", 2147483647, 2147483648.0),
]


def _rows(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return df.select("t", lenient_int(F.col("t")).alias("i"), strict_float(F.col("t")).alias("f")).collect()


def test_cast_table(spark):
    got = {r["t"]: (r["i"], r["f"]) for r in _rows(spark, [c[0] for c in CASES])}
    for text, as_int, as_float in CASES:
        i, f = got[text]
        assert i == as_int, text
        if as_float == "nan":
            assert f is not None and math.isnan(f), text
        elif as_float is None:
            assert f is None, text
        else:
            assert math.isclose(f, as_float, rel_tol=1e-6), text


def _int_rule(text):
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    whole = t.split(".")[0]
    value = int(whole) if whole not in ("", "+", "-") else 0
    return value if -(2**31) <= value < 2**31 else None


texts = st.text(alphabet="0123456789+-.eE ", min_size=0, max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_int_matches_rule(spark, batch):
    for r in _rows(spark, batch):
        assert r["i"] == _int_rule(r["t"]), r["t"]


def test_surrounding_space_does_not_change_result(spark):
    rows = _rows(spark, ["4.5", "  4.5\t", "-3", " -3 "])
    assert rows[0]["i"] == rows[1]["i"] and rows[0]["f"] == rows[1]["f"]
    assert rows[2]["i"] == rows[3]["i"] == -3


def test_final_carriage_return_only(spark):
    df = spark.createDataFrame([("a,b\r",), ("a\r\r",), ("a\rb",)], "l string")
    got = [r[0] for r in df.select(strip_final_cr(F.col("l"))).collect()]
    assert got == ["a,b", "a\r", "a\rb"]


def _float_rule(text):
    import numpy as np

    t = text.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(np.float32(float(t)))
    low = t.lower()
    if re.fullmatch(r"[+-]?(nan|inf|infinity)", low):
        return "nan" if low.endswith("nan") else (-math.inf if low.startswith("-") else math.inf)
    return None


short_numbers = st.from_regex(r"[ ]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9])?[ ]?", fullmatch=True)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(short_numbers, st.sampled_from(["NaN", "-inf", "Infinity", "1f", "x", ""])), min_size=1, max_size=40))
def test_strict_float_matches_rule(spark, batch):
    for r in _rows(spark, batch):
        want = _float_rule(r["t"])
        if want == "nan":
            assert r["f"] is not None and math.isnan(r["f"]), r["t"]
        elif want is None:
            assert r["f"] is None, r["t"]
        else:
            assert r["f"] == want, r["t"]
