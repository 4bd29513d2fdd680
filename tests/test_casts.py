"""Lenient payload casts: hand-written cases plus a brute-force Python reference."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.casts import cast_text

WS = " \t\n\r\f\x0b"

# Cases: text, int, float, boolean.
CASES = [
    ("1", 1, 1.0, True),
    ("0", 0, 0.0, False),
    (" 7 ", 7, 7.0, None),
    ("1.9", 1, 1.9, None),
    ("-1.9", -1, -1.9, None),
    (".5", 0, 0.5, None),
    ("1e2", None, 100.0, None),
    ("2147483648", None, 2147483648.0, None),
    ("yes", None, None, True),
    ("", None, None, None),
    ("abc", None, None, None),
    ("0x10", None, None, None),
    ("NaN", None, float("nan"), None),
    ("-Infinity", None, float("-inf"), None),
    (" TRUE ", None, None, True),
    ("n", None, None, False),
    ("+5", 5, 5.0, None),
    ("1.", 1, 1.0, None),
    (".", None, None, None),
    ("1.5f", None, None, None),
    ("--1", None, None, None),
    ("inf", None, None, None),
    ("INFINITY", None, None, None),
    ("nan", None, None, None),
    ("Infinity", None, float("inf"), None),
    ("\x015", None, None, None),
    ("5\x01", None, None, None),
    (None, None, None, None),
]


def ref_integral(text, bits):
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?)([0-9]+(?:\.[0-9]*)?|\.[0-9]+)", text.strip(WS))
    if not m:
        return None
    whole = m.group(2).split(".")[0] or "0"
    v = int(whole) * (-1 if m.group(1) == "-" else 1)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def ref_boolean(text):
    if text is None:
        return None
    t = text.strip(WS).lower()
    return True if t in ("true", "t", "yes", "y", "1") else False if t in ("false", "f", "no", "n", "0") else None


def _cast(spark, texts, dtype):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(cast_text("s", dtype)).collect()]


def test_fixed_cases(spark):
    texts = [c[0] for c in CASES]
    ints = _cast(spark, texts, T.IntegerType())
    floats = _cast(spark, texts, T.FloatType())
    bools = _cast(spark, texts, T.BooleanType())
    for (text, want_i, want_f, want_b), got_i, got_f, got_b in zip(CASES, ints, floats, bools):
        assert got_i == want_i, text
        assert got_b == want_b, text
        if want_f is None or got_f is None:
            assert got_f == want_f, text
        elif np.isnan(want_f):
            assert np.isnan(got_f), text
        else:
            assert np.float32(got_f) == np.float32(want_f), text


def test_bigint_keeps_ids_above_2_pow_53(spark):
    texts = ["7300000000000000570", "9223372036854775807", "9223372036854775808", " -9223372036854775808 ", "7300000000000000571.99"]
    assert _cast(spark, texts, T.LongType()) == [7300000000000000570, 9223372036854775807, None, -9223372036854775808, 7300000000000000571]


numeric_text = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10**12, max_value=10**12).map(str),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,12}(\.[0-9]{0,4})?[ \t]?\Z"),
    st.text(alphabet="0123456789.+-eExa tTrRuUfFlsSnNyY", max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(numeric_text, min_size=1, max_size=40))
def test_integral_and_boolean_casts_match_reference(spark, texts):
    assert _cast(spark, texts, T.IntegerType()) == [ref_integral(t, 32) for t in texts]
    assert _cast(spark, texts, T.LongType()) == [ref_integral(t, 64) for t in texts]
    assert _cast(spark, texts, T.BooleanType()) == [ref_boolean(t) for t in texts]


@pytest.mark.parametrize("text", ["1e2", "-2.5E-3", "3.4028235e38", "  12.75  ", "+.5", "1e-50"])
def test_float_rounds_once_to_single_precision(spark, text):
    got = _cast(spark, [text], T.FloatType())[0]
    assert np.float32(got) == np.float32(float(text.strip()))
