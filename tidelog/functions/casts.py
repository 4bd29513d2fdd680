"""Lenient text-to-type casts for feed payloads.

The feed sends every payload field as text, and some values are dirty. A bad
value must become null without dropping the row, and the result must not
depend on the session's ANSI flag, so every cast here is a ``try_cast``
guarded by an explicit pattern:

* int / bigint: ASCII white space around an optional sign, digits and an
  optional fraction; the fraction is truncated toward zero (``'1.9'`` -> 1,
  ``'-1.9'`` -> -1, ``'.5'`` -> 0). Exponents, hex, empty text and values out
  of range give null.
* float: decimal or exponent notation, NaN and Infinity (written so), rounded
  once to single precision. Other text, such as hex or type suffixes, gives null.
* boolean: true/t/yes/y/1 and false/f/no/n/0, any case, white space ignored.
* string: unchanged.

The casts are built as SQL expression text: one expression per column keeps
the generated code small and the plan cheap to build for wide payloads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space, as a btrim character set (SQL string literal escapes).
_WS_SQL = "' \\t\\n\\r\\u000C\\u000B'"
# Digits only: a cast alone would also pass over control characters around them.
_WHOLE = "'^[+-]?[0-9]+$'"
# A number with a fraction, after trimming: "12.75", "-.5", "3.".
_FRACTION = "'^[+-]?([0-9]+[.][0-9]*|[.][0-9]+)$'"
# A float in decimal or exponent notation, or NaN / Infinity, after trimming.
_FLOAT = "'^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$'"
_TRUE_WORDS = "'true', 't', 'yes', 'y', '1'"
_FALSE_WORDS = "'false', 'f', 'no', 'n', '0'"


def _trimmed(text_sql: str) -> str:
    return f"btrim({text_sql}, {_WS_SQL})"


def integral_sql(text_sql: str, type_name: str) -> str:
    """int/bigint: plain digits cast directly; a fraction is cut off before casting."""
    t = _trimmed(text_sql)
    whole = f"regexp_replace({t}, '[.][0-9]*$', '')"
    return (
        f"CASE WHEN {t} RLIKE {_WHOLE} THEN try_cast({t} AS {type_name}) "
        f"WHEN {t} RLIKE {_FRACTION} THEN try_cast("
        f"CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS {type_name}) END"
    )


def float_sql(text_sql: str) -> str:
    t = _trimmed(text_sql)
    return f"CASE WHEN {t} RLIKE {_FLOAT} THEN try_cast({t} AS float) END"


def boolean_sql(text_sql: str) -> str:
    w = f"lower({_trimmed(text_sql)})"
    return f"CASE WHEN {w} IN ({_TRUE_WORDS}) THEN true WHEN {w} IN ({_FALSE_WORDS}) THEN false END"


def cast_sql(text_sql: str, dtype: T.DataType) -> str:
    """SQL text casting the text expression ``text_sql`` to ``dtype`` leniently."""
    if isinstance(dtype, T.IntegerType):
        return integral_sql(text_sql, "int")
    if isinstance(dtype, T.LongType):
        return integral_sql(text_sql, "bigint")
    if isinstance(dtype, T.FloatType):
        return float_sql(text_sql)
    if isinstance(dtype, T.BooleanType):
        return boolean_sql(text_sql)
    if isinstance(dtype, T.StringType):
        return text_sql
    raise TypeError(f"no lenient cast to {dtype}")


def cast_text(text_sql: str, dtype: T.DataType) -> Column:
    """A column casting the text expression ``text_sql`` (SQL, e.g. ``payload.amount``)."""
    return F.expr(cast_sql(text_sql, dtype))
