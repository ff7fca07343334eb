"""Typed quantities: Spark's parser agrees with a plain Python rule on random odd text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.numbers import parse_decimal_text

PATTERN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_rule(text):
    if text is None:
        return None
    stripped = text.strip()
    if not PATTERN.fullmatch(stripped):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


# Text as typed at a till: digits, signs, separators, exponent marks, words and blanks.
typed = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,eE+- \tnaifx", max_size=12),
    st.from_regex(r"\s*[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?\s*", fullmatch=True),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(typed, min_size=1, max_size=40))
def test_parse_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_decimal_text(F.col("t")).alias("v")).collect()}
    for i, text in enumerate(texts):
        want = python_rule(text)
        assert (got[i] is None and want is None) or (got[i] is not None and want is not None
                                                     and math.isclose(got[i], want, rel_tol=1e-15)), (text, got[i])
