"""Coercion of generated number-like text against a plain Python statement of the rules."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakemart.functions.coerce import coerce_double, coerce_integer

NUMBER = re.compile(r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*")


def expected_integer(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return int(Decimal(text.strip()))  # int() truncates toward zero


def expected_double(text):
    if text is None or not NUMBER.fullmatch(text):
        return 0.0
    return float(text.strip())


# Generated, made-up number-like and junk text.
digits = st.text("0123456789", min_size=0, max_size=22)
number_like = st.builds(
    lambda pad, sign, a, dot, b, exp: f"{pad}{sign}{a}{dot}{b}{exp}{pad}",
    st.sampled_from(["", " ", "  ", "\t"]), st.sampled_from(["", "+", "-"]),
    digits.map(lambda d: d[:15]), st.sampled_from(["", "."]), digits,
    st.one_of(st.just(""), st.builds(lambda e, n: f"{e}{n}", st.sampled_from(["e", "E", "e-", "e+"]),
                                     st.integers(0, 3))))
junk = st.text("0123456789.+-eEx d", max_size=8)
TEXT = st.one_of(st.none(), number_like, junk)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=1, max_size=60))
def test_integer_and_double_rules_match_the_model(spark, texts):
    texts = [t for t in texts if expected_integer(t) is None or abs(expected_integer(t)) < 2**63]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", coerce_integer("t", None).alias("n"), coerce_double("t").alias("d"))
    for r in got.collect():
        t = texts[r.i]
        assert r.n == expected_integer(t), t
        assert r.d == expected_double(t), t


def test_long_fraction_truncates_exactly(spark):
    df = spark.createDataFrame([("0.99999999999999999999999",), ("-7.99999999999999999999",)], "t string")
    assert [r.n for r in df.select(coerce_integer("t").alias("n")).collect()] == [0, -7]
