"""Generated price texts: Spark's number rule and midpoint equal plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barkeep.functions.numbers import midpoint, parse_number
from tests import bruteforce as bf

digits = st.text("0123456789", min_size=1, max_size=7)
plain = st.builds(lambda s, i, f: f"{s}{i}.{f}", st.sampled_from(["", "-", "+"]), digits, st.text("0123456789", max_size=5))
exponent = st.builds(lambda m, e: f"{m}e{e}", digits, st.integers(-8, 16))
junk = st.sampled_from(["n/a", "", "-", "None", "NaN", "Infinity", "1,000", "1d", "0x10", ".", "1e", "e5", "1e400"])
padded = st.builds(lambda t, l, r: " " * l + t + " " * r, plain, st.integers(0, 2), st.integers(0, 2))
texts = st.one_of(plain, exponent, junk, padded, st.none())


@settings(max_examples=25, deadline=None, derandomize=True, database=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=40))
def test_number_and_midpoint_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "o string, c string")
    out = df.select(
        parse_number("o").alias("on"), parse_number("c").alias("cn"),
        midpoint(parse_number("o"), parse_number("c")).cast("double").alias("m"),
    ).collect()
    for (o, c), r in zip(pairs, out):
        assert r["on"] == bf.number(o), o
        assert r["cn"] == bf.number(c), c
        assert r["m"] == bf.midpoint(bf.number(o), bf.number(c)), (o, c)
