"""Fingerprints against a plain version of them. All texts are made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from barkeep.llm.fingerprints import as_text, containment, fingerprint, merge


def hashes(text, one_in=8, length=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    every = set()
    for i in range(max(len(words) - length + 1, min(len(words), 1))):
        h = 42
        for word in words[i : i + length]:
            h = xxhash.xxh64_intdigest(word.encode(), seed=h)
        every.add(h >> 32)
    return sorted(h for h in every if h < 2**32 // one_in) or sorted(every)[:1]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    words = ["the", "La", "Über", "日本", "x.", "12"] + ["".join(draw.choices("abcdefg", k=4)) for _ in range(400)]
    long = " ".join(draw.choices(words, k=30_000))
    some = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(40)]
    return [None, "", " \t\n", "a", "A", "\na b  c\td\r\n", long, long[1000:8000], long.upper(), *some]


def test_fingerprints(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = docs.select("doc_id", fingerprint(F.col("text")).alias("own"), as_text(fingerprint(F.col("text"))).alias("written")).collect()
    for row in found:
        assert row.own == hashes(texts[row.doc_id])
        assert row.written == "".join(f"{h:08x}" for h in row.own)


def test_parts_of_texts_are_found_whatever_the_length(spark, texts):
    long, part = texts[6], texts[7]
    row = spark.createDataFrame([(long, part, texts[-1], "", None)], "long string, part string, other string, empty string, missing string")
    own = {c: fingerprint(F.col(c)) for c in row.columns}
    pairs = [("long", "part"), ("part", "long"), ("long", "long"), ("other", "long"), ("empty", "long"), ("empty", "missing")]
    shares = row.select(*[containment(own[a], own[b]) for a, b in pairs]).first()
    assert shares[0] == shares[1] > 0.98
    assert tuple(shares)[2:] == (1.0, 0.0, 0.0, 1.0)


def test_fingerprints_merge(spark, texts):
    pairs = spark.createDataFrame([(a, b) for a in texts[:6] + texts[9:15] for b in texts[:12]], "a string, b string")
    merged = pairs.select("a", "b", merge(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("both"))
    for row in merged.collect():
        every = sorted({*hashes(row.a), *hashes(row.b)})
        assert row.both == ([h for h in every if h < 2**29] or every[:1])


def test_fingerprints_stay_out_of_python(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    plan = docs.select(fingerprint(F.col("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
