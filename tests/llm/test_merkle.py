"""The Merkle manifest against a tree built in memory. All rows are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barkeep.llm import merkle
from barkeep.llm.merkle import field_text, fold, levels_above, merkle_manifest, row_digest, siblings


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes, fan_out):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + fan_out])) for i in range(0, len(levels[-1]), fan_out)])
    return levels


def path(levels, place, fan_out):
    steps = []
    for nodes in levels[:-1]:
        run = place // fan_out * fan_out
        steps.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + fan_out])))
        place //= fan_out
    return steps


def expected(rows, fan_out):
    """Leaf, subroot, root and proof of each row, as a sorted list."""
    groups = defaultdict(list)
    for doc_id, source, text in rows:
        groups[source].append(((doc_id is not None, doc_id), digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in sorted(groups[s])], fan_out) for s in names}
    top = tree([trees[s][-1][0] for s in names], fan_out)
    return sorted(
        (leaf, trees[s][-1][0], top[-1][0], path(trees[s], i, fan_out) + path(top, names.index(s), fan_out)) for s in names for i, leaf in enumerate(trees[s][0])
    )


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_manifest(spark, fan_out):
    # One group of many rows, some small ones, and repeated, missing and empty values.
    rows = [(i, "big", f"text {i}") for i in range(0, 600, 2)] + [(i, f"s{i % 23}", "é" * i) for i in range(60)]
    rows += [(7, "big", None), (7, "big", ""), (7, "big", ""), (None, "big", "x"), (None, None, None), (5, None, "y"), (1, "", "z")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, source string, text string, place int, tree string").repartition(5)
    found = merkle_manifest(table, row_digest(F.col("doc_id"), F.col("text")), keep=("text",), fan_out=fan_out)
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).withColumn("forged", fold(F.sha2(F.lit("forged"), 256), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found) == expected(rows, fan_out)
    assert all(r.folded == r.root for r in found) and not any(r.forged == r.root for r in found)
    assert sorted(str(r.row.text) for r in found) == sorted(str(text) for _, _, text in rows)


def test_single_row_and_empty_table(spark):
    table = spark.createDataFrame([(1, "s", "x")], "doc_id long, source string, text string")
    row = merkle_manifest(table, row_digest(F.col("text"))).withColumn("siblings", siblings(F.col("proof"))).first()
    assert row.leaf == row.subroot == row.root == digest("1:x") and row.proof == [] and row.siblings == ""
    assert merkle_manifest(table.limit(0), row_digest(F.col("text"))).count() == 0


def test_blocks_climb_no_further_than_their_tree():
    assert [levels_above(n, 16) for n in (1, 2, 16, 17, 256, 257, 4096, 4097, 10**9)] == [0, 1, 1, 2, 2, 3, 3, 3, 3]
    assert merkle.LEVELS == 3


def test_values_are_told_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("-", ""), ("", "-")], "a string, b string")
    assert rows.select(F.concat(field_text(F.col("a")), field_text(F.col("b"))).alias("x")).distinct().count() == 6
