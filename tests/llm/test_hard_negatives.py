"""Bounds from one-bit codes, and hard negatives against a search that compares every pair. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barkeep.llm.bit_codes import Queries, encode, rotation
from barkeep.llm.hard_negatives import Best, hard_negatives

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("width", [1, 5, 64, 130])
def test_bounds_hold_for_every_pair(width):
    draw = np.random.default_rng(width)
    vectors = np.floor(draw.standard_normal((60, width)) * draw.choice([0, 1, 30, 3000], (60, 1)))
    turn = rotation(width)
    least, most = Queries(vectors[:20], turn).bounds(encode(vectors, turn))
    exact = vectors @ vectors[:20].T
    assert (least <= exact).all() and (exact <= most).all()


def test_codes_narrow_the_range_down():
    draw = np.random.default_rng(0)
    vectors = draw.standard_normal((200, 64)) * 30
    turn = rotation(64)
    rooms = []
    for codes in (1, 2, 4):
        least, most = Queries(vectors, turn).bounds(encode(vectors, turn, codes))
        rooms.append((most - least).mean())
    assert rooms[2] < rooms[1] < rooms[0]
    assert rooms[2] < 0.5 * np.linalg.norm(vectors, axis=1).mean() ** 2


def test_best_keeps_smaller_ids_of_equal_scores():
    best = Best(2, 2)
    best.add(np.array([0, 0, 0, 1]), np.array([5, 7, 5, 1]), np.array([9, 8, 3, 4]))
    best.add(np.array([0, 1]), np.array([5, 1]), np.array([2, 5]))
    assert [list(map(int, x)) for x in best.rows()] == [[0, 0, 1, 1], [7, 5, 1, 1], [8, 2, 4, 5]]


def expected(rows, is_anchor, matches, negatives, percent):
    """Every pair compared; rows that may not take part are left out."""
    usable = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in usable)
    whole = [(i, np.array([int(np.floor(256 * x)) for x in v] + [0] * (width - len(v))), label) for i, v, label in usable]
    found = []
    for i, v, label in whole:
        if not is_anchor(i):
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in whole if j != i)
        for score, match, _ in [s for s in scored if s[2] == label][:matches]:
            hard = [s for s in scored if s[2] != label and -score * percent <= -100 * s[0] <= -score * 100][:negatives]
            found += [(i, match, place + 1, j, -score, -s) for place, (s, j, _) in enumerate(hard)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Groups of similar vectors with mixed labels, ties, odd components, and short, empty and missing vectors."""
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((4, 12))
    out = [(i, [float(x) for x in centres[i % 4] + 0.6 * draw.standard_normal(12)], int(draw.integers(3))) for i in range(160)]
    out += [(i + 200, v, (label + 1) % 3) for i, v, label in out[:20]]
    out += [(300, [1.0] * 5, 1), (301, [], 1), (302, None, 1), (303, [1.0, None], 1), (304, [NAN] * 12, 0), (305, [INF] * 12, 0), (306, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    return out


@pytest.mark.parametrize("pass_bytes", [16_000_000, 400])
def test_hard_negatives(spark, rows, pass_bytes):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, id string, score int").repartition(3)
    # Components become single precision in the table.
    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, matches=3, negatives=4, percent=70, pass_bytes=pass_bytes)
    wanted = expected(single, lambda i: i % 10 == 0, 3, 4, 70)
    assert wanted and sorted(map(tuple, found.collect())) == wanted


def test_vectors_without_anchors_or_rows(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).columns[:2] == ["anchor_id", "positive_id"]
