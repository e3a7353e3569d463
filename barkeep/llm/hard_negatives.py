"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

All rows are coded once (see ``bit_codes``). Anchors then go to the tasks in
passes of bounded size, and every task compares its rows with all anchors of the
pass, block by block. The codes bound each score; only rows whose bounds reach
into the wanted range are scored, in whole numbers, so results are exact and do
not depend on how rows are spread over tasks. Each task keeps the best few rows
of an anchor, and Spark merges these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.llm.bit_codes import Codes, Queries, encode, rotation
from barkeep.llm.store import written
from barkeep.llm.text import utf8

#: Components as large as this do not take part: their products need not fit 64 bits.
LARGEST = 2.0**16

#: Bytes of anchor vectors that go to the tasks at a time.
PASS_BYTES = 16_000_000

#: Pairs of a row and an anchor that are bounded or scored in one step.
STEP_PAIRS = 2**18

_NONE = -(2**62)
_CODED = "id long, label long, anchor boolean, vector binary, bits binary, aligned binary"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Best:
    """The ``k`` best candidates of each of ``n`` questions: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), _NONE), np.full((n, k), _NONE)

    def add(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.scores[questions, -1]
        touched, new = np.unique(questions[good], return_inverse=True)
        k = self.scores.shape[1]
        owner = np.concatenate([np.repeat(np.arange(len(touched)), k), new])
        scores = np.concatenate([self.scores[touched].ravel(), scores[good]])
        ids = np.concatenate([self.ids[touched].ravel(), ids[good]])
        order = np.lexsort((ids, -scores, owner))
        owner = owner[order]
        first = order[np.arange(len(owner)) - np.searchsorted(owner, owner) < k]
        self.scores[touched], self.ids[touched] = scores[first].reshape(-1, k), ids[first].reshape(-1, k)

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Question, score and id of every candidate found."""
        question, place = np.nonzero(self.scores > _NONE)
        return question, self.scores[question, place], self.ids[question, place]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    data, offsets = utf8(column)
    return np.frombuffer(data.tobytes(), kind).reshape(len(offsets) - 1, -1)


def _coder(width: int, scale: float):
    """Code the rows of a task; vectors are filled up with zeros to ``width`` components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(width)
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            whole = np.zeros((len(sizes), width), np.int32)
            whole[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy())
            codes = encode(whole.astype(float), turn)
            aligned = np.column_stack([codes.aligned, codes.length, codes.rest])
            packed = [pa.array([row.tobytes() for row in part], pa.binary()) for part in (whole, codes.bits, aligned)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "label", "anchor")), *packed], names=["id", "label", "anchor", "vector", "bits", "aligned"])

    return run


class Anchors:
    """The anchors of one pass, and once known, the matches of each."""

    def __init__(self, table: pa.Table, width: int, percent: int):
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("id", "label"))
        self.vectors = _matrix(table.column("vector").combine_chunks(), np.int32)
        self.queries = Queries(self.vectors.astype(float), rotation(width))
        self.percent = percent
        self.matches: Best | None = None

    def pairs(self, batch: pa.RecordBatch, best: Best) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row, anchor and score of the pairs that may matter: of equal labels while matches are sought, of different ones afterwards."""
        ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
        vectors, aligned = _matrix(batch.column("vector"), np.int32), _matrix(batch.column("aligned"), float)
        bits = _matrix(batch.column("bits"), np.uint64).reshape(len(ids), aligned.shape[1] - 2, -1)
        codes = Codes(bits, aligned[:, :-2], aligned[:, -2], aligned[:, -1])
        step = max(1, STEP_PAIRS // len(self.ids))
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            least, most = self.queries.bounds(codes[part])
            low, high = self.wanted(best)
            same = labels[part, None] == self.labels
            near = (most >= low) & (least <= high) & (same == (self.matches is None)) & (ids[part, None] != self.ids)
            rows, anchors = np.nonzero(near)
            several = max(1, STEP_PAIRS * 8 // vectors.shape[1])
            for at in range(0, len(rows), several):
                r, a = rows[at : at + several] + start, anchors[at : at + several]
                yield ids[r], a, np.einsum("ij,ij->i", vectors[r], self.vectors[a], dtype=np.int64)

    def wanted(self, best: Best) -> tuple[np.ndarray, np.ndarray | float]:
        """The range of scores that can still change the result of each anchor."""
        if self.matches is None:
            return best.scores[:, -1], np.inf
        low, high = self.bands()
        open_low = np.maximum(low, best.scores[:, -1].reshape(low.shape))
        return np.where(low <= high, open_low, np.inf).min(axis=1), np.where(low <= high, high, -np.inf).max(axis=1)

    def bands(self) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score of a hard negative, by anchor and match; empty where there is no match."""
        scores = self.matches.scores
        return np.where(scores > _NONE, -(-self.percent * scores // 100), 0), np.where(scores > _NONE, scores, -1)


def _search(shared, k: int):
    """The ``k`` best matches of every anchor among a task's rows, or the ``k`` best negatives of each match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        places = 1 if anchors.matches is None else anchors.matches.scores.shape[1]
        best = Best(len(anchors.ids) * places, k)
        for batch in batches:
            for ids, found, scores in anchors.pairs(batch, best):
                if anchors.matches is None:
                    best.add(found, scores, ids)
                    continue
                low, high = anchors.bands()
                for place in range(places):
                    fits = (scores >= low[found, place]) & (scores <= high[found, place])
                    best.add(found[fits] * places + place, scores[fits], ids[fits])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.rows()], names=["question", "score", "id"])

    return run


def _best(coded: DataFrame, anchors: Anchors, k: int, name: str) -> DataFrame:
    """``question``, ``score``, ``id`` and ``rank`` of the ``k`` best candidates of each question over all rows."""
    shared = coded.sparkSession.sparkContext.broadcast(anchors)
    found = coded.mapInArrow(_search(shared, k), "question long, score long, id long")
    order = Window.partitionBy("question").orderBy(F.col("score").desc(), "id")
    found = written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), name)
    shared.destroy()
    return found


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    matches: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: float = 256,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """For each anchor and each of its best matches, the best rows of another label that score no higher than the match.

    ``anchors`` says which rows of ``vectors`` are anchors. Components count as
    ``floor(scale * x)``, and the score of two rows is the inner product. An
    anchor's matches are the ``matches`` best rows of its label; the negatives of
    a match are the ``negatives`` best rows of other labels that score between
    ``percent`` per cent of the match and the match itself. Higher scores come
    first, then smaller ids. Columns: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id or label, a null vector, or a component that is null, not
    finite or beyond ``LARGEST`` take no part. Shorter vectors count as filled up
    with zeros. Rows that repeat an id count each, but never match their own id;
    an anchor that repeats as a whole counts once. An empty table gives an empty
    result, and other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
    rows = vectors.where(usable).select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), vector.alias("vector")
    )
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    coded = written(rows.mapInArrow(_coder(width, scale), _CODED), "vector-codes")
    wanted = coded.where("anchor").select("id", "label", "vector").distinct()
    passes = -(-wanted.count() * width * 4 // pass_bytes)
    results = [spark.createDataFrame([], _RESULT)]
    for i in range(passes):
        # At most about ``pass_bytes``, however many anchors there are.
        block = wanted.where(F.pmod(F.xxhash64("id", "vector"), F.lit(passes)) == i).orderBy("id", "label", "vector").toArrow()
        if block.num_rows:
            results.append(_one_pass(coded, Anchors(block, width, percent), matches, negatives))
    return results[0] if len(results) == 1 else _union(results[1:])


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def _one_pass(coded: DataFrame, anchors: Anchors, matches: int, negatives: int) -> DataFrame:
    """The result for the anchors of one pass."""
    spark = coded.sparkSession
    found = _best(coded, anchors, matches, "matches").toArrow()
    question, place = found.column("question").to_numpy(), found.column("rank").to_numpy() - 1
    best = Best(len(anchors.ids), matches)
    best.scores[question, place], best.ids[question, place] = found.column("score").to_numpy(), found.column("id").to_numpy()
    anchors.matches = best
    hard = _best(coded, anchors, negatives, "negatives")
    pairs = pa.table(
        {
            "pair": np.arange(best.ids.size),
            "anchor_id": np.repeat(anchors.ids, matches),
            "positive_id": best.ids.ravel(),
            "positive_score": best.scores.ravel(),
        }
    )
    # One row for each match of the pass's anchors, so no larger than what the pass was cut to.
    hard = hard.join(F.broadcast(spark.createDataFrame(pairs)), F.col("question") == F.col("pair"))
    return hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
