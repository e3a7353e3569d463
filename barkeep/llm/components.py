"""Connected components of a graph too large for one machine.

Links are dealt to as few tasks as can hold them, and each task joins the nodes of
its links by union-find and keeps one link per node. If one task held all links,
that is the result. Otherwise rounds of two star steps follow: every node links its
larger neighbours to its smallest one, then itself and its smaller neighbours to
the smallest. When a round changes nothing, every node links to the smallest node
of its component.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.store import written


#: Links that one task joins at a time.
TASK_LINKS = 500_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links reduced to one per node, to the smallest node that they connect it with."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    links = [(node, root(node)) for node in parent]
    links = [link for link in links if link[0] != link[1]]
    yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["high", "low"])


def _to_smallest(links: DataFrame) -> DataFrame:
    """Rows of ``node``, ``next`` and the smallest ``next`` of the node, or the node itself if it is smaller."""
    smallest = links.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
    return links.join(smallest, "node")


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``component``, the smallest node connected with it, for every node that is not itself the smallest.

    ``links`` has two columns of whole numbers. Loops and repeated links do no
    harm; without links the result is empty.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long"), F.col(b).cast("long")).where(F.col(a) != F.col(b))
    links = written(links, "links")
    tasks = max(1, -(-links.count() // task_links))
    stars = written(links.repartition(tasks).mapInArrow(_forest, "high long, low long"), "stars")
    if tasks == 1:
        return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    stars = stars.distinct()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("next")).union(stars.select(F.col("low"), F.col("high")))
        large = _to_smallest(both).where(F.col("next") > F.col("node")).select(F.col("next").alias("high"), F.col("least").alias("low"))
        down = large.distinct().select(F.col("high").alias("node"), F.col("low").alias("next"))
        small = _to_smallest(down)
        to_least = small.where(F.col("next") != F.col("least")).select(F.col("next").alias("high"), F.col("least").alias("low"))
        own = small.select(F.col("node").alias("high"), F.col("least").alias("low"))
        stars = written(to_least.union(own).distinct(), "stars")
