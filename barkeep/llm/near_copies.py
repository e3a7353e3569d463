"""Near duplicates: texts whose sets of word shingles are almost the same.

Texts with equal sets form a class and are compared as one. SuperMinHash
signatures are cut into bands; classes that agree in a band are candidates and
form clusters. Within a cluster every possible link is checked on the full
sets, so a link is only ever missed if the two signatures agree in no band,
which happens to about one in a hundred thousand pairs at the threshold.
Verified links are then grouped by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.components import components
from barkeep.llm.rows import map_texts
from barkeep.llm.signatures import SHINGLE_WORDS, band_keys, shingle_sets, super_min_hash
from barkeep.llm.store import written
from barkeep.llm.text import hashed_words, mix

SLOTS, BAND_SLOTS = 150, 6

#: Classes compared in one task. A larger cluster is split into blocks, and each pair of blocks is a task.
BLOCK = 2048


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(firsts, pa.int64()), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))


def _signatures(slots: int, band_slots: int, shingle_words: int):
    def start():
        def sign(texts: pa.Array) -> list[pa.Array]:
            sets, firsts = shingle_sets(*hashed_words(texts), shingle_words)
            bands = band_keys(super_min_hash(sets, firsts, slots), band_slots)
            sizes = np.diff(firsts)
            total = np.concatenate([[np.uint64(0)], np.cumsum(sets)])
            scrambled = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets))])
            keys = [pa.array(np.diff(x[firsts]).view(np.int64)) for x in (total, scrambled)]
            return [pa.array(sizes, pa.int64()), *keys, _lists(bands.ravel(), np.arange(len(sizes) + 1) * bands.shape[1])]

        return sign

    return start


def _sets(shingle_words: int):
    return lambda: lambda texts: [_lists(*shingle_sets(*hashed_words(texts), shingle_words))]


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough of the links between sets to connect all that are linked, each link checked on the full sets.

    A set is compared with all others at once, by counting the elements that
    they share. That is left out once all sets that it has not met are connected
    with it already, so the most typical set goes first and connects the bulk,
    and then the least typical ones.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(column, kind="stable")]
    first = np.concatenate([[0], np.cumsum(times)])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, open_sets = np.arange(len(sets)), np.ones(len(sets), bool)
    pairs = []
    typical = np.argsort(np.add.reduceat(times[column], starts[:-1]) / sizes, kind="stable")
    for i in [typical[-1], *typical[:-1]]:
        open_sets[i] = False
        # Linked sets share no less than the given part of the larger one.
        near = open_sets & (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if near.any():
            own = column[starts[i] : starts[i + 1]]
            shared = np.bincount(np.concatenate([holders[first[c] : first[c + 1]] for c in own.tolist()]), minlength=len(sets))
            for j in np.flatnonzero(near & (100 * shared >= percent * (sizes + sizes[i] - shared))).tolist():
                if group[j] != group[i]:
                    pairs.append((int(i), j))
                    group[group == group[j]] = group[i]
    return pairs


def _cluster_tasks(members: DataFrame, block: int) -> DataFrame:
    """``node``, ``cluster`` and ``task``: any two members of a cluster meet in a task, and no task has many more than ``block``."""
    blocks = members.groupBy("cluster").agg(F.ceil(2 * F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    tasks = F.transform(others, lambda other: F.least(other, own) * F.col("blocks") + F.greatest(other, own))
    return members.join(blocks, "cluster").select("node", "cluster", F.explode(F.when(F.col("blocks") <= 2, F.array(F.lit(0))).otherwise(tasks)).alias("task"))


def near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 85,
    shingle_words: int = SHINGLE_WORDS,
    slots: int = SLOTS,
    band_slots: int = BAND_SLOTS,
    block: int = BLOCK,
) -> DataFrame:
    """The group of near duplicates that each row of ``docs`` belongs to.

    Two texts are linked if their shingle sets share at least ``percent`` per
    cent of their union. Columns: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is the row's
    own). Ids are whole numbers; rows that repeat an id are one node. A null or
    empty text has no shingles and is linked with nothing. Other columns are
    ignored.
    """
    id_ = F.col(f"row.{id_column}").cast("long").alias("id")
    signed = map_texts(docs, text_column, (id_column,), _signatures(slots, band_slots, shingle_words), "size long, key long, check long, bands array<long>")
    signed = written(signed.select(id_, "size", "key", "check", "bands"), "signatures")
    classes = signed.where("size > 0").groupBy("size", "key", "check").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    members = components(banded.join(shared, "band").select("node", "least")).withColumnRenamed("component", "cluster")
    members = members.union(members.select(F.col("cluster"), F.col("cluster")).distinct())
    tasks = _cluster_tasks(members, block)
    texts = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text")).join(members.select("node"), "node")
    sets = map_texts(texts, "text", ("node",), _sets(shingle_words), "items array<long>").select("row.node", "items").where(F.size("items") > 0)

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        pairs = np.array(linked_pairs([row.values.to_numpy() for row in table.column("items")], percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    links = tasks.join(sets, "node").groupBy("cluster", "task").applyInArrow(link, "a long, b long")
    connected = components(links)
    groups = classes.select("size", "key", "check", "node").join(connected, "node", "left")
    groups = groups.select("size", "key", "check", F.coalesce("component", "node").alias("component_id"))
    rows = signed.select("id", "size", "key", "check").join(groups, ["size", "key", "check"], "left")
    component = F.coalesce("component_id", "id")
    return rows.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85, band_slots: int = BAND_SLOTS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns as they were.

    A lower ``percent`` needs fewer ``band_slots``, or more links are missed.
    """
    kept = near_copies(docs, id_column, text_column, percent, band_slots=band_slots).where("kept").select(F.col(id_column).alias("kept_id"))
    return docs.join(kept, docs[id_column].eqNullSafe(kept["kept_id"]), "left_semi")
