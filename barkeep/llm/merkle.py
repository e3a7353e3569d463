"""A Merkle tree over a table: one digest for all rows, and for each row a proof that it belongs to it.

Rows are the leaves, in order within their group. Runs of ``fan_out`` neighbours
are hashed together, level by level, until a group has one node left; the groups'
own digests then form the leaves of the tree on top.

Both ways through the tree follow the order of its nodes' labels (level, then
place), so no node is ever looked up. On the way up, a node sends its digest to
its parent through a queue ordered by label, and a parent is hashed when its
messages come first. On the way down, a node passes on the end of the proof that
all leaves below it share. Inside a task the queue is a heap over one block of
neighbours; between tasks it is Spark's exchange, which sorts messages by block and
spills them to disk. Each block spans several levels, so even the largest tables
need a few steps only.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.llm.store import written

FAN_OUT = 16

#: Levels of the tree that one task works through at a time.
LEVELS = 3

_PROOF = "array<struct<before: string, after: string>>"

#: Rows of ``monotonically_increasing_id`` count from 0 in the lower bits, partitions in the upper ones.
_ROW_BITS = 33


def field_text(value: Column) -> Column:
    """A value so written that no two lists of values look alike: its bytes, a colon and itself, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof. It equals the tree's root only if leaf and proof are genuine."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's own level upwards."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def levels_above(nodes: int, fan_out: int, most: int = LEVELS) -> int:
    """Levels that a block climbs in a tree with so many nodes beside each other."""
    if nodes > fan_out**most:
        return most
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fan_out), levels + 1
    return levels


def sweep_up(leaves: list[str], levels: int, fan_out: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest on top of a block of leaves, and the children's digests of each node by its label."""
    queue = [(0, place, place, digest) for place, digest in enumerate(leaves)] if levels else []
    children: dict[tuple[int, int], list[str]] = {}
    queue = [(1, place // fan_out, place, digest) for _, place, _, digest in queue]
    top = leaves[0]
    while queue:
        level, place = queue[0][:2]
        received = []
        while queue and queue[0][:2] == (level, place):
            received.append(heappop(queue)[3])
        children[level, place] = received
        top = hashlib.sha256("".join(received).encode()).hexdigest()
        if level < levels:
            heappush(queue, (level + 1, place // fan_out, place, top))
    return top, children


def sweep_down(children: dict[tuple[int, int], list[str]], levels: int, fan_out: int, end: list[dict]) -> list[list[dict]]:
    """The proof of each leaf of a block, given the proof of the block's top."""
    proofs = defaultdict(list, {(levels, 0): end})
    for level, place in reversed(children):
        digests, above = children[level, place], proofs.pop((level, place))
        for i in range(len(digests)):
            step = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1 :])}
            proofs[level - 1, place * fan_out + i] = [step, *above]
    return [proofs[label] for label in sorted(proofs)]


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number per group, ascending with it), ``place`` (within the group, from 0) and ``nodes`` (rows of the group).

    Rows are sorted across the cluster, so a group may be of any size.
    """
    by = [F.col(c) for c in (group, *order)]
    rows = written(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", _ROW_BITS)
    cells = rows.groupBy(F.col(group).alias("cell_group"), part.alias("cell")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    in_group = Window.partitionBy("cell_group")
    earlier = in_group.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    cells = cells.select("cell_group", "cell", F.min("first").over(in_group).alias("tree"), (before - F.col("first")).alias("shift"), F.sum("rows").over(in_group).alias("nodes"))
    placed = rows.join(cells, (part == F.col("cell")) & F.col(group).eqNullSafe(F.col("cell_group")))
    return placed.select(*rows.columns, "tree", (F.col("at") + F.col("shift")).alias("place"), "nodes").drop("at")


def _climb(nodes: DataFrame, fan_out: int) -> list[DataFrame]:
    """``nodes``, then the tops of their blocks, and so on until every tree has one node left."""
    block = fan_out**LEVELS

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        count, place = table.column("nodes")[0].as_py(), table.column("place")[0].as_py()
        digest, _ = sweep_up(table.column("digest").to_pylist(), levels_above(count, fan_out), fan_out)
        return pa.table({"tree": table.column("tree")[:1], "place": [place // block], "nodes": [-(-count // block)], "digest": [digest]})

    tables = [nodes]
    while True:
        blocks = tables[-1].select("tree", "place", "nodes", "digest").groupBy("tree", F.floor(F.col("place") / block))
        tables.append(written(blocks.applyInArrow(top, "tree long, place long, nodes long, digest string"), "tops"))
        if (tables[-1].agg(F.max("nodes")).first()[0] or 0) <= 1:
            return tables


def _below(nodes: DataFrame, proofs: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` with the proof of each, given the proofs of their blocks' tops."""
    block = fan_out**LEVELS
    schema = T.StructType([*nodes.schema, *proofs.select("proof", "roots").schema])

    def prove(table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = levels_above(table.column("nodes")[0].as_py(), fan_out)
        _, children = sweep_up(table.column("digest").to_pylist(), levels, fan_out)
        proof = pa.array(sweep_down(children, levels, fan_out, above.column("proof")[0].as_py()), above.schema.field("proof").type)
        return pa.table([*table.columns, proof, above.column("roots").take([0] * table.num_rows)], names=schema.names)

    blocks = nodes.groupBy("tree", F.floor(F.col("place") / block))
    return blocks.cogroup(proofs.groupBy("tree", "place")).applyInArrow(prove, schema)


def _descend(tables: list[DataFrame], proofs: DataFrame, fan_out: int) -> DataFrame:
    """The first of ``tables`` with the proof of each node, given those of the last one's nodes."""
    for nodes in reversed(tables[:-1]):
        proofs = _below(nodes, proofs, fan_out)
    return proofs


def merkle_manifest(rows: DataFrame, digest: Column, id_column: str = "doc_id", group_column: str = "source", keep: tuple[str, ...] = (), fan_out: int = FAN_OUT) -> DataFrame:
    """Each row's ``leaf``, the ``subroot`` of its group, the ``root`` of the table and its ``proof``.

    ``digest`` gives a row's leaf, see ``row_digest``. Leaves ascend by id, groups
    by their bytes, null first in both. A proof lists, from the leaf upwards, the
    digests before and after the own one in each run; ``fold`` recomputes the root
    from it. The columns in ``keep`` come along inside ``row``, beside the id. Rows
    that repeat an id are leaves of their own, ordered by their digests. An empty
    table gives an empty result.
    """
    leaves = rows.select(
        F.struct(*[rows[c] for c in (id_column, *keep)]).alias("row"),
        rows[group_column].cast("string").alias("group"),
        rows[id_column].alias("id"),
        digest.alias("digest"),
    )
    lower = _climb(_placed(leaves, "group", ["id", "digest"]), fan_out)
    subroots = lower[-1].select(F.lit(0).alias("all"), F.col("tree").alias("below"), "digest")
    upper = _climb(_placed(subroots, "all", ["below"]), fan_out)
    roots = upper[-1].select("tree", "place", F.array().cast(_PROOF).alias("proof"), F.array("digest").alias("roots"))
    proofs = _descend(upper, roots, fan_out)
    proofs = proofs.select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.array(F.col("digest"), F.col("roots")[0]).alias("roots"))
    proven = _descend(lower, proofs, fan_out)
    return proven.select("row", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")
