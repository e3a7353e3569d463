"""Mix documents of several sources so that each gets its share of the words.

Each source's target follows its weight. Within a source every document is
expected to be taken equally often, target over size. Those expected copies are
summed up along the source's documents, starting from one random offset, and a
document is taken once for each whole number that the running sum passes. So a
source's number of copies is right to within one, however the draw falls.
Documents are ordered by length first, which spreads the draws over short and
long ones alike and keeps the words close to the target too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.llm.store import written

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, blanks and the controls from tab to carriage return between them; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: float) -> DataFrame:
    """Words to take from each source, given rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, get ``weights`` in turn. No target
    exceeds ``most_copies`` times the source; what that cuts off goes to the
    others by weight. With sources in order of size over weight, those at their
    limit come first, so running sums give every target in one pass.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    rows = rows.withColumn("limit", most_copies * F.col("source_size"))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    from_here = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left_over = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left_over / F.sum("weight").over(from_here))
    # The first source whose limit is not reached sets the words per weight for all that follow.
    level = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level")))
    rows = rows.withColumn("level", level.over(everything)["level"])
    return rows.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    most_copies: float = 3,
    seed: int = 0,
    parts: int = 32,
) -> DataFrame:
    """How often the mix takes each document.

    Columns: the id, ``size`` (words), ``source_size``, ``target`` (words of its
    source), ``copies`` and ``taken`` (words, repeats counted). The same table
    and seed give the same draw. Null sources form one source, a null text has
    no words, and rows that repeat an id are drawn each. ``parts`` spreads
    documents of similar length over tasks, so that no source is ordered in one
    task.
    """
    size = word_count(F.col(text_column))
    rows = written(docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), size.alias("size")), "sizes")
    # Documents of about the same length form a class; a hash splits each class into parts.
    length_class = F.floor(4 * F.log2(F.col("size") + 1)).cast("int")
    rows = rows.withColumn("class", length_class).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    cells = rows.groupBy("source", "class", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words"))
    by_source = Window.partitionBy("source")
    earlier = by_source.orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(
        "source", "class", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("words").over(by_source).alias("source_size")
    )
    targets = source_targets(cells.select("source", "source_size").distinct(), weights, most_copies)
    cells = cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select("c.*", "t.target")
    in_cell = Window.partitionBy("source", "class", "part").orderBy("size", "id")
    rows = rows.withColumn("place", F.row_number().over(in_cell)).alias("r")
    same_cell = F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.class") == F.col("c.class")) & (F.col("r.part") == F.col("c.part"))
    rows = rows.join(cells.alias("c"), same_cell).select("r.id", "r.source", "r.size", "source_size", "target", (F.col("before") + F.col("place")).alias("place"))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(2**30)) / F.lit(float(2**30))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    passed = F.floor(offset + F.col("place") * each) - F.floor(offset + (F.col("place") - 1) * each)
    return rows.withColumn("copies", passed).select(F.col("id").alias(id_column), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_by_mix(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document as often as ``mix`` takes it, all columns as they were."""
    copies = mix.where("copies > 0").select(F.col(id_column).alias("mixed_id"), F.col("copies").cast("int").alias("mixed_copies"))
    rows = docs.join(copies, docs[id_column].eqNullSafe(copies["mixed_id"]))
    rows = rows.withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_copies"))))
    return rows.select(*[docs[c] for c in docs.columns])
