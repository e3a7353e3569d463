"""Exact duplicates: texts that are equal once blanks and line breaks are removed.

Equal texts meet in three steps. Each task first combines its own rows, then
each group is combined within salts, which spread even a text with millions of
copies over many tasks, and last the winners of the salts are combined. Every
step groups by the digest and the normalised text itself, so two texts that
only share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.llm.store import written

BLANKS = " \t\n\x0b\f\r"


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = 64,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """For each row of ``docs``, the row that stays of its group of equal texts.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (of
    the text without blanks). The row with the longest original text stays,
    then the one with the smallest id. A null text counts as empty. Rows that
    repeat an id count each; all rows with the id that stays are ``kept``.
    Other columns of ``docs`` are ignored; an empty table gives an empty
    result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    plain = F.translate(text, BLANKS, "")
    rows = docs.select(F.col(id_column).alias("id"), digest(plain).alias("digest"), plain.alias("plain"), F.char_length(text).alias("length"))
    # The smallest pair of minus length and id is the longest text's smallest id.
    salted = rows.groupBy("digest", "plain", F.pmod(F.hash("id"), F.lit(salts)).alias("salt")).agg(
        F.min(F.struct((-F.col("length")).alias("rank"), "id")).alias("best"), F.count(F.lit(1)).alias("size")
    )
    groups = (
        salted.repartition("digest")
        .groupBy("digest", "plain")
        .agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
        .withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("digest")))
    )
    # Only where two texts share a digest does the text itself tell groups apart from here on.
    groups = written(
        groups.select("digest", F.when(F.col("texts") > 1, F.col("plain")).alias("clash"), F.col("best.id").alias("keep_id"), "group_size"),
        "copy-groups",
    )
    # With a cryptographic digest this set is empty, so it is safe to broadcast.
    clashing = F.broadcast(groups.where(F.col("clash").isNotNull()).select("digest").distinct().withColumn("shared", F.lit(True)))
    rows = rows.join(clashing, "digest", "left").select("id", "digest", F.when(F.col("shared"), F.col("plain")).alias("clash"))
    same = (rows["digest"] == groups["digest"]) & rows["clash"].eqNullSafe(groups["clash"])
    return rows.join(groups, same).select(
        rows["id"].alias(id_column), "keep_id", "group_size", F.col("keep_id").eqNullSafe(rows["id"]).alias("kept"), rows["digest"]
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Rows are told apart by their place in the table, as their ids may repeat, so
    ``docs`` has to be a stored table, which gives its rows in the same order twice.
    """
    place = F.struct(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("place"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), place.alias("place"), F.col(text_column).alias("text"))
    kept = exact_copies(rows, "place", "text").where("kept").select(F.col("place").alias("kept_place"))
    return rows.join(kept, F.col("place") == F.col("kept_place"), "left_semi").select("row.*")
