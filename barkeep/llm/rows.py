"""Run a numpy function over the texts of a table, keeping other columns beside its results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barkeep.llm.text import steps

#: Takes the texts of some rows and gives one array per result column.
TextFunction = Callable[[pa.Array], Sequence[pa.Array]]


def map_texts(docs: DataFrame, text_column: str, keep: Sequence[str], start: Callable[[], TextFunction], fields: str) -> DataFrame:
    """One row per row of ``docs``: ``row``, a struct of the columns in ``keep``, and the result columns in ``fields``.

    ``start`` runs once in each task and gives the function to call. The kept
    columns stay inside ``row``, so their names cannot clash with the results'.
    """
    kept = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"))
    results = T.StructType.fromDDL(fields)
    schema = T.StructType([kept.schema["row"], *results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in steps(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("row"), *function(part.column("text"))], names=schema.names)

    text = docs[text_column].cast("string").alias("text")
    return docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), text).mapInArrow(run, schema)
