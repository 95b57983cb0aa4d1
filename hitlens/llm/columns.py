"""Adding columns that numpy computes from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from hitlens.llm import words


def annotate(documents: DataFrame, make: Callable[[], Callable[[pa.Array], list[pa.Array]]], fields: str,
             keep: list[str] | None = None, size: int = words.BLOCK_BYTES) -> DataFrame:
    """Compute `fields` from the `text` of every row.

    `make` runs once in each task and returns the function from texts to
    columns. The kept columns come back inside the struct `document`, so they
    never clash with the new ones, whatever their names.
    """
    keep = keep or documents.columns
    kept = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("document")
    inner = documents.select(kept) if "text" in keep else documents.select(kept, "text")
    added = _parse_datatype_string(fields)
    names = ["document", *added.names]

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "text" in batch.schema.names:
            return batch
        document = batch.column("document")
        return pa.RecordBatch.from_arrays([document, document.field("text")], names=["document", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in words.blocks(map(with_text, batches), size=size):
            yield pa.RecordBatch.from_arrays([batch.column("document"), *compute(batch.column("text"))], names=names)
        pa.default_memory_pool().release_unused()

    return inner.mapInArrow(run, StructType([StructField("document", inner.schema["document"].dataType), *added]))
