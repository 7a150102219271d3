"""Small helpers for functions that run over Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text handled at once by one task; keeps a task's memory even whatever the batch size.
SLICE_BYTES = 4 << 20

#: ASCII white space, the separators of words throughout this package.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def text_column(docs: DataFrame, text: str = "text") -> Column:
    """The text column as a string that is never null."""
    return F.coalesce(docs[text].cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        first, size = 0, 0
        for row, n in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
            size += n or 0
            if size >= most:
                yield batch.slice(first, row + 1 - first)
                first, size = row + 1, 0
        if first < batch.num_rows:
            yield batch.slice(first)
