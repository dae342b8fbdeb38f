"""Helpers shared by the text operators: bounded Arrow slices, staged tables and free column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.session import work_folder

SLICE_BYTES = 4 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later steps then start from the files, so they neither repeat the work
    nor depend on the executors that did it.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def map_text(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text_col: str = "text",
             slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``fn`` to Arrow slices of ``df`` that hold about ``slice_bytes`` of text, or one longer text.

    The bound keeps the memory of a Python worker independent of how many
    rows a batch has and how long their texts are.  Idle workers give back
    what Arrow still holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_pylist()
            start = held = 0
            for i, size in enumerate(sizes):
                if held and held + size > slice_bytes:
                    yield fn(batch.slice(start, i - start))
                    start, held = i, 0
                held += size
            if start < len(sizes):
                yield fn(batch.slice(start))
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def text_bytes(batch: pa.RecordBatch, text_col: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in batch.column(text_col).cast(pa.binary()).to_pylist()]


def n_code_points(text: str = "text"):
    """Column: the text's length in code points; null counts as empty."""
    return F.coalesce(F.char_length(F.col(text)), F.lit(0)).cast("long")
