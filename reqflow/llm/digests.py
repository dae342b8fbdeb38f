"""Locality-sensitive document digests from byte triplets.

Triplets of bytes that lie three apart are hashed into 256 buckets and counted.
The digest holds, for every bucket, the quartile its count falls in, and the
length of the text on a logarithmic scale.  Small edits move few counts over a
quartile, so digests of edited texts stay alike.

Null and empty texts have an all-zero digest.  Equal texts have equal digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqflow.llm.texts import staged

BUCKETS = 256
GAP = 3
_BLOCK = 1 << 20
_LENGTH_WEIGHT, _LENGTH_STEPS = 10, 12


def digest(text: str) -> str:
    """Quartile digest of a text in hex: one byte for the length, then two bits for each bucket."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(data) - 2 * GAP), _BLOCK):
        part = data[start:start + _BLOCK + 2 * GAP].astype(np.uint32)
        triplets = part[:-2 * GAP] << 16 | part[GAP:-GAP] << 8 | part[2 * GAP:]
        counts += np.bincount((triplets * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=BUCKETS)
    quarters = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > quarters).sum(1).reshape(-1, 4) @ np.array([64, 16, 4, 1])
    return bytes([min(255, round(8 * log(1 + len(data))))]).hex() + codes.astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 with the quartiles and the length between them."""
    one, other = (np.frombuffer(bytes.fromhex(d), np.uint8).astype(np.int64) for d in (a, b))
    quartiles = lambda d: (d[1:, None] >> np.array([6, 4, 2, 0])) & 3
    length = _LENGTH_WEIGHT * min(_LENGTH_STEPS, abs(int(one[0] - other[0])))
    apart = int(np.abs(quartiles(one) - quartiles(other)).sum()) + length
    return 1 - apart / (3 * BUCKETS + _LENGTH_WEIGHT * _LENGTH_STEPS)


def _compare(doc_id: int | None, text: str, own: str, after: str, next_: str) -> tuple:
    """A document's row: its digest against that of its edited text and of the next document."""
    cut = len(text) // 4
    edited = text[:len(text) - cut] + after[:cut]
    changed = digest(edited)
    return (doc_id, len(text), sha256(edited.encode("utf-8", "replace")).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, next_))


_COLUMNS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
            "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], names=list(columns))


def _edges_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition whose next document is in it, and one row with the first and last document."""
    columns = _COLUMNS | {"part": pa.int32(), "first_text": pa.string(), "last_text": pa.string()}
    first = last = None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            here = (doc_id, text, digest(text))
            if last:
                rows.append((*_compare(*last, *here[1:]), None, None, None))
            first, last = first or here, here
            if len(rows) == 1000:
                yield _batch(rows, columns)
                rows = []
        yield _batch(rows, columns)
    if last:
        part = TaskContext.get().partitionId()
        yield _batch([(last[0], None, None, None, None, None, None, part, first[1], last[1])], columns)


def _across_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            text, after = row["last_text"], row["after"]
            yield _batch([_compare(row["doc_id"], text, digest(text), after, digest(after))], _COLUMNS)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Digest every document, its edited text and the next document, and how alike they are.

    The edited text has the start of the next document, by ascending id, in
    place of its last quarter; the first document follows the last.  Documents
    are sorted once in ranges of ids.  The last of each range meets the first of
    the next in a table of one row per range.
    """
    order = ["doc_id", F.xxhash64("text")]
    ranges = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_edges_of_range, f"{_SCHEMA}, part int, first_text string, last_text string"))
    found = staged(ranges, "digests")
    edges = found.where("part is not null")
    by_part = Window.orderBy("part")
    start = edges.agg(F.min("part")).first()[0]
    follows = edges.select("part", F.coalesce(F.lead("part").over(by_part), F.lit(start)).alias("next_part"))
    firsts = edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("after"))
    across = (edges.select("part", "doc_id", "last_text").join(follows, "part").join(firsts, "next_part")
              .select("doc_id", "last_text", "after").mapInArrow(_across_ranges, _SCHEMA))
    return found.where("part is null").select(*_COLUMNS).unionByName(across)
