"""Packing of tokenised documents into sequences of fixed capacity.

Documents end with a separator id.  Longer ones than a sequence are cut into
full pieces and a rest; all others stay whole.  How many pieces have each
length is a table of at most ``capacity`` rows, and the plan is made on it
alone.  Lengths above a third of the capacity come first: at most two fit in a
sequence, so each is matched with the largest partner that fits.  Shorter
lengths then fill the gaps, the tightest first, and open new sequences when
none is left.  Equal sequences are planned together, so the plan stays small
for any number of documents.  Pieces are numbered in order of length and find
their place from that number.

With an order column, pieces of equal length are used in that order, and
sequences are numbered by the first piece in them, so they follow the order as
far as the lengths allow.

Null and empty texts are a single separator id.  Repeated rows are packed as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.llm.pieces import text_ids
from reqflow.llm.texts import map_text, staged
from reqflow.operators.ids import assign_ids

CAPACITY = 2048
SEPARATOR = 0


@dataclass
class Sequences:
    """``count`` sequences with the same content: (length, how many) in order, and the room left in each."""

    count: int
    room: int
    content: list[tuple[int, int]] = field(default_factory=list)

    def add(self, count: int, length: int, times: int = 1) -> Sequences:
        return Sequences(count, self.room - length * times, [*self.content, (length, times)])


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Sequences]:
    """Pack ``counts`` pieces per length into few sequences: match the large ones, best-fit the small ones."""
    left = {length: n for length, n in counts.items() if n}
    by_room: list[list[Sequences]] = [[] for _ in range(capacity + 1)]

    def put(sequences: Sequences) -> None:
        if sequences.count:
            by_room[sequences.room].append(sequences)

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= min(length, capacity - length) and left[p] > (p == length)), None)
            if partner is None:
                put(Sequences(left[length], capacity).add(left[length], length))
                left[length] = 0
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            put(Sequences(pairs, capacity).add(pairs, length).add(pairs, partner))
            left[length] -= pairs
            left[partner] -= pairs
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        open_ = left[length]
        room = length
        while open_ and room <= capacity:
            if room == capacity:
                by_room[room] = [Sequences(open_, capacity)]
            if not by_room[room]:
                room += 1
                continue
            target = by_room[room].pop()
            times = room // length
            full = min(target.count, open_ // times)
            rest = open_ - full * times if full < target.count and open_ - full * times < times else 0
            put(target.add(full, length, times) if full else Sequences(0, 0))
            put(target.add(1, length, rest) if rest else Sequences(0, 0))
            if unused := target.count - full - bool(rest):
                if target.content:
                    put(Sequences(unused, target.room, target.content))
            open_ -= full * times + rest
        by_room[capacity] = []
    return [s for held in by_room for s in held]


def _places(counts: dict[int, int], plan: list[Sequences]) -> np.ndarray:
    """Rows (first piece number, pieces per sequence, first sequence, place, length), sorted by piece number."""
    next_piece, total = {}, 0
    for length in sorted(counts):
        next_piece[length] = total
        total += counts[length]
    rows, sequence = [], 0
    for same in plan:
        place = 0
        for length, times in same.content:
            rows.append((next_piece[length], times, sequence, place, length))
            next_piece[length] += same.count * times
            place += length * times
        sequence += same.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False,
                    order: str | None = None) -> DataFrame:
    """Cut every document's ids and closing separator into pieces of at most ``capacity`` ids; ``order`` is a column to keep."""
    kept = [order] if order else []

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids, rows, parts, origins = batch.column("doc_id").to_pylist(), [], [], []
        for row, (doc_id, ids) in enumerate(zip(doc_ids, text_ids(batch.column("text"), tokenizer_path))):
            ids = np.append(ids, np.uint32(SEPARATOR)).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start:start + capacity]
                rows.append((doc_id, piece, start, len(part), crc32(part.tobytes())))
                parts.append(part)
                origins.append(row)
        columns = list(zip(*rows)) or [[]] * 5
        out = {name: pa.array(values, kind) for name, values, kind in zip(
            ("doc_id", "piece", "start", "length", "ids_crc32"), columns,
            (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))}
        if keep_ids:
            out["ids"] = pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))
        for name in kept:
            out[name] = batch.column(name).take(pa.array(origins, pa.int64()))
        return pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    schema += "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in kept)
    return map_text(docs.select(F.col("doc_id").cast("long"), "text", *kept), cut, schema)


def _numbered_by(placed: DataFrame, order: str) -> DataFrame:
    """Number the sequences by the first value of ``order`` in them, and drop that column."""
    firsts = placed.groupBy("sequence_id").agg(F.min(order).alias("first"))
    ranks = assign_ids(firsts, ["first", "sequence_id"], "rank", start=0).select("sequence_id", "rank")
    return placed.join(ranks, "sequence_id").withColumn("sequence_id", F.col("rank")).select(
        [c for c in placed.columns if c != order])


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length`` up to ``capacity``, and more).

    The column ``order`` of ``pieces``, if given, is used up.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(counts, plan_sequences(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy(zero_copy_only=False)
            first, times, sequence, offset, length = places[np.searchsorted(places[:, 0], number, "right") - 1].T
            columns = {n: batch.column(n) for n in batch.schema.names if n != "number"}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": sequence + (number - first) // times, "offset": offset + (number - first) % times * length})

    numbered = assign_ids(pieces, ["length", *([order] if order else []), "doc_id", "piece"], "number", start=0)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed = numbered.mapInArrow(place, f"{fields}, sequence_id long, offset long")
    return _numbered_by(placed, order) if order else placed


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, order: str | None = None) -> DataFrame:
    """Where every piece of every document lies: its sequence and offset, with a checksum of its ids."""
    return pack(staged(document_pieces(docs, tokenizer_path, capacity, order=order), "pieces"), capacity, order)


def packed_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and the ``doc_ids`` in them, in order."""
    placed = pack(staged(document_pieces(docs, tokenizer_path, capacity, keep_ids=True), "pieces"), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")))
