"""Removal of lines that many documents share.

A line's key is the line without surrounding white space, in lower case.  Keys
of some length that occur in several documents are dropped everywhere but in
the document with the largest id that has them.

The distinct keys to drop are kept as hashes in shards.  Each shard is a
minimal perfect hash with compact arrays of fingerprints, document counts and
the largest ids, stored in the shared work folder.  Documents look up their line
hashes in these arrays.  The hashes travel to the shards, not the shards to the
documents, so the work grows in proportion to the text, and a task holds a few
shards however many keys there are.

Null and empty texts are one empty line.  Rows count as documents, so a
repeated row adds to a key's count; rows that share the largest id all keep the
line.  A null id counts as smaller than all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.llm.texts import free_name, map_text, staged, text_bytes
from reqflow.session import work_folder
from reqflow.sources.landing import open_file_system

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARD_KEYS = 1 << 18
_SPACE = b" \t\n\x0b\x0c\r"
_NO_ID = -(1 << 63)
_LEVELS = 40


def line_keys(text: bytes) -> list[int]:
    """A 64-bit key per line; zero for lines too short to be dropped."""
    from xxhash import xxh3_64_intdigest

    keys = []
    for line in text.split(b"\n"):
        key = line.strip(_SPACE)
        long_enough = len(key) >= MIN_CHARS and (key.isascii() or len(key.decode("utf-8", "replace")) >= MIN_CHARS)
        keys.append(xxh3_64_intdigest(key.lower()) or 1 if long_enough else 0)
    return keys


def _spread(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
    """A slot for each key, different on every level."""
    mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(slots)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Minimal perfect hash of distinct keys: per level, which slots hold exactly one key.

    Keys that collide on a level go on to the next one.
    """
    levels: list[np.ndarray] = []
    while len(keys):
        if len(levels) == _LEVELS:
            raise ValueError("keys are not distinct")
        slots = _spread(keys, len(levels), 2 * len(keys))
        alone = np.bincount(slots, minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[slots]]
    return levels


def positions(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The place of each key, from 0; keys outside the hashed set get any place or -1."""
    found = np.full(len(keys), -1, np.int64)
    open_, before = np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        slots = _spread(keys[open_], level, len(alone))
        hit = alone[slots]
        found[open_[hit]] = before + np.cumsum(alone)[slots[hit]] - 1
        before += int(alone.sum())
        open_ = open_[~hit]
    return found


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["line"].to_numpy(np.int64).view(np.uint64)
    levels = perfect_hash(keys)
    place = np.argsort(positions(levels, keys))
    arrays = {"fingerprints": keys.view(np.int64), "documents": rows["documents"].clip(upper=255).to_numpy(np.uint8),
              "largest": rows["largest"].to_numpy(np.int64)}
    return pd.DataFrame({
        "shard": [int(rows["shard"].iloc[0])],
        "sizes": [np.array([len(x) for x in levels], np.int64).tobytes()],
        "slots": [np.packbits(np.concatenate(levels)).tobytes()],
        **{name: [np.ascontiguousarray(values[place]).tobytes()] for name, values in arrays.items()}})


@lru_cache(maxsize=8)
def _load_shard(folder: str, shard: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray] | None:
    """The arrays of a shard, or nothing if no key fell into it."""
    import pyarrow.dataset as ds

    files, base = open_file_system(folder)
    path = f"{base}/shard={shard}"
    if files.get_file_info(path).type == FileType.NotFound:
        return None
    table = ds.dataset(path, filesystem=files, format="parquet").to_table()
    row = {name: table[name][0].as_py() for name in table.column_names}
    sizes = np.frombuffer(row["sizes"], np.int64)
    slots = np.unpackbits(np.frombuffer(row["slots"], np.uint8), count=int(sizes.sum())).astype(bool)
    return (np.split(slots, np.cumsum(sizes)[:-1]), np.frombuffer(row["fingerprints"], np.uint64),
            np.frombuffer(row["documents"], np.uint8), np.frombuffer(row["largest"], np.int64))


def _document_lines(docs: DataFrame) -> DataFrame:
    """The different line keys of each row, with its id."""

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [set(line_keys(text)) - {0} for text in text_bytes(batch)]
        counts = [len(k) for k in own]
        flat = np.fromiter((k for line in own for k in line), np.uint64, sum(counts))
        return pa.RecordBatch.from_pydict({
            "owner": pa.array(np.repeat(np.array(batch.column("owner"), np.int64), counts)),
            "line": pa.array(flat.view(np.int64))})

    return map_text(docs.select(_owner().alias("owner"), "text"), keys, "owner long, line long")


def _owner():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))


class LineIndex:
    """The keys that documents drop, in shards under ``folder``."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards

    @classmethod
    def build(cls, lines: DataFrame) -> LineIndex:
        shared = staged(lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("owner").alias("largest"))
                        .where(F.col("documents") >= MIN_DOCUMENTS), "shared-lines")
        shards = -(-shared.count() // SHARD_KEYS)
        folder = work_folder(lines.sparkSession, "line-index")
        if shards:
            (shared.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int")).groupBy("shard")
             .applyInPandas(_build_shard, "shard int, sizes binary, slots binary, fingerprints binary, "
                                          "documents binary, largest binary")
             .write.partitionBy("shard").parquet(folder))
        return cls(folder, shards)

    def drops(self, shard: int, keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Whether each line of a shard, given by its key and document, is to be dropped."""
        arrays = _load_shard(self.folder, shard)
        if arrays is None:
            return np.zeros(len(keys), bool)
        levels, fingerprints, documents, largest = arrays
        at = positions(levels, keys)
        return (at >= 0) & (fingerprints[at] == keys) & (documents[at] >= MIN_DOCUMENTS) & (largest[at] != owners)

    def look_up(self, lines: DataFrame) -> DataFrame:
        """Those of ``lines`` that are to be dropped.

        Lines are dealt in equal ranges of shard and document: a task reads the
        few shards of its range, and a shard with a very common line is read by
        several tasks.
        """

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard_of, owners, lines = (np.array(batch.column(c)) for c in ("shard", "owner", "line"))
                gone = np.zeros(len(lines), bool)
                for shard in np.unique(shard_of):
                    here = shard_of == shard
                    gone[here] = self.drops(int(shard), lines[here].view(np.uint64), owners[here])
                yield batch.select(["owner", "line"]).filter(pa.array(gone))

        return (lines.withColumn("shard", F.pmod("line", F.lit(max(self.shards, 1))).cast("int"))
                .repartitionByRange("shard", "owner").sortWithinPartitions("shard")
                .mapInArrow(probe, "owner long, line long"))


def _with_dropped_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the keys that each document drops as a further column; null where it drops none."""
    lines = staged(_document_lines(docs), "document-lines")
    index = LineIndex.build(lines)
    if not index.shards:
        return docs.withColumn(name, F.lit(None).cast("array<long>"))
    owner = free_name(docs, "owner")
    dropped = index.look_up(lines).groupBy(F.col("owner").alias(owner)).agg(F.collect_set("line").alias(name))
    return docs.withColumn(owner, _owner()).join(dropped.hint("shuffle_hash"), owner, "left").drop(owner)


def _clean(text: bytes, dropped: list[int] | None) -> tuple[int, bytes]:
    """The number of dropped lines and the text that stays."""
    if not dropped:
        return 0, text
    gone = set(np.array(dropped, np.int64).view(np.uint64).tolist())
    lines = text.split(b"\n")
    kept = [line for line, key in zip(lines, line_keys(text)) if key not in gone]
    return len(lines) - len(kept), b"\n".join(kept)


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: number of lines, number dropped and the SHA-256 of the text that stays."""
    from hashlib import sha256

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch)
        cleaned = [_clean(*row) for row in zip(texts, batch.column("dropped").to_pylist())]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_lines": pa.array([t.count(b"\n") + 1 for t in texts], pa.int64()),
            "n_dropped": pa.array([n for n, _ in cleaned], pa.int64()),
            "kept_sha256": pa.array([sha256(kept).hexdigest() for _, kept in cleaned], pa.string())})

    return map_text(_with_dropped_keys(docs.select(F.col("doc_id").cast("long"), "text"), "dropped"), report,
                    "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents with shared lines removed from ``text``; ``n_chars``, if there, gives the new length.

    Documents without dropped lines stay exactly as they are.
    """
    dropped = free_name(docs, "dropped")

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        cleaned = [_clean(*row) for row in zip(text_bytes(batch), batch.column(dropped).to_pylist())]
        batch = batch.drop_columns([dropped])
        for name in {"text", "n_chars"} & set(batch.schema.names):
            at = batch.schema.get_field_index(name)
            new = [(text.decode("utf-8", "replace") if name == "text" else len(text.decode("utf-8", "replace"))) if n else old
                   for (n, text), old in zip(cleaned, batch.column(at).to_pylist())]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))
        return batch

    return map_text(_with_dropped_keys(docs, dropped), clean, docs.schema)
