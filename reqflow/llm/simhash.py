"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint holds, for each of 64 bits, whether over half of its
shingle hashes have the bit set.  Two documents are linked when their
fingerprints differ in at most two bits; documents connected by links form a
group.

Fingerprints are cut into 16 segments of four bits and mapped to the segments'
bit counts.  The Manhattan distance of two such points is never above the
number of differing bits.  So two fingerprints can only be linked if some grid
point lies within one step of both, and a join on grid points finds the possible
partners.  The exact check follows inside each shared grid point: linked
fingerprints have a 64-bit value there that is within one bit of both, and all
that have one in common are linked to each other.  One value has at most 65
fingerprints around it, so no step writes out the pairs of a large group.

Null and empty texts have fingerprint zero and are linked like any other.
Copies share one fingerprint and collapse before any join.  A null id is never
the smallest id of a group unless the group has no other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow.llm.components import components
from reqflow.llm.texts import free_name, map_text, staged, text_bytes

SHINGLE_WORDS = 3
SEED = 42
_BLOCK = 1 << 16
_SEGMENTS = range(0, 64, 4)
_LOWEST = 0x1111111111111111  # the lowest bit of every segment


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles, as a signed 64-bit number."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = ([b" ".join(words)] if len(words) < shingle_words
                else list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(shingles), _BLOCK):
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles[start:start + _BLOCK]], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles), bitorder="little").view(np.int64)[0])


def _segment_counts(bits: Column) -> Column:
    """The bit count of every four-bit segment, each in its own four bits."""
    return sum((F.shiftrightunsigned(bits, i).bitwiseAND(F.lit(_LOWEST)) for i in range(1, 4)), bits.bitwiseAND(F.lit(_LOWEST)))


def _grid_points(bits: Column, point: Column) -> Column:
    """A fingerprint's grid point and those one step away, each with the bits that lead there when one is flipped."""
    place = lambda at, flips: F.struct(at.alias("point"), flips.alias("flips"))
    steps = [place(point, F.lit(0).cast("long"))]
    for shift in _SEGMENTS:
        segment, step = F.shiftleft(F.lit(15).cast("long"), shift), F.shiftleft(F.lit(1).cast("long"), shift)
        clear, set_ = F.bitwise_not(bits).bitwiseAND(segment), bits.bitwiseAND(segment)
        steps += [F.when(clear != 0, place(point + step, clear)), F.when(set_ != 0, place(point - step, set_))]
    return F.array_compact(F.array(*steps))


def _flipped(bits: Column, flips: Column) -> Column:
    """``bits`` with each bit of ``flips``, all in one segment, flipped alone; without ``flips`` just ``bits``."""
    one_each = F.filter(F.array(*[F.shiftleft(F.lit(_LOWEST), i).bitwiseAND(flips) for i in range(4)]), lambda bit: bit != 0)
    return F.when(flips == 0, F.array(bits)).otherwise(F.transform(one_each, lambda bit: bits.bitwiseXOR(bit)))


def links(prints: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints ``bits`` at most two bits apart."""
    grid = (prints.select("bits", F.explode(_grid_points(F.col("bits"), _segment_counts(F.col("bits")))).alias("at"))
            .select("bits", "at.point", "at.flips"))
    shared = grid.groupBy("point").count().where("count > 1").select("point")
    around = (grid.join(shared, "point", "left_semi")
              .select("bits", F.explode(_flipped(F.col("bits"), F.col("flips"))).alias("middle"))
              .groupBy("middle").agg(F.collect_set("bits").alias("near")).where(F.size("near") > 1))
    return (around.select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
            .where("a <> b").distinct())


def _leads(prints: DataFrame) -> DataFrame:
    """Per distinct fingerprint ``bits``: the first document of its group, as ``lead``."""
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    own = staged(prints.groupBy("bits").agg(F.min(first).alias("lead")), "fingerprints")
    groups = components(links(own))
    grouped = own.join(groups, own["bits"] == groups["node"])
    leads = staged(grouped.groupBy("label").agg(F.min("lead").alias("group_lead")), "group-leads")
    found = groups.join(leads, "label").select(F.col("node").alias("bits"), "group_lead")
    return staged(own.join(found, "bits", "left").select("bits", F.coalesce("group_lead", "lead").alias("lead")),
                  "fingerprint-leads")


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "row": batch.column("row"), "doc_id": batch.column("doc_id"),
            "bits": pa.array([fingerprint(t, shingle_words) for t in text_bytes(batch)], pa.int64())})

    return map_text(docs, measure, "row long, doc_id long, bits long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` in hex, and ``component_id``, the smallest id in its group."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    prints = staged(_fingerprints(numbered, shingle_words), "document-fingerprints")
    return (prints.join(_leads(prints), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    F.col("lead.doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The first document of every group, with all its columns."""
    row = free_name(docs, "row")
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    narrow = numbered.select(F.col(row).alias("row"), F.col("doc_id").cast("long"), "text")
    leads = _leads(staged(_fingerprints(narrow, shingle_words), "document-fingerprints"))
    kept = leads.select(F.col("lead.row").alias(row)).distinct()
    return numbered.join(kept, row, "left_semi").drop(row)
