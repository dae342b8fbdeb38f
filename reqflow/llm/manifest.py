"""A Merkle tree over documents, with a proof for each of them.

The documents of a language, by ascending id, are the leaves of a tree; the roots of
the languages are the leaves of one more tree, whose root stands for the whole data set.
Two neighbours become the hash of their digests, one left over becomes its own hash.

Leaves are appended one after the other.  Each open subtree keeps the siblings that its
leaves have met so far, their partial witnesses; when its sibling is complete, both
become one subtree and all their witnesses grow by one digest.  Runs of 4,096
leaves are appended in separate tasks.  The roots of the runs are appended in the same
way, and what they meet completes the witnesses of their leaves.

Digests are lower-case hex texts.  Null values have their own mark in a leaf, so a null
differs from an empty text.  A null language is a language of its own, before all others.
Rows with equal ids, or without one, are ordered by their hash.  An empty table has no tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqflow.llm.texts import staged
from reqflow.operators.ids import materialize_sorted, number_sorted

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Leaves that one task appends are 2 to this power.
RUN_LEVELS = 12


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values: dict[str, Column] | None = None) -> Column:
    """The hash of a document's fields, each with its length in bytes; ``values`` replaces some of them."""
    fields = [(values or {}).get(name, F.col(name)).cast("string") for name in LEAF_FIELDS]
    marked = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*marked), 256)


def append_leaves(leaves: list[str], levels: int | None = None) -> tuple[str, list[list[str | None]]]:
    """The root over ``leaves`` and each leaf's witness: its sibling on every level, null where it has none.

    The tree ends when one node remains or, with ``levels``, on that level.
    """
    if levels is None:
        levels = (len(leaves) - 1).bit_length()
    witnesses: list[list[str | None]] = [[] for _ in leaves]
    open_trees: list[tuple[int, str, int]] = []  # level, root and first leaf, the largest first

    def join_last(end: int) -> None:
        (level, left, first), (_, right, middle) = open_trees[-2:]
        for i in range(first, middle):
            witnesses[i].append(right)
        for i in range(middle, end):
            witnesses[i].append(left)
        open_trees[-2:] = [(level + 1, digest(left, right), first)]

    for i, node in enumerate(leaves):
        open_trees.append((0, node, i))
        while len(open_trees) > 1 and open_trees[-1][0] == open_trees[-2][0]:
            join_last(i + 1)
    while open_trees[-1][0] < levels:
        level, node, first = open_trees[-1]
        if len(open_trees) > 1 and open_trees[-2][0] == level:
            join_last(len(leaves))
            continue
        for i in range(first, len(leaves)):
            witnesses[i].append(None)
        open_trees[-1] = (level + 1, digest(node), first)
    return open_trees[0][1], witnesses


def fold(node: str, place: int, witness: list[str | None]) -> str:
    """The root that follows from a leaf, its place and its witness."""
    for level, sibling in enumerate(witness):
        if sibling is None:
            node = digest(node)
        else:
            node = digest(sibling, node) if place >> level & 1 else digest(node, sibling)
    return node


def _append_run(levels: int):
    def append(run: pa.Table) -> pa.Table:
        run = run.sort_by("place")
        several = run["size"][0].as_py() > 1 << levels
        root, witnesses = append_leaves(run["node"].to_pylist(), levels if several else None)
        return (run.append_column("witness", pa.array(witnesses, pa.list_(pa.string())))
                .append_column("root", pa.array([root] * len(run), pa.string())))

    return append


def witnesses(leaves: DataFrame, levels: int = RUN_LEVELS) -> DataFrame:
    """``leaves`` with the ``witness`` of each and the ``root`` of its tree.

    ``leaves`` has ``tree``, ``place`` (from 0 without gaps), ``node``, ``size``, the
    number of leaves in the tree, and any further columns.
    """
    runs = leaves.withColumn("run", F.shiftright("place", levels))
    schema = T.StructType([*runs.schema.fields]).add("witness", T.ArrayType(T.StringType())).add("root", T.StringType())
    found = staged(runs.groupBy("tree", "run").applyInArrow(_append_run(levels), schema), "witnesses")
    roots = found.where(F.col("place") == F.shiftleft("run", levels)).select("tree", F.col("run").alias("place"), F.col("root").alias("node"))
    sizes = roots.groupBy("tree").agg(F.count("*").alias("size"))
    higher = staged(roots.join(sizes.where("size > 1"), "tree"), "run-roots")
    if higher.isEmpty():
        return found.drop("run")
    above = witnesses(higher, levels).select("tree", F.col("place").alias("run"), F.col("witness").alias("more"), F.col("root").alias("top"))
    return (found.join(above, ["tree", "run"], "left")
            .withColumns({"witness": F.concat("witness", F.coalesce("more", F.array().cast("array<string>"))),
                          "root": F.coalesce("top", "root")}).drop("run", "more", "top"))


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        proofs, roots = [], []
        for node, place, own, number, above in zip(*(batch.column(c).to_pylist() for c in ("received", "place", "witness", "tree", "above"))):
            proofs.append(digest(*(s for s in own + above if s is not None)))
            roots.append(fold(fold(node, place, own), number, above))
        keep = ["doc_id", "leaf", "subroot", "root"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                                         [*keep, "proof_sha256", "folded_root"])


def verify_documents(docs: DataFrame, received: Column | None = None, levels: int = RUN_LEVELS) -> DataFrame:
    """Check each document, as it was ``received``, against the tree over ``docs``.

    ``received`` is the leaf of the copy to check, by default the document itself.
    Returns ``doc_id``, ``leaf``, ``subroot`` (of the language), ``root``, ``proof_sha256``,
    the hash of the witness, ``folded_root``, which follows from the copy, and ``verified``.
    """
    hashed = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), leaf().alias("leaf"),
                         (leaf() if received is None else received).alias("received"))
    ordered = staged(number_sorted(materialize_sorted(hashed, ["lang", "doc_id", "leaf"]), "number", 0), "manifest-leaves")
    trees = ordered.groupBy("lang").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = staged(number_sorted(materialize_sorted(trees, ["lang"]), "tree", 0), "manifest-trees")
    leaves = ordered.join(trees, ordered["lang"].eqNullSafe(trees["lang"])).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), F.col("leaf").alias("node"), "size", "doc_id", "received")
    found = witnesses(leaves, levels)
    subroots = staged(found.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                                      F.col("root").alias("node")), "subroots")
    above = witnesses(subroots.withColumn("size", F.lit(subroots.count()).cast("long")), levels).select(
        F.col("place").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top"))
    placed = found.join(above, "tree").select(
        "doc_id", F.col("node").alias("leaf"), "received", "tree", "place", "witness", "above", F.col("root").alias("subroot"),
        F.col("top").alias("root"))
    checked = placed.mapInArrow(_check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
