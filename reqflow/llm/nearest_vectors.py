"""The rows of an embedding table with the highest inner products, exactly.

Components become small whole numbers, the weights of the postings: one list per
component, of the vectors that have it.  Each query adds its own weights times the
postings of its components to one array of scores over a block of vectors.
Components that most vectors have are added together, as a matrix product; for the
others only the vectors on their list are touched.  The best of every block are cut
out by partition selection and merged.

Blocks have a bounded number of vectors, and queries pass them in a stream, so no
task holds more than one block.  Every query meets every vector; nothing is pruned.

Vectors that are null or hold null or non-finite components take no part, and nor do
rows without an id.  Of rows with the same id one stays.  A shorter vector counts as
having zeros at its end.  Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqflow.llm.texts import staged

TOP = 20
SCALE = 64
# Every so many ids is a query.
QUERY_STEP = 20
BLOCK_VECTORS = 100_000
LEAST_BLOCKS = 16
# Scores that a task holds at once.
HELD_SCORES = 4_000_000
# A component is added by its postings if fewer than this share of a block's vectors have it.
SPARSE = 0.05
_EXACT = {np.float32: 1 << 24, np.float64: 1 << 53}

NEAREST_VECTORS_SQL = f"""
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: floor({SCALE} * x::DOUBLE)::BIGINT) AS w FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_sum(list_transform(list_zip(q.w, c.w), lambda p: p[1] * p[2]))::BIGINT AS score
      FROM v q JOIN v c ON q.vec_id % {QUERY_STEP} = 0 AND q.vec_id <> c.vec_id)
QUALIFY rank <= {TOP}
"""


def whole_weights(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null if any of them is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """The lists as rows of a matrix, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    width = max(width, int(sizes.max(initial=0)))
    table = np.zeros((len(lists), width), np.int64)
    rows = np.repeat(np.arange(len(lists)), sizes)
    table[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return table


class Postings:
    """The vectors of one block, by component."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = np.argsort(ids)
        self.ids, weights = ids[order], weights[order].T
        self.most = int(np.abs(weights).max(initial=0))
        common = (weights != 0).mean(1) >= SPARSE if len(ids) else np.zeros(len(weights), bool)
        self.common, self.common_weights = np.flatnonzero(common), weights[common]
        self.rare = {i: (at := np.flatnonzero(weights[i]), weights[i, at]) for i in np.flatnonzero(~common)}

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """One row of scores per query, all exact."""
        size = min(queries.shape[1], len(self.common) + len(self.rare))
        reach = int(np.abs(queries).max(initial=0)) * self.most * max(1, size)
        kind = next((k for k, limit in _EXACT.items() if reach < limit), np.int64)
        if self.common_weights.dtype != kind:
            self.common_weights = self.common_weights.astype(kind)
        found = queries[:, self.common].astype(kind) @ self.common_weights
        for i, (at, weights) in self.rare.items():
            with_it = np.flatnonzero(queries[:, i])
            found[np.ix_(with_it, at)] += np.outer(queries[with_it, i], weights).astype(kind)
        return found

    def best(self, query_ids: np.ndarray, queries: np.ndarray, top: int) -> pa.RecordBatch:
        """Each query's ``top`` highest scores in this block, smaller ids first among equals."""
        scores = self.scores(queries)
        own = np.minimum(np.searchsorted(self.ids, query_ids), len(self.ids) - 1)
        allowed = np.ones(scores.shape, bool)
        mine = np.flatnonzero(self.ids[own] == query_ids)
        allowed[mine, own[mine]] = False
        low = -np.inf if scores.dtype != np.int64 else np.iinfo(np.int64).min
        scores = np.where(allowed, scores, low)
        top = min(top, len(self.ids))
        least = np.partition(scores, len(self.ids) - top, axis=1)[:, len(self.ids) - top, None]
        row, at = np.nonzero((scores >= least) & allowed)
        above = scores[row, at] > least[row, 0]
        room = top - np.bincount(row[above], minlength=len(queries))
        # Ties come in the order of their ids; the first ones fill the room that is left.
        ties = np.cumsum(~above)
        before = np.concatenate([[0], ties])[np.searchsorted(row, np.arange(len(queries)))]
        chosen = above | (ties - before[row] <= room[row])
        row, at = row[chosen], at[chosen]
        return pa.RecordBatch.from_pydict({"query_id": query_ids[row], "vec_id": self.ids[at], "score": scores[row, at].astype(np.int64)})


def _search(top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by block, in each the vectors before the queries."""
        block, held, postings = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
            ends = [*(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip([0, *ends], ends):
                part = batch.slice(start, end - start)
                if not len(part):
                    continue
                if int(keys[start]) // 2 != block:
                    block, held, postings = int(keys[start]) // 2, [], None
                if keys[start] % 2 == 0:
                    held.append(part)
                    continue
                if not held:
                    continue
                if postings is None:
                    vectors = pa.Table.from_batches(held).combine_chunks()
                    postings = Postings(vectors["vec_id"].to_numpy(), _matrix(vectors["weights"].combine_chunks()))
                    held = [part.slice(0, 0)]
                width = len(postings.common) + len(postings.rare)
                step = max(1, HELD_SCORES // len(postings.ids))
                for at in range(0, len(part), step):
                    queries = part.slice(at, step)
                    yield postings.best(queries.column("vec_id").to_numpy(), _matrix(queries.column("weights"), width)[:, :width], top)

    return run


def nearest_vectors(vectors: DataFrame, queries: Column, vector_col: str = "embedding", top: int = TOP, scale: int = SCALE,
                    block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """For every row of ``vectors`` where ``queries`` holds: the ``top`` other rows with the highest inner products.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    usable = (vectors.where("vec_id is not null")
              .select(F.col("vec_id").cast("long"), F.coalesce(queries, F.lit(False)).alias("is_query"),
                      whole_weights(F.col(vector_col), scale).alias("weights")).where("weights is not null"))
    rows = staged(usable.groupBy("vec_id").agg(F.min("weights").alias("weights"), F.max("is_query").alias("is_query")), "vector-weights")
    blocks = max(LEAST_BLOCKS, -(-rows.count() // block_vectors))
    asked = rows.where("is_query").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_query"),
                                          "vec_id", "weights")
    stored = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_query"), "vec_id", "weights")
    best = (stored.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "is_query")
            .mapInArrow(_search(top), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
