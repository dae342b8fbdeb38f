"""Interleaving of sources at target weights.

Each source's documents are dealt into blocks of about equal size by a hash.
The blocks are then scheduled like tasks with proportional shares: the n-th
block of a source may start no earlier than slot n / weight, and must be placed
before slot (n + 1) / weight.  Among the blocks that may start, the one with
the earliest deadline gets the next slot.  At every point of the mix, each
source is then less than one block away from its target share.

The slots are worked out in rounds, each in a task of its own.  What a source
has been given by the start of a round carries over from the rounds before, so
shares hold over the whole mix and small sources skip rounds.  The mix runs until
every source has been used whole; sources with more than their natural share
start over, and ``epoch`` counts their passes.  Nothing is left out.  A source of
less than a block doesn't prolong the mix: it gets its turn before the others end.

A null source is a source of its own.  Null and empty texts have size 0 and are
dealt like any other.  Identical rows land in the same block.  An empty table
gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.llm.texts import free_name, n_code_points, staged
from reqflow.session import bounded_broadcast

BLOCK_CHARS = 100_000
# Blocks grow with the corpus where there would be more than so many.
MAX_BLOCKS = 1_000_000
# A round has at least so many slots, and more where the mix would otherwise take over MAX_ROUNDS.
ROUND_SLOTS = 1_000
MAX_ROUNDS = 1_000
# Weights are whole multiples of one part in so many.
WEIGHT_PARTS = 1 << 31
# Exponent on the sources' natural shares: 1 keeps them, 0 makes all sources equal.
TEMPER = 0.8
# Blocks in the schedule up to which it is sent to every task; each is a row of four numbers.
BROADCAST_BLOCKS = 1_000_000


def whole_weights(weights: list[float]) -> list[int]:
    """The weights as whole numbers that add up to about ``WEIGHT_PARTS``."""
    total = sum(weights)
    return [max(1, round(WEIGHT_PARTS * w / total)) for w in weights]


def round_starts(weights: list[int], rounds: int, slots: int) -> Iterator[np.ndarray]:
    """How many blocks of each source come before each round, as :func:`schedule_round` places them.

    Blocks with a deadline in the round are all placed in it.  The slots they
    leave idle go to blocks with later deadlines, the earliest first.
    """
    weight, total = np.array(weights, np.int64), sum(weights)
    placed = np.zeros(len(weights), np.int64)
    for first in range(0, rounds * slots, slots):
        yield placed
        end = first + slots
        due = np.maximum(placed, end * weight // total)
        source = np.repeat(np.arange(len(weight)), due - placed)
        number = np.arange(len(source)) - np.repeat(np.cumsum(due - placed) - due, due - placed)
        start = np.sort(np.maximum(first, number * total // weight[source]))
        order = np.arange(len(start))
        busy = np.maximum.accumulate(start - order) + order
        later = np.flatnonzero(due < -(-end * weight // total))
        waiting = sorted(zip((due[later] * total // weight[later]).tolist(),
                             (-(-(due[later] + 1) * total // weight[later])).tolist(), later.tolist()), reverse=True)
        ready: list[tuple[int, int]] = []
        placed = due.copy()
        for slot in np.setdiff1d(np.arange(first, end), busy).tolist():
            while waiting and waiting[-1][0] <= slot:
                heappush(ready, waiting.pop()[1:])
            placed[heappop(ready)[1]] += 1


def schedule_round(weights: list[int], placed: list[int], first: int, slots: int) -> list[tuple[int, int, int]]:
    """Rows (source, block number, slot) of the round from slot ``first`` on, by earliest deadline first."""
    total = sum(weights)
    waiting = [(n * total // w, source, n) for source, (w, n) in enumerate(zip(weights, placed))]
    heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    rows = []
    for slot in range(first, first + slots):
        while waiting and waiting[0][0] <= slot:
            _, source, n = heappop(waiting)
            heappush(ready, (-(-(n + 1) * total // weights[source]), source, n))
        _, source, n = heappop(ready)
        rows.append((source, n, slot))
        heappush(waiting, ((n + 1) * total // weights[source], source, n + 1))
    return rows


def source_plan(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_chars: int = BLOCK_CHARS,
                temper: float = TEMPER) -> list[tuple[str | None, int, int]]:
    """Per source: its name, how many blocks it has, and its weight as a whole number."""
    sizes = {r["source"]: r["chars"] for r in docs.groupBy("source").agg(F.sum(n_code_points()).alias("chars"))
             .orderBy("source").collect()}
    if not sizes:
        return []
    if weights is None:
        weights = {source: max(1, chars) ** temper for source, chars in sizes.items()}
    elif missing := [source for source in sizes if not weights.get(source, 0) > 0]:
        raise ValueError(f"sources without a positive weight: {missing}")
    block_chars = max(block_chars, sum(sizes.values()) // MAX_BLOCKS)
    blocks = {source: max(1, round(chars / block_chars)) for source, chars in sizes.items()}
    # The mix lasts until the source with the least weight per block has been used; smaller sources come in before that.
    full = {source for source, chars in sizes.items() if chars >= min(block_chars, max(sizes.values()))}
    least = min(weights[source] / blocks[source] for source in full)
    whole = whole_weights([weights[source] if source in full else max(weights[source], least) for source in sizes])
    return [(source, blocks[source], w) for source, w in zip(sizes, whole)]


def block_slots(plan: DataFrame, blocks: list[int], weights: list[int]) -> DataFrame:
    """The whole mix, one row per slot: ``number`` of the source in ``plan``, ``block``, ``epoch`` and ``slot``."""
    total = sum(weights)
    end = max((-(-b * total // w) for b, w in zip(blocks, weights)), default=0)
    slots = max(ROUND_SLOTS, -(-end // MAX_ROUNDS))
    rounds = -(-end // slots)

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, placed in zip(*(c.to_pylist() for c in batch.columns)):
                rows = schedule_round(weights, np.frombuffer(placed, np.int64).tolist(), first, slots)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["number", "nth", "slot"])

    starts = [(i * slots, bytearray(placed.tobytes())) for i, placed in enumerate(round_starts(weights, rounds, slots))]
    placed = staged(plan.sparkSession.createDataFrame(starts, "first long, placed binary").repartition(max(1, min(rounds, 200)))
                    .mapInArrow(schedule, "number long, nth long, slot long"), "mix-schedule")
    placed = placed.join(F.broadcast(plan.select("number", "blocks")), "number")
    last = placed.where("nth = blocks - 1").agg(F.max("slot")).first()[0]
    return placed.where(F.col("slot") <= F.lit(last)).selectExpr(
        "number", "nth % blocks as block", "nth div blocks as epoch", "slot")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                block_chars: int = BLOCK_CHARS, temper: float = TEMPER, names: tuple[str, str, str] = ("block", "epoch", "slot")
                ) -> DataFrame:
    """Add each document's ``block``, ``epoch`` and ``slot`` in the mix; a document has one row per pass over its source.

    Without ``weights`` the sources get their natural shares to the power of ``temper``, scaled to one.
    """
    block, epoch, slot = names
    sources = source_plan(docs, weights, block_chars, temper)
    plan = docs.sparkSession.createDataFrame([(i, source, blocks) for i, (source, blocks, _) in enumerate(sources)],
                                             "number long, mix_source string, blocks long")
    mix = block_slots(plan, [s[1] for s in sources], [s[2] for s in sources])
    plan = plan.select(F.struct("*").alias(plan_name := free_name(docs, "mix_plan")))
    mix = mix.select(F.struct("*").alias(mix_name := free_name(docs, "mix_place")))
    of, at = (lambda field: F.col(plan_name)[field]), (lambda field: F.col(mix_name)[field])
    whole_row = F.xxhash64(F.lit(1), "doc_id", "text")
    return (docs.join(F.broadcast(plan), F.col("source").cast("string").eqNullSafe(of("mix_source")))
            .withColumn(block, F.pmod(whole_row, of("blocks")))
            .join(bounded_broadcast(mix, BROADCAST_BLOCKS), (of("number") == at("number")) & (F.col(block) == at("block")))
            .withColumn(epoch, at("epoch")).withColumn(slot, at("slot")).drop(plan_name, mix_name))


def mixing_order(docs: DataFrame) -> DataFrame:
    """Where each document stands in the mix: ``doc_id``, ``source``, ``block``, ``epoch`` and ``slot``."""
    return mix_sources(docs.select("doc_id", "source", "text")).drop("text")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents in the order of the mix, with their columns; repeated passes repeat their rows."""
    names = tuple(free_name(docs, n) for n in ("mix_block", "mix_epoch", "mix_slot"))
    slot = names[2]
    return mix_sources(docs, names=names).repartitionByRange(slot, "doc_id").sortWithinPartitions(slot, "doc_id").drop(*names)
