"""Quality rules with an isolation forest over the rule statistics.

Fixed rules reject texts that are too short or mostly repeat themselves.  The
other documents are judged by an isolation forest: trees of random splits over
the documents' rule statistics, in which unusual documents reach a leaf after
few splits.  The path length below which a document is rejected is calibrated
on labelled rows.

Null or empty texts have no words and fail the fixed rules.  Repeated rows are
judged alike.  Without labelled rows of both classes only the fixed rules
reject.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.llm.texts import map_text, text_bytes

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
# Labelled rows that fit the forest and its threshold; the scan for them covers all documents.
FIT_ROWS = 20_000
TREES = 200
TREE_ROWS = 256
# Share of the good labelled documents that the threshold may reject.
MAX_GOOD_REJECTED = 0.002

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PUNCTUATION = b"!?.,;:"
_UPPER = bytes(range(65, 91))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words inside runs of ``window`` words that occur at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * _MULTIPLIER + codes[i:i + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The base counts of one text, and the ratios that the forest splits on."""
    words = text.split()
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    n = max(1, len(words))
    count = lambda chars_: len(joined) - len(joined.translate(None, chars_))
    ratios = [min(1.0, symbols / n), min(1.0, count(_PUNCTUATION) / n), count(_UPPER) / max(1, chars), min(20.0, chars / n),
              duplicates / max(1, len(lines)), sum(map(eq, words, words[1:])) / n]
    return [len(words), chars, symbols, duplicates, repeated], ratios


def base_failed(base: np.ndarray) -> np.ndarray:
    """Rows of base counts that the fixed rules reject."""
    words, repeated = base[:, 0], base[:, 4]
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def _expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Trees as flat arrays: split column (-1 at a leaf), split value, left child (right is next to it), path length."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    threshold: float = 0.0

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS,
            seed: int = 7) -> IsolationForest:
        """Grow trees over samples of ``rows``, splitting the box from ``low`` to ``high``.

        Splits fall anywhere in a node's box, not only between its rows, so
        regions that no row of the sample comes near end after few splits.
        """
        rng = np.random.default_rng(seed)
        return cls([cls._grow(rows[rng.permutation(len(rows))[:tree_rows]], low, high, rng) for _ in range(trees)])

    @staticmethod
    def _grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray, rng: np.random.Generator) -> tuple:
        limit = 2 * int(np.ceil(np.log2(max(2, len(rows)))))
        columns = np.flatnonzero(high > low)
        nodes, todo = [[-1, 0.0, 0, 0.0]], [(0, rows, low, high, 0)]
        while todo:
            at, held, low, high, depth = todo.pop()
            if depth >= limit or len(held) < 2 or not len(columns):
                nodes[at][3] = depth + _expected_path(len(held))
                continue
            column = int(rng.choice(columns))
            value = rng.uniform(low[column], high[column])
            nodes[at][:3] = [column, value, len(nodes)]
            left = held[:, column] <= value
            below, above = high.copy(), low.copy()
            below[column] = above[column] = value
            todo += [(len(nodes), held[left], low, below, depth + 1), (len(nodes) + 1, held[~left], above, high, depth + 1)]
            nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
        column, value, child, path = zip(*nodes)
        return np.array(column), np.array(value), np.array(child), np.array(path)

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short paths mark unusual rows."""
        total = np.zeros(len(rows))
        for column, value, child, path in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := np.flatnonzero(column[at] >= 0)).size:
                node = at[inner]
                at[inner] = child[node] + (rows[inner, column[node]] > value[node])
            total += path[at]
        return total / max(1, len(self.trees))

    def calibrate(self, paths: np.ndarray, good: np.ndarray) -> IsolationForest:
        """Reject below the path length that separates the labelled rows best, within the bound on good rows."""
        order = np.argsort(paths, kind="stable")
        ok = np.cumsum(good[order]) <= MAX_GOOD_REJECTED * max(1, good.sum())
        gain = np.where(ok, np.cumsum(~good[order]), -1)
        best = int(np.argmax(gain)) if len(gain) else 0
        if len(gain) and gain[best] > 0:
            after = paths[order[best + 1]] if best + 1 < len(order) else paths[order[best]] + 1
            self.threshold = float((paths[order[best]] + after) / 2)
        return self


def fit_forest(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> IsolationForest:
    """Fit the forest on good labelled documents and its threshold on good and bad ones.

    At most about ``fit_rows`` labelled rows are used, chosen by a hash of the id.
    """
    marked = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, fit_rows / max(1, marked.count()))
    chosen = (marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_statistics(t) for t in text_bytes(batch)]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "quality": batch.column("quality").cast(pa.int32()),
            "base": pa.array([b for b, _ in found], pa.list_(pa.int64())),
            "ratios": pa.array([r for _, r in found], pa.list_(pa.float64()))})

    rows = map_text(texts, measure, "doc_id long, quality int, base array<long>, ratios array<double>").toPandas()
    if rows.empty:
        return IsolationForest([])
    rows = rows.sort_values("doc_id", kind="stable")
    held = rows[~base_failed(np.array(rows["base"].tolist()))]
    good = held["quality"].to_numpy() > 0
    if not good.any() or good.all():
        return IsolationForest([])
    ratios = np.array(held["ratios"].tolist())
    forest = IsolationForest.fit(ratios[good], ratios.min(0), ratios.max(0))
    return forest.calibrate(forest.paths(ratios), good)


def _judge(forest: IsolationForest, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    found = [text_statistics(t) for t in text_bytes(batch)]
    base = np.array([b for b, _ in found], np.int64).reshape(-1, len(BASE))
    paths = forest.paths(np.array([r for _, r in found]).reshape(len(found), -1))
    failed = base_failed(base)
    return base, failed, paths, ~failed & (paths >= forest.threshold)


def rule_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the base counts, whether the fixed rules reject it, its mean path length and the verdict."""
    forest = fit_forest(docs, labels)

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        base, failed, paths, kept = _judge(forest, batch)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), **{name: base[:, i] for i, name in enumerate(BASE)},
            "base_failed": failed, "kept": kept, "path_length": paths})

    return map_text(docs.select(F.col("doc_id").cast("long"), "text"), report,
                    "doc_id long, " + ", ".join(f"{c} long" for c in BASE)
                    + ", base_failed boolean, kept boolean, path_length double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    forest = fit_forest(docs, labels)
    return map_text(docs, lambda batch: batch.filter(pa.array(_judge(forest, batch)[3])), docs.schema)
