"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics of a
text.  A ridge regression on them is fitted from normal equations that every
partition sums for its own rows, and an isotonic regression on labelled rows
that the ridge has not seen turns its values into probabilities.

Rows whose id hashes to the held-out remainder never take part in the fit.  Null
and empty texts are scored like any other.  Labels of unknown documents and null
labels are ignored; a document with several labels counts once for each.
Without labels of both classes, every score is the share of good labels, or one
half without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.llm.quality_rules import text_statistics
from reqflow.llm.texts import map_text, staged, text_bytes

FEATURES = 256
KERNEL_WIDTH = 2.0
RIDGE = 1e-4
GOOD_SCORE = 0.7
FOLDS, HELD_OUT, CALIBRATION = 4, 2, 3
_SUM_TASKS = 16


@dataclass
class QualityModel:
    """Scores statistics; ``levels`` maps ridge values (first row) to probabilities (second row)."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray

    def expand(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        scaled = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.expand(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), *self.levels), 0, 1)


def _fold(doc_id: str = "doc_id"):
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each text that scores depend on."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in text_bytes(batch):
            (words, _, _, _, repeated), ratios = text_statistics(text)
            rows.append([*ratios, repeated / max(1, words), log1p(words)])
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                           "statistics": pa.array(rows, pa.list_(pa.float64()))})

    return map_text(docs.select(F.col("doc_id").cast("long"), "text"), measure, "doc_id long, statistics array<double>")


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), float)


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum of the feature products, with the products of features and labels as last column."""

    def sum_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            if len(frame):
                features = model.expand(_matrix(frame["statistics"]))
                total = total + features.T @ np.column_stack([features, frame["good"].to_numpy(float)])
        if np.ndim(total):
            yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for i, sums in zip(frame["i"], frame["sums"]):
                total[i] = total.get(i, 0) + np.asarray(sums)
        if total:
            yield pd.DataFrame({"i": list(total), "sums": list(total.values())})

    schema = "i int, sums array<double>"
    sums = rows.mapInPandas(sum_partition, schema).repartition(_SUM_TASKS, "i").mapInPandas(add_up, schema).collect()
    return np.array([r["sums"] for r in sorted(sums, key=lambda r: r["i"])])


def fit_quality(statistics: DataFrame, labels: DataFrame, seed: int = 11) -> QualityModel:
    """Fit the scores on all labelled rows outside the held-out fold."""
    marked = labels.where("doc_id is not null and quality is not null").select(
        "doc_id", (F.col("quality") > 0).cast("int").alias("good"))
    rows = staged(statistics.join(marked.where(_fold() != HELD_OUT), "doc_id")
                  .select(_fold().alias("fold"), "statistics", "good"), "labelled-statistics")
    size = len(text_statistics(b"")[1]) + 2
    moments = rows.agg(F.count("*").alias("n"), F.avg("good").alias("good"), *[
        f(F.col("statistics")[i]).alias(f"{name}{i}") for i in range(size)
        for name, f in (("mean", F.avg), ("scale", F.stddev_pop))]).first()
    rng = np.random.default_rng(seed)
    value = lambda name: np.array([moments[f"{name}{i}"] or 0.0 for i in range(size)])
    model = QualityModel(value("mean"), np.maximum(value("scale"), 1e-6),
                         rng.normal(size=(size, FEATURES)) / KERNEL_WIDTH, rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([[0.0], [0.5 if moments["n"] == 0 else moments["good"]]]))
    sums = _normal_equations(rows.where(F.col("fold") != CALIBRATION), model)
    if not 0 < (moments["good"] or 0) < 1 or not len(sums):
        return model
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * sums[-1, -2] * np.eye(len(sums)), sums[:, -1])

    def raw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                values = np.clip(model.raw(_matrix(frame["statistics"])), -1, 2)
                yield pd.DataFrame({"raw": values.round(3), "good": frame["good"].astype(float)})

    steps = (rows.where(F.col("fold") == CALIBRATION).mapInPandas(raw, "raw double, good double")
             .groupBy("raw").agg(F.avg("good").alias("label"), F.count("*").cast("double").alias("weight")))
    steps = staged(steps, "calibration-steps")
    if steps.isEmpty():
        model.levels = np.array([[0.0, 1.0], [0.0, 1.0]])
        return model
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(steps)
    model.levels = np.array([isotonic.boundaries.toArray(), isotonic.predictions.toArray()])
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.7."""
    statistics = staged(document_statistics(docs), "document-statistics")
    model = fit_quality(statistics, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                                  "score": model.score(_matrix(batch.column("statistics")))})

    held_out = F.coalesce(_fold() == HELD_OUT, F.lit(False)).alias("held_out")
    return (statistics.select("doc_id", held_out, "statistics")
            .mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
