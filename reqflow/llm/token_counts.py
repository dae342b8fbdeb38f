"""Token counts of documents without token ids.

The tokeniser sees each distinct word of the corpus once and only the number of
its tokens is kept.  These numbers are joined to the words of every document and
summed.  The most frequent words, a fixed number of them, go to every worker.
All other words are rare by definition, and are joined by a shuffle.

Null and empty texts have no tokens.  Repeated rows are counted each.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.llm.pieces import load_pieces, split_words, with_special
from reqflow.llm.texts import map_text, staged

# Most frequent words that every worker holds.
COMMON_WORDS = 200_000
LIMIT = 2048
WORD_BYTES = 16 << 20


def _split(batch: pa.RecordBatch, tokenizer_path: str) -> tuple[pa.DictionaryArray, np.ndarray, dict[int, int]]:
    """Words of a batch, the row of each, and the tokens of rows that the tokeniser must see whole."""
    texts, pieces = batch.column("text"), load_pieces(tokenizer_path)
    whole = {i: len(pieces.of_text(texts[i].as_py())) for i in with_special(texts, pieces)}
    if whole:
        texts = pc.if_else(pa.array([i in whole for i in range(len(texts))]), pa.scalar("", texts.type), texts)
    words, counts = split_words(texts)
    return words, np.repeat(np.arange(len(counts)), counts), whole


def word_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every distinct word of the corpus once: ``word``, how often it occurs (``n``) and its tokens (``pieces``)."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, _, _ = _split(batch, tokenizer_path)
        n = np.bincount(words.indices.to_numpy(zero_copy_only=False), minlength=len(words.dictionary))
        return pa.RecordBatch.from_pydict({"word": words.dictionary, "n": n.astype(np.int64)})

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = load_pieces(tokenizer_path)
        sizes = [len(pieces.of_word(w)) for w in batch.column("word").to_pylist()]
        return pa.RecordBatch.from_pydict({"word": batch.column("word"), "n": batch.column("n"),
                                           "pieces": pa.array(sizes, pa.int64())})

    counted = map_text(docs.select("text"), count, "word string, n long", slice_bytes=WORD_BYTES)
    return map_text(counted.groupBy("word").agg(F.sum("n").alias("n")), measure, "word string, n long, pieces long",
                    text_col="word")


def _common(words: DataFrame, most: int) -> tuple[float, list]:
    """The occurrence class from which words are common, and those words: at most ``most``."""
    level = F.floor(F.log2("n") * 8)
    held, start = 0, float("inf")
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        start = row["level"]
    return start, words.where(level >= start).select("word", "pieces").collect() if start < float("inf") else []


@lru_cache(maxsize=1)
def _lookup(_key: str, shared) -> dict[str, int]:
    return dict(zip(*shared.value))


def count_tokens(docs: DataFrame, tokenizer_path: str, common_words: int = COMMON_WORDS, limit: int = LIMIT) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether it has more than ``limit`` tokens."""
    words = staged(word_pieces(docs, tokenizer_path), "word-pieces")
    start, common = _common(words, common_words)
    shared = docs.sparkSession.sparkContext.broadcast(([r["word"] for r in common], [r["pieces"] for r in common]))
    key = uuid.uuid4().hex

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, rows, whole = _split(batch, tokenizer_path)
        known = _lookup(key, shared)
        sizes = np.fromiter((known.get(w, -1) for w in found.dictionary.to_pylist()), np.int64, len(found.dictionary))
        codes = found.indices.to_numpy(zero_copy_only=False)
        each = sizes[codes]
        tokens = np.bincount(rows, weights=np.maximum(each, 0), minlength=batch.num_rows).astype(np.int64)
        for i, n in whole.items():
            tokens[i] = n
        rare = each < 0
        ends = np.concatenate([[0], np.cumsum(np.bincount(rows[rare], minlength=batch.num_rows))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.dictionary.take(pa.array(codes[rare])))
        return pa.RecordBatch.from_pydict({
            "row": batch.column("row"), "doc_id": batch.column("doc_id"),
            "n_bytes": pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
            "tokens": tokens, "rare": lists})

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    partial = staged(map_text(numbered, count, "row long, doc_id long, n_bytes long, tokens long, rare array<string>",
                              slice_bytes=WORD_BYTES), "common-word-tokens")
    rare = (partial.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count()
            .join(words.where(F.floor(F.log2("n") * 8) < start).select("word", "pieces"), "word")
            .groupBy("row").agg(F.sum(F.col("count") * F.col("pieces")).alias("more")))
    total = F.col("tokens") + F.coalesce(F.col("more"), F.lit(0))
    return (partial.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit")))
