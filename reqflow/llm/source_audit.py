"""How far the sources of a language diverge in the words they use.

Each text is split into its terms where the documents are read, and the terms of a
slice of documents are counted together: in how many documents they stand, and how
often.  Only these counts are shuffled.  A text is never cut, so their sums are exact.
A term stays if enough documents of its language hold it.

Each source gets a smoothed probability for every term of its language.  The
distance of two sources is the sum of the differences over all terms, and the
terms that mark a source are those that it uses more than its language does.  All
arithmetic is in whole numbers.

Null texts, languages and sources count as empty strings.  Each row is a document,
repeated rows too.  An empty table gives no rows.  A task holds one number for each
pair of sources of a language, as the result does.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqflow.llm.texts import map_text, staged

# Runs of ASCII letters and of characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Turns UTF-8 texts into lower-case terms between spaces: other ASCII characters become spaces, and bytes beyond ASCII stay.
_TERMS_ONLY = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in ascii_letters else 32 for b in range(256))
MIN_DOCS = 30
TOP_TERMS = 50
# Added to every count, and what probabilities are multiplied by before rounding down.
SMOOTHING, PARTS = 5, 1_000_000_000
SLICE_BYTES = 16 << 20

SOURCE_AUDIT_SQL = f"""
WITH d AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
groups AS (SELECT DISTINCT lang, source FROM d),
w AS (SELECT doc_id, lang, source,
        translate(unnest(regexp_extract_all(text, '{TERM}')), '{ascii_uppercase}', '{ascii_lowercase}') AS term FROM d),
kept AS (SELECT lang, term FROM w GROUP BY lang, term HAVING count(DISTINCT doc_id) >= {MIN_DOCS}),
own AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM w JOIN kept USING (lang, term) GROUP BY ALL),
v AS (SELECT lang, count(*)::HUGEINT AS v FROM kept GROUP BY lang),
g AS (SELECT lang, source, term, coalesce(n, 0) AS n FROM groups JOIN kept USING (lang) LEFT JOIN own USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + ({PARTS} * (n + {SMOOTHING})) // (sum(n) OVER (PARTITION BY lang, source) + {SMOOTHING} * v)::HUGEINT AS p
      FROM g JOIN v USING (lang)),
q AS (SELECT lang, term, 1 + ({PARTS} * (sum(n)::HUGEINT + {SMOOTHING})) // (sum(sum(n)) OVER (PARTITION BY lang) + {SMOOTHING} * any_value(v))::HUGEINT AS q
      FROM g JOIN v USING (lang) GROUP BY lang, term),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
                     FROM p x JOIN p y USING (lang, term) GROUP BY ALL) s
          ON s.lang = a.lang AND s.source = a.source AND s.item = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
  CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
QUALIFY part = 'pair' OR rank <= {TOP_TERMS}
"""


def _split_terms(texts: pa.StringArray) -> pa.ListArray:
    """The terms of each text, in lower case, with empty strings where a text begins or ends with something else."""
    _, offsets, data = texts.buffers()
    terms = pa.py_buffer((data.to_pybytes() if data else b"").translate(_TERMS_ONLY))
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, terms, offset=texts.offset))


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Per language, source and term of a batch: how many documents hold it, and how often."""
    # A copy of the slice alone, since the buffers of a slice are those of the whole batch.
    lists = _split_terms(pa.concat_arrays([batch.column("text").cast(pa.string()), pa.array([""])])[:-1])
    terms = lists.flatten().dictionary_encode()
    size = max(1, len(terms.dictionary))
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    held, times = np.unique(rows * size + terms.indices.to_numpy(zero_copy_only=False), return_counts=True)
    kinds = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
    numbers = {kind: i for i, kind in enumerate(dict.fromkeys(kinds))}
    group = np.array([numbers[k] for k in kinds], np.int64)
    keys, place, docs = np.unique(group[held // size] * size + held % size, return_inverse=True, return_counts=True)
    names = list(numbers)
    of_group = pa.array(keys // size)
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([n[0] for n in names], pa.string()).take(of_group),
        "source": pa.array([n[1] for n in names], pa.string()).take(of_group),
        "term": terms.dictionary.take(pa.array(keys % size)), "docs": docs.astype(np.int64),
        "times": np.bincount(place, weights=times, minlength=len(keys)).astype(np.int64)})


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, the number of documents with it (``docs``) and of its occurrences (``times``)."""
    counted = map_text(docs.select("lang", "source", "text"), _count_terms,
                       "lang string, source string, term string, docs long, times long", slice_bytes=SLICE_BYTES)
    return counted.where("term <> ''").groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("times"))


def _share(count: Column, total: Column, size: Column) -> Column:
    """The smoothed probability of a term in whole parts, exact for counts of any size."""
    parts = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", parts, (total + SMOOTHING * size).cast("decimal(20,0)"))


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and source, the summed differences to all sources of the language."""
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            shares = batch.filter(pc.equal(batch.column("lang"), lang)).column("shares")
            table = shares.flatten().to_numpy().reshape(len(shares), -1)
            apart = found.setdefault(lang, np.zeros((table.shape[1],) * 2, np.int64))
            for i in range(len(apart)):
                apart[i] += np.abs(table - table[:, i:i + 1]).sum(0)
    for lang, apart in found.items():
        for i, row in enumerate(apart):
            yield pa.RecordBatch.from_pydict({"lang": [lang], "number": pa.array([i], pa.int32()),
                                              "apart": pa.array([row], pa.list_(pa.int64()))})


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its distance to each other source (``part`` pair) and its marking terms (``part`` term).

    Returns ``lang``, ``source``, ``part``, ``item`` (a source or a term), ``value``
    and ``rank`` by falling value.  All sources are listed, and ``top_terms`` terms.
    """
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = staged(term_counts(filled), "term-counts")
    kept = staged(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("lang", "term"),
                  "kept-terms")
    used = staged(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "times"), "kept-term-counts")
    zero = F.lit(0).cast("long")
    groups = staged(filled.select("lang", "source").distinct()
                    .join(kept.groupBy("lang").agg(F.count("*").alias("size")), "lang", "left")
                    .join(used.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
                    .select("lang", "source", F.coalesce("size", zero).alias("size"), F.coalesce("total", zero).alias("total")),
                    "source-totals")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "times", _share(F.col("times"), F.col("total"), F.col("size")).alias("share"))

    unused = F.when(F.col("size") > 0, _share(zero, F.col("total"), F.col("size")))
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", unused.alias("share")))).alias("sources"))
    table = (shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "share"))).alias("own"))
             .join(F.broadcast(sources), "lang")
             .select("lang", F.transform("sources", lambda s: F.coalesce(F.col("own")[s["source"]], s["share"])).alias("shares")))
    apart = (table.mapInArrow(_distances, "lang string, number int, apart array<long>")
             .select("lang", "number", F.posexplode("apart").alias("other", "value"))
             .groupBy("lang", "number", "other").agg(F.sum("value").alias("value")))
    placed = sources.select("lang", "sources", F.posexplode("sources").alias("number", "s"))
    pairs = (placed.select("lang", "number", F.col("s.source").alias("source"), F.posexplode("sources").alias("other", "o"))
             .where("number <> other").join(apart, ["lang", "number", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("o.source").alias("item"), F.coalesce("value", zero).alias("value")))

    totals = groups.groupBy("lang").agg(F.max("size").alias("size"), F.sum("total").alias("total"))
    usual = (used.groupBy("lang", "term").agg(F.sum("times").alias("times")).join(F.broadcast(totals), "lang")
             .select("lang", "term", _share(F.col("times"), F.col("total"), F.col("size")).alias("usual")))
    marking = (shares.join(usual, ["lang", "term"]).where("share > usual")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(marking.select("*", rank).where(F.col("rank") <= top_terms))
