"""Source audit, manifest and vector search against plain versions."""

import random
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from reqflow.llm import manifest, nearest_vectors, source_audit

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def sourced(spark):
    """Invented texts of four languages and several sources, nulls and repeated rows among them."""
    rng = random.Random(8)
    words = ["Haus", "haus,", "don't", "ÉTÉ", "été", "naïve-naïve", "a", "b.c", "123", "--", "x y", "😀", "end."] + [f"w{chr(97 + i)}" for i in range(26)]
    spaces = [" ", "\n", "\t ", "  "]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words[rng.randrange(3):]) + rng.choice(spaces) for _ in range(rng.randrange(12)))
        lang = rng.choice(["en", "en", "de", None])
        rows.append((i if i % 50 else None, None if i % 40 == 7 else text, lang, rng.choice(["s1", "s2", None, "é"]), len(text)))
    rows += [(1000, "alone here", "fr", "s1", 10), (1001, None, "fr", "s2", None), (1002, "", "it", "s9", 0)] + rows[-3:]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4).checkpoint()


def in_duckdb(sql, **tables):
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return sorted(connection.sql(sql).fetchall(), key=repr)


def test_source_audit_equals_its_sql(sourced, monkeypatch):
    # Every row is a document, so the rows get ids of their own for the SQL.
    numbered = sourced.selectExpr("monotonically_increasing_id() as doc_id", "text", "lang", "source").checkpoint()
    want = in_duckdb(source_audit.SOURCE_AUDIT_SQL, documents=numbered)
    assert sorted(map(tuple, source_audit.audit_sources(sourced).collect()), key=repr) == want
    assert {r[2] for r in want} == {"pair", "term"}


def plain_tree(nodes):
    """The root, and each leaf's siblings up to it."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for i in range(0, len(nodes), 2):
            pair = nodes[i:i + 2]
            for own, sibling in zip(groups[i:i + 2], reversed(pair)):
                for leaf in own if len(pair) == 2 else []:
                    proofs[leaf].append(sibling)
            above.append(sha256("".join(pair).encode()).hexdigest())
            joined.append(sum(groups[i:i + 2], []))
        nodes, groups = above, joined
    return nodes[0], proofs


def plain_leaf(row):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_manifest_equals_a_plain_tree(sourced, levels):
    rows = [(plain_leaf(r), r) for r in sourced.collect()]
    rows.sort(key=lambda r: (r[1]["doc_id"] is not None, r[1]["doc_id"] or 0, r[0]))
    langs = sorted({r["lang"] for _, r in rows}, key=lambda x: (x is not None, x or ""))
    trees = {lang: plain_tree([h for h, r in rows if r["lang"] == lang]) for lang in langs}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    want = []
    for lang, more in zip(langs, above):
        for (leaf, row), proof in zip([r for r in rows if r[1]["lang"] == lang], trees[lang][1]):
            want.append((row["doc_id"], leaf, trees[lang][0], root, sha256("".join(proof + more).encode()).hexdigest(), root, True))
    assert sorted(map(tuple, manifest.verify_documents(sourced, levels=levels).collect()), key=repr) == sorted(want, key=repr)


def test_changed_copies_do_not_verify(sourced):
    from pyspark.sql import functions as F

    changed = manifest.leaf({"text": F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))})
    text = {r["doc_id"]: r["text"] for r in sourced.collect()}
    for r in manifest.verify_documents(sourced, changed, levels=4).collect():
        intact = r["doc_id"] is None or r["doc_id"] % 2 or text[r["doc_id"]] is None
        assert r["verified"] == bool(intact) == (r["folded_root"] == r["root"])


@pytest.mark.parametrize("n", range(1, 20))
def test_witnesses_lead_to_the_root(n):
    leaves = [manifest.digest(str(i)) for i in range(n)]
    root, found = manifest.append_leaves(leaves)
    assert (root, [[s for s in w if s] for w in found]) == plain_tree(leaves)
    assert all(manifest.fold(leaf, i, w) == root for i, (leaf, w) in enumerate(zip(leaves, found)))


@pytest.fixture(scope="module")
def vectors(spark):
    """Invented vectors: some sparse, many equal, some odd."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8).round(1 if i % 2 else 3)]) for i in range(500)]
    rows += [(i, [0.0] * 3 + [1.0 * (i % 3)] + [0.0] * 20) for i in range(500, 700)]
    rows += [(700, None), (720, [1.0, None]), (740, [float("nan")]), (760, [float("inf")]), (780, []), (800, [1e6, -1e6]), (820, [2e8, 3e8])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3).checkpoint()


@pytest.mark.parametrize("block_vectors", [10, 100_000])
def test_search_finds_the_highest_products(vectors, block_vectors, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "HELD_SCORES", 200)
    whole = {r["vec_id"]: [int(np.floor(64 * x)) for x in r["embedding"]] for r in vectors.collect()
             if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    found = nearest_vectors.nearest_vectors(vectors.withColumn("block", vectors.vec_id), vectors.vec_id % 20 == 0, block_vectors=block_vectors)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_search_equals_its_sql(spark, vectors):
    some = vectors.where("vec_id < 500")
    want = in_duckdb(nearest_vectors.NEAREST_VECTORS_SQL, embeddings=some)
    assert sorted(map(tuple, nearest_vectors.nearest_vectors(some, some.vec_id % 20 == 0).collect()), key=repr) == want


def test_repeated_and_missing_ids(spark):
    rows = [(0, [1.0])] * 3 + [(1, [2.0])] * 2 + [(None, [9.0]), (2, [0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors.nearest_vectors(df, df.vec_id == 0).orderBy("rank").collect()] == [(0, 1, 1, 8192), (0, 2, 2, 2048)]


def test_empty_tables(spark, no_docs):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for df in (source_audit.audit_sources(no_docs), manifest.verify_documents(no_docs), nearest_vectors.nearest_vectors(none, none.vec_id == 0)):
        assert df.count() == 0


def test_a_term_repeated_in_few_documents_is_not_kept(spark):
    # Invented texts: "often" stands in two documents only, in several spellings; "here" stands in all three.
    rows = [(1, "Often often, OFTEN often-here", "en", "a", 0), (2, "here (often) often", "en", "b", 0), (3, "here", "en", "b", 0)]
    found = source_audit.audit_sources(spark.createDataFrame(rows, DOCUMENTS), min_docs=3).collect()
    # With one kept term, every source gives it the whole probability.
    assert sorted(map(tuple, found)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
