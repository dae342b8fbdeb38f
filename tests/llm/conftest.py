import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, block int, text_key string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "san", "vu", "pre", "ol") for b in ("n", "ra", "del", "st", "é", "mo", "xi")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def prose(rng, n_words):
    return "\n".join(sentence(rng, 12) for _ in range(max(1, n_words // 12)))


def made_up_texts():
    """Invented texts, among them empty, very long, copied, nearly copied and odd ones."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(80)]
    shared = "This made-up line stands in many of the documents."
    texts += [f"{prose(rng, 40)}\n  {shared.upper() if i % 2 else shared}\t\n{prose(rng, 30)}" for i in range(6)]
    texts += [texts[0]] * 5 + [t.replace("ra", "RA") for t in texts[:3]]
    long = prose(rng, 1500)
    texts += [long, long + " end", long[:-40]]
    texts += [None, "", " \n\t\n ", "one", "two words", "a\x0bb\x1cc   d", "İstanbul ΣΑΣ naïve it's we'LL x<|endoftext|>y $$a", "\n" * 50, "w " * 3000]
    # Invented addresses and numbers in the shapes that the search looks for.
    texts += ["Write to ann.lee@mail.example.com, or b@x.y_z@q.example now", "From 10.0.0.1 and 999.1.1.1 to 1.2.3.4.5.6.7.8",
              "Card 4111 1111 1111 1111 or 4111-1111-1111-1112", "Call +49 (30) 1234-5678. Or +1 2 3", "é😀 +4930123456789 x@y.example"]
    return texts


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i * 3, t, "en", f"s{min(i % 7, 3)}" if i % 11 else None, None if t is None else len(t), "r", i, "k")
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="session")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def judged(spark):
    """Invented good prose and junk, with labels: ``documents`` and ``labels``."""
    rng = random.Random(5)
    junk = lambda: " ".join(rng.choice(WORDS) + rng.choice(["$$$", "###", "&&&"]) for _ in range(60))
    rows = [(i, junk() if i % 3 == 0 else prose(rng, 80), int(i % 3 > 0)) for i in range(600)]
    return (spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
            spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (1, None), (10_000, 1)], "doc_id long, quality int"))
