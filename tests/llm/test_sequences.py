"""Tokens, packing and mixing."""

import random
from collections import Counter, defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from reqflow.llm import packing, source_mixing, token_counts
from reqflow.llm.pieces import text_ids


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer)
    return {i: own.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


@pytest.mark.parametrize("common_words", [0, 20, 1_000_000])
def test_counts_equal_the_tokeniser(docs, texts, ids, tokenizer, common_words):
    got = token_counts.count_tokens(docs, tokenizer, common_words).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (i, len(t.encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in texts.items())


def test_random_marks_and_symbols_keep_their_ids(tokenizer):
    from tokenizers import Tokenizer

    # Capitals whose lower-case form is longer, marks that join, spaces and symbols of many scripts.
    rng, own = random.Random(6), Tokenizer.from_file(tokenizer)
    signs = [*"İIıiKÅßẞΣσǅŉéÉaZ09 \t\n\u00a0\u0307\u0301\u0308\u200d,.!-_'$&<|>{}~€中あ한ไอא😀", "KAYSERİ, ", "İ", "İ."]
    texts = ["".join(rng.choices(signs, k=rng.randrange(1, 12))) for _ in range(60_000)]
    found = text_ids(pa.array(texts), tokenizer)
    wrong = [t for t, ids, want in zip(texts, found, own.encode_batch(texts, add_special_tokens=False)) if ids.tolist() != want.ids]
    assert not wrong, (len(wrong), wrong[:5])


def test_packed_sequences_give_back_every_document(docs, ids, tokenizer):
    placed = packing.pack_documents(docs, tokenizer, 256).collect()
    packed = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(docs, tokenizer, 256).collect()}
    found, ends = defaultdict(list), defaultdict(int)
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
        assert ends[r["sequence_id"]] <= 256
    for r in sorted(placed, key=lambda r: (r["doc_id"], r["piece"])):
        part = packed[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert r["start"] == len(found[r["doc_id"]]) and r["ids_crc32"] == crc32(np.array(part, "<u4").tobytes())
        found[r["doc_id"]] += part
    assert found == {i: [*own, 0] for i, own in ids.items()}
    assert len(ends) <= ceil(sum(ends.values()) / 256) * 1.05 + 1


def test_sequences_follow_the_order_of_the_mix(spark, tokenizer, tmp_path):
    # Document 7 comes again and again, far apart; all texts are equally long.
    doc_ids = [7 if i % 100 == 0 else 5000 - i for i in range(1500)]
    mix = spark.createDataFrame([(i, d, "one") for i, d in enumerate(doc_ids)], "at long, doc_id long, text string")
    mix.repartitionByRange(3, "at").sortWithinPartitions("at").drop("at").write.parquet(f"{tmp_path}/mix")
    placed = corpus_pipeline.packing_stage(spark, spark.read.parquet(f"{tmp_path}/mix"), "").collect()
    assert len({r["sequence_id"] for r in placed}) > 1
    assert [r["doc_id"] for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"]))] == doc_ids


@pytest.mark.parametrize("seed", range(5))
def test_plans_hold_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(100, rng.exponential([10, 30, 60, 20, 45][seed], 3000).astype(int) + 1)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan, held = packing.plan_sequences(counts, 100), defaultdict(int)
    for same in plan:
        assert sum(n * times for n, times in same.content) + same.room == 100 and same.room >= 0
        for n, times in same.content:
            held[n] += same.count * times
    assert held == counts
    # Pieces above half the capacity need a sequence each; otherwise the sum of lengths bounds the number.
    least = max(ceil(lengths.sum() / 100), int((lengths > 50).sum()))
    assert sum(same.count for same in plan) <= 1.1 * least


@pytest.mark.parametrize("weights", [[0.5, 0.3, 0.15, 0.05], [1 / 3, 0.6666, 0.0001], [0.9] + [0.1 / 700] * 700,
                                     [0.09] * 10 + [0.01] * 10, [1 / n for n in range(1, 90)]])
def test_sources_keep_their_share_of_every_prefix(weights):
    whole, size = source_mixing.whole_weights(weights), 60
    rows = [row for i, placed in enumerate(source_mixing.round_starts(whole, 100, size))
            for row in source_mixing.schedule_round(whole, placed.tolist(), i * size, size)]
    source, number, slot = np.array(rows).T
    assert slot.tolist() == list(range(100 * size))
    for i, weight in enumerate(weights):
        own = source == i
        assert number[own].tolist() == list(range(own.sum()))
        assert np.abs(own.cumsum() - weight / sum(weights) * (slot + 1)).max() < 1 + 1e-4


def test_every_document_is_in_the_mix(docs, texts):
    weights = {None: 1, "s0": 1, "s1": 2, "s2": 1, "s3": 4}
    mix = source_mixing.mix_sources(docs.select("doc_id", "source", "text"), weights, block_chars=2000).collect()
    assert {r["doc_id"] for r in mix} == set(texts)
    assert len({(r["doc_id"], r["epoch"]) for r in mix}) == len(mix)
    owners = defaultdict(set)
    for r in mix:
        owners[r["slot"]].add((r["source"], r["block"], r["epoch"]))
    assert all(len(own) == 1 for own in owners.values())
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema and {r["doc_id"] for r in mixed.collect()} == set(texts)
    with pytest.raises(ValueError):
        source_mixing.source_plan(docs, {"s0": 1})


@pytest.mark.parametrize("more", [[("two", "a made-up one")], [("two", "")], [("two", None)], [(f"s{i}", "few words") for i in range(30)]])
def test_small_sources_do_not_repeat_the_others(spark, more):
    rows = [(i, "one", "word " * 2000) for i in range(200)]
    docs = spark.createDataFrame([*rows, *((1000 + i, *r) for i, r in enumerate(more))], "doc_id long, source string, text string")
    times = Counter(r["doc_id"] for r in source_mixing.mixing_order(docs).collect())
    assert len(times) == 200 + len(more)
    assert all(times[i] == 1 for i in range(200))
    assert sum(times.values()) <= 200 + 3 * len(more)


def test_small_sources_keep_given_weights_within_a_block(spark):
    docs = spark.createDataFrame([*((i, "one", "word " * 2000) for i in range(100)), (500, "two", "x"), (501, "three", "x")],
                                 "doc_id long, source string, text string")
    plan = source_mixing.source_plan(docs, {"one": 0.6, "two": 1e-9, "three": 0.4})
    assert [(source, blocks) for source, blocks, _ in plan] == [("one", 10), ("three", 1), ("two", 1)]
    mix = Counter(r["source"] for r in source_mixing.mix_sources(docs, {"one": 0.6, "two": 1e-9, "three": 0.4}).select("slot", "source").distinct().collect())
    assert mix["one"] <= 11 and mix["two"] == 1 and abs(mix["three"] - 0.4 * sum(mix.values())) < 1


def test_empty_tables(no_docs, tokenizer):
    for df in (token_counts.count_tokens(no_docs, tokenizer), packing.pack_documents(no_docs, tokenizer),
               packing.packed_sequences(no_docs, tokenizer), source_mixing.mixing_order(no_docs),
               source_mixing.mixed_documents(no_docs)):
        assert df.count() == 0
