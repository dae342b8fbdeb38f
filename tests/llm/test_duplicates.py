"""Near-duplicate groups, shared lines and digests against plain versions."""

import re
from collections import defaultdict
from hashlib import sha256

from xxhash import xxh64_intdigest

from reqflow.llm import digests, line_dedup, simhash
from reqflow.llm.components import components

SPACE = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_all_pairs(docs, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    assert len(set(groups.values())) < len(texts) - 5


def test_links_connect_close_fingerprints_only(spark):
    base = 0x8123456789ABCDEF
    values = [base, base ^ 1, base ^ 3, base ^ 7 << 40, base ^ 1 << 63, 0, 3, 7 << 20, (1 << 64) - 1]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    labels = {r["node"]: r["label"] for r in components(simhash.links(
        spark.createDataFrame([(v,) for v in signed], "bits long"))).collect()}
    groups = plain_groups(dict(enumerate(values)))
    for i, a in enumerate(signed):
        for j, b in enumerate(signed):
            assert (groups[i] == groups[j]) == (labels.get(a, a) == labels.get(b, b))


def test_one_document_of_each_group_stays(docs, texts):
    groups = plain_groups({i: plain_fingerprint(t) for i, t in texts.items()})
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_long_chains_get_one_label(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(-40, 60)] + [(100, 101)], "a long, b long")
    assert {(r["node"], r["label"]) for r in components(edges).collect()} == {
        *((i, -40) for i in range(-40, 61)), (100, 100), (101, 100)}


def plain_line_dedup(texts):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and i != max(holders[key(line)])
    return {i: [line for line in t.split("\n") if not gone(i, line)] for i, t in texts.items()}


def test_shared_lines_go(docs, texts, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 4)  # several shards
    want = plain_line_dedup(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in line_dedup.line_report(docs).collect()} == {
        i: (t.count("\n") + 1, t.count("\n") + 1 - len(want[i]), sha256("\n".join(want[i]).encode()).hexdigest())
        for i, t in texts.items()}
    cleaned = line_dedup.drop_shared_lines(docs)
    assert cleaned.schema == docs.schema
    for r in cleaned.collect():
        assert (r["text"] or "") == "\n".join(want[r["doc_id"]])
        assert r["text"] is None or r["n_chars"] == len(r["text"])


def test_repeated_rows_and_null_ids_count_as_documents(spark):
    line = "a made-up line that several rows share"
    rows = [(7, line), (7, line), (None, f"{line}\nrest"), (3, f"{line}\n{line}"), (9, "a line that only two rows have"),
            (None, "a line that only two rows have")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, owner string, dropped int")
    cleaned = line_dedup.drop_shared_lines(docs)
    assert cleaned.schema == docs.schema
    assert sorted((str(r["doc_id"]), r["text"], r["owner"], r["dropped"]) for r in cleaned.collect()) == [
        ("3", "", "x", 1), ("7", line, "x", 1), ("7", line, "x", 1), ("9", "a line that only two rows have", "x", 1),
        ("None", "a line that only two rows have", "x", 1), ("None", "rest", "x", 1)]
    assert sorted((str(r["doc_id"]), r["n_lines"], r["n_dropped"]) for r in line_dedup.line_report(docs).collect()) == [
        ("3", 2, 2), ("7", 1, 0), ("7", 1, 0), ("9", 1, 0), ("None", 1, 0), ("None", 2, 1)]


def test_digests_compare_edits_and_neighbours(docs, texts):
    got = {r["doc_id"]: r for r in digests.compare_with_edits(docs).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, cut = texts[i], len(texts[i]) // 4
        edited = text[:len(text) - cut] + texts[following][:cut]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == sha256(edited.encode()).hexdigest()
        assert got[i]["fingerprint"] == digests.digest(text)
        assert got[i]["edited_fingerprint"] == digests.digest(edited)
        assert 0 <= got[i]["near_next"] <= 1 and 0 <= got[i]["near_edited"] <= 1
        assert got[i]["near_next"] == digests.likeness(digests.digest(text), digests.digest(texts[following]))
    long = [r for r in got.values() if r["n_chars"] > 400 and r["near_next"] < 1]
    assert sum(r["near_edited"] > r["near_next"] for r in long) > 0.8 * len(long)


def test_empty_tables(no_docs):
    for df in (simhash.near_duplicate_groups(no_docs), simhash.drop_near_duplicates(no_docs), line_dedup.line_report(no_docs),
               line_dedup.drop_shared_lines(no_docs), digests.compare_with_edits(no_docs)):
        assert df.count() == 0
