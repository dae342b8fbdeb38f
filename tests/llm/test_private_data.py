"""Personal data and secrets.  All addresses, numbers and keys are invented."""

import re
from collections import defaultdict
from hashlib import sha256

import regex

from reqflow.llm import personal_data, secret_scan

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_findings_equal_plain_ones(docs, texts):
    got = {r["doc_id"]: r for r in personal_data.personal_data_report(docs).collect()}
    for i, text in texts.items():
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if valid(k, m.group())] for k, p in KINDS.items()}
        joined = ",".join(s for own in spans.values() for s in own)
        assert [got[i][f"n_{k}"] for k in KINDS] == [len(own) for own in spans.values()]
        assert got[i]["base_sha256"] == sha256(joined.encode()).hexdigest()
        assert got[i]["spans"].startswith(joined)


def test_words_that_reveal_an_address_go(spark):
    lines = [f"Zorblatt asked on day {'abcdefgh'[i] * 3} for z9@mail.example.com" for i in range(6)]
    plain = [f"Someone asked on day {'abcdefgh'[i % 8] * 3} for more {i}" for i in range(40)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate([*lines, "Then ZORBLATT left.", None, *plain])],
                                 "doc_id long, text string, text_key string")
    clean = personal_data.sanitise(docs)
    assert clean.schema == docs.schema
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert got[0] == " asked on day aaa for <email>" and got[6] == "Then  left." and got[7] is None
    assert [got[8 + i] for i in range(40)] == plain


def test_words_around_a_single_address_go(spark):
    # The name stands once, on the line above an address that occurs once; a copied text changes nothing.
    plain = [f"Someone asked for more on day {i}\nand left" for i in range(400)]
    one = "Someone asked for\nZorblatt\nand more at z9@mail.example.com\nand left"
    two = "Someone asked for more at y8@mail.example.com on day\nQuimbly left"
    docs = spark.createDataFrame(list(enumerate([one, two, two, two, two, *plain])), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert got[0] == "Someone asked for\n\nand more at <email>\nand left"
    assert {got[i] for i in range(1, 5)} == {"Someone asked for more at <email> on day\n left"}
    assert [got[5 + i] for i in range(400)] == plain


def plain_revealing_words(texts):
    """Words that only stand near one value, found text by text."""
    places, having = defaultdict(set), defaultdict(set)
    for text in set(texts):
        for word in set(regex.split(r"[^\p{L}]+", text.lower())):
            having[word].add(text)
        for kind, pattern in KINDS.items():
            for m in re.finditer(pattern, text):
                if valid(kind, m.group()):
                    before, after = text[max(0, m.start() - 101):m.start()], text[m.end():m.end() + 101]
                    before = regex.sub(r"^\p{L}+", "", before) if len(before) == 101 else before
                    after = regex.sub(r"(?<!\p{L})\p{L}+$", "", after) if len(after) == 101 else after
                    places[m.group()].add(before + " " + after)
    found = set()
    for windows in places.values():
        for word in {w for window in windows for w in regex.split(r"[^\p{L}]+", window.lower())} - {""}:
            n = sum(word in regex.split(r"[^\p{L}]+", window.lower()) for window in windows)
            if (max(len(having[word]), n) + 0.5) * (len(windows) + 0.5) / n**2 <= 2**1.3:
                found.add(word)
    return found


def test_marked_words_equal_plain_ones(spark, docs, texts):
    extra = [f"{'abcdefghij'[i % 10] * 4} met Zorblatt{'x' * (i % 4)} at 10.1.{i % 4}.1 on {'klmnop'[i % 6] * 5}\nbut not {'qrst'[i % 4] * 3}" for i in range(40)]
    # Repeated rows and rows without an id.
    more = spark.createDataFrame([*((900 + i // 2, t) for i, t in enumerate(extra)), (900, extra[0]), (None, extra[0]), (None, None)], "doc_id long, text string")
    every = docs.select("doc_id", "text").unionByName(more)
    words = plain_revealing_words([*texts.values(), *extra, ""])
    rows = personal_data.find_personal_data(every).join(every.selectExpr("coalesce(text, '') as text").selectExpr("xxhash64(text) as text_key", "text").distinct(), "text_key").collect()
    assert len(rows) == every.count() and "zorblattx" in {s["value"].lower() for r in rows for s in r["term"]}
    for r in rows:
        runs = [(m.start(), m.end()) for m in regex.finditer(r"\p{L}+", r["text"]) if m.group().lower() in words]
        assert [(s["start"], s["end"]) for s in r["term"]] == runs


def test_settings_of_any_length_are_candidates(spark):
    # Invented passwords and keys.
    texts = {'then password = "Tr0ub4dor&3xyz" was': "Tr0ub4dor&3xyz", "DB_PASSWORD=hunter2secret\n": "hunter2secret",
             "é api_key=abcdefghijklmnopqrstuvwx, and": "abcdefghijklmnopqrstuvwx", "token: a1b2.c3d4.e5f6g7h8i9j0.": "a1b2.c3d4.e5f6g7h8i9j0",
             "Authorization: Bearer xy12": "xy12", "{'secret_id': 'a,b'}": "a,b", "run 0123456789abcdef on": "0123456789abcdef"}
    docs = spark.createDataFrame([*enumerate(texts), (50, "The key to it all: patience. No token there")], "doc_id int, text string")
    found = secret_scan.find_candidates(docs).collect()
    assert {r["doc_id"]: r["value"] for r in found} == dict(enumerate(texts.values()))
    for r in found:
        text = list(texts)[r["doc_id"]]
        assert text[r["start"]:r["end"]] == r["value"] and text.startswith(r["before"] + r["value"] + r["after"])


def test_forest_tells_secrets_from_numbers(spark):
    key = lambda i: sha256(str(i).encode()).hexdigest()[:40]
    number = lambda i: str(10**16 + i * 7919)
    docs = spark.createDataFrame([(i, f'then token = "{key(i)}" and order {number(i)} went', "x") for i in range(60)] + [(99, None, "x")],
                                 "doc_id long, text string, value string")
    reviewed = spark.createDataFrame([(v(i), v is key) for i in range(30) for v in (key, number)] + [(None, True), ("x", None)],
                                     "value string, is_secret boolean")
    rows = secret_scan.scan_secrets(docs, reviewed).collect()
    assert {(r["value_sha256"], r["is_secret"]) for r in rows} == {
        (sha256(v(i).encode()).hexdigest(), v is key) for i in range(60) for v in (key, number)}
    assert all(r["is_secret"] for r in secret_scan.scan_secrets(docs, reviewed.limit(0)).collect())


def test_empty_tables(no_docs, spark):
    reviewed = spark.createDataFrame([], "value string, is_secret boolean")
    assert personal_data.personal_data_report(no_docs).count() == 0
    assert personal_data.sanitise(no_docs).count() == 0
    assert secret_scan.scan_secrets(no_docs, reviewed).count() == 0
