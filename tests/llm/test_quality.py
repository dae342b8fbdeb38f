"""Rule statistics against a plain version; the forest and the scores on held-out rows."""

import re
from collections import Counter

from reqflow.llm import quality_classifier, quality_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_base_counts_equal_plain_ones(docs, texts, judged):
    got = {r["doc_id"]: r for r in quality_rules.rule_report(docs, judged[1]).collect()}
    for i, text in texts.items():
        want = plain_counts(text)
        assert tuple(got[i][c] for c in quality_rules.BASE) == want
        assert got[i]["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_forest_rejects_unseen_junk(judged):
    docs, labels = judged
    verdicts = {r["doc_id"]: r["kept"] for r in quality_rules.rule_report(docs, labels.where("doc_id % 2 = 0")).collect()}
    unseen = [i for i in verdicts if i % 2]
    assert sum(verdicts[i] for i in unseen if i % 3) > 0.97 * sum(i % 3 > 0 for i in unseen)
    assert sum(verdicts[i] for i in unseen if i % 3 == 0) < 0.1 * sum(i % 3 == 0 for i in unseen)
    kept = quality_rules.keep_good(docs, labels.where("doc_id % 2 = 0"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, good in verdicts.items() if good}


def test_scores_separate_held_out_rows(judged):
    rows = [r for r in quality_classifier.score_quality(*judged).collect()]
    assert len(rows) == 600 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    unseen = [r for r in rows if r["held_out"]]
    assert 80 < len(unseen) < 220
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in unseen) > 0.95 * len(unseen)


def test_held_out_labels_change_nothing(judged):
    docs, labels = judged
    fold = quality_classifier._fold() == quality_classifier.HELD_OUT
    turned = labels.selectExpr("doc_id", "quality").withColumn("quality", (1 - labels["quality"]).cast("int")).where(fold)
    scores = lambda marks: {r["doc_id"]: round(r["score"], 6) for r in quality_classifier.score_quality(docs, marks).collect()}
    assert scores(labels) == scores(labels.where(~fold).union(turned))


def test_without_labels_or_documents(docs, no_docs, texts, judged):
    labels = judged[1]
    assert {r["score"] for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    verdicts = quality_rules.rule_report(docs, labels.limit(0)).collect()
    assert len(verdicts) == len(texts) and all(r["kept"] != r["base_failed"] for r in verdicts)
    assert quality_classifier.score_quality(no_docs, labels).count() == 0
    assert quality_rules.keep_good(no_docs, labels).count() == 0
