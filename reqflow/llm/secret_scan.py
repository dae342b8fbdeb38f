"""Secrets in texts, with false alarms removed by a random forest.

Candidates are values that a name like "password" or "key" is set to, whatever their
length and characters, and long runs of letters, digits and key characters with a digit
in them.  Most are harmless: numbers, file names, identifiers.  A random forest
trained on reviewed findings tells them apart by the candidate's length, its
changes between kinds of characters, how much of it is made of words that other
texts use, signs of a path, and the words before it.

Null and empty texts have no candidates.  Repeated rows have the same findings
each.  Without reviewed findings of both kinds every candidate is reported.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow.llm.spans import match_spans, texts_with
from reqflow.llm.texts import staged

# What a secret-like name is set to, without quotes and closing punctuation.
_NAMES = "token|secret|passw|pwd|key|auth|credential|bearer|signature"
SETTING = rf"(?i:(?:{_NAMES})\w{{0,20}}+[\"']?[ \t]*+[=:][ \t]*+[\"']?(?:(?:bearer|basic)[ \t]++)?)"
SET_VALUE = r"[^\s\"']*[^\s\"',;.)]"
# A whole run of key characters, at least 16 long, with a digit in it.
KEY_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
CANDIDATE = f"{SETTING}{SET_VALUE}|{KEY_RUN}"
CHANGES = r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
SECRET_NAMES = f"(?i)(?:{_NAMES})"
CONTEXT_CHARS = 40
# Reviewed findings that the forest is trained on, chosen by a hash of the value.
TRAINING_ROWS = 50_000
FEATURES = ["length", "changes", "distinct_chars", "digits", "dictionary", "path", "named", "assigned", "quoted"]


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``start``, ``end``, ``value`` and the text ``before`` and ``after``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    values = docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                         F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("hits")).where(F.size("hits") > 0)

    def without_name(span: Column) -> Column:
        value = F.regexp_replace(span["value"], f"^{SETTING}(?={SET_VALUE})", "")
        return F.struct((span["end"] - F.char_length(value)).alias("start"), span["end"].alias("end"), value.alias("value"))

    def with_context(span: Column) -> Column:
        before = F.substring(F.col("text"), F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"), before.alias("before"),
                        F.substring(F.col("text"), span["end"] + 1, F.lit(CONTEXT_CHARS)).alias("after"))

    spans = F.transform(match_spans(F.col("text"), F.col("hits"), F.lit(CANDIDATE)), without_name)
    return values.select("doc_id", F.explode(F.transform(spans, with_context)).alias("s")).select("doc_id", "s.*")


def with_features(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the forest's features to ``candidates``, looking up their letter runs in all ``docs``."""
    runs = F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{4,}"), 0))
    parts = staged(candidates.select("value").distinct().select("value", F.explode(runs).alias("word")), "candidate-words")
    known = texts_with(docs, parts.select("word").distinct()).groupBy("word").count().where("count > 1")
    covered = parts.join(known, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    size = F.length("value").cast("double")
    flag = lambda condition: condition.cast("double")
    return candidates.join(covered, "value", "left").select(
        *candidates.columns, size.alias("length"),
        (F.regexp_count("value", F.lit(CHANGES)) / size).alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("distinct_chars"),
        (F.regexp_count("value", F.lit("[0-9]")) / size).alias("digits"),
        (F.coalesce(F.col("covered"), F.lit(0)) / size).alias("dictionary"),
        flag(F.col("value").contains("/") | F.col("before").rlike(r"[/\\.]$") | F.col("after").rlike(r"^[\\.][A-Za-z]"))
        .alias("path"),
        flag(F.col("before").rlike(SECRET_NAMES)).alias("named"), flag(F.col("before").rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        flag(F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).alias("quoted"))


def scan_secrets(docs: DataFrame, reviewed: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every candidate with its ``probability`` of being a secret and the verdict ``is_secret``.

    ``reviewed`` holds earlier findings: ``value`` and ``is_secret``.  Returns
    ``doc_id``, ``start``, ``end``, ``value_sha256``, ``probability`` and
    ``is_secret``; the secrets themselves stay out of the result.
    """
    found = staged(with_features(staged(find_candidates(docs), "candidates"), docs), "candidate-features")
    marks = (reviewed.where("value is not null and is_secret is not null").groupBy("value")
             .agg(F.max(F.col("is_secret").cast("double")).alias("label")))
    one_each = found.dropDuplicates(["value"]).join(marks, "value")
    training = staged(one_each.select("value", "label", *FEATURES), "reviewed-findings")
    share = min(1.0, training_rows / max(1, training.count()))
    training = training.where(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < int(share * 1_000_000))
    if training.select("label").distinct().count() < 2:
        scored = found.withColumn("probability", F.lit(1.0))
    else:
        forest = RandomForestClassifier(numTrees=50, maxDepth=6, seed=5, featuresCol="features", labelCol="label",
                                        probabilityCol="chances")
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(training)
        scored = model.transform(found).withColumn("probability", vector_to_array("chances")[1])
    return scored.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "probability",
                         (F.col("probability") >= 0.5).alias("is_secret"))
