"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Removing those alone may not protect them: a word that mostly appears next to
one address still points to it.  Over the whole corpus, the words around each
found value are counted, across line ends, and how many texts have each such
word.  The counts tell how many bits are missing to get from the word to the value
and from the value to the word.  Smoothing lets values that occur once take part
without trusting a single occurrence in full.  Words that leave fewer bits open
than the threshold are marked wherever they occur.

The measure doesn't depend on the size of the corpus.  A word seen with a value
once is marked only if no other text has it, and one seen with it ``n`` times only
if fewer than ``3 n`` texts have it, so marked words stay close to found values.

Copies count once, both as surroundings of a value and as texts with a word, so
copying a document changes no score.  Null and empty texts have no findings.
Repeated rows get the same findings each.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow.llm.spans import NOT_LETTERS, SPAN, match_spans, text_key
from reqflow.llm.texts import free_name, staged
from reqflow.session import bounded_broadcast

# Patterns scan a run of characters once: they begin where a run begins or the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Characters on each side of a value whose words may reveal it.
WINDOW_CHARS = 100
# Added to the counts of a value and of a word, as if each had also been seen apart from the other.
SMOOTHING = 0.5
# Bits that a revealing word may leave open: 0 if word and value only ever occur together.
MAX_OPEN_BITS = 1.3
WORD = "term"


def _row_key(key: Column) -> Column:
    """What tells rows apart, so that the copies of one text don't meet in one task."""
    return F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), key.alias("text"))


def _words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(text), NOT_LETTERS))


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _surroundings(span: Column) -> Column:
    """The span's ``value`` and the text ``beside`` it, without words that the window cuts."""
    wide = F.lit(WINDOW_CHARS + 1)
    before = F.substring(F.col("text"), F.greatest(span["start"] - wide, F.lit(0)) + 1, F.least(span["start"], wide))
    after = F.substring(F.col("text"), span["end"] + 1, wide)
    whole = lambda part, cut: F.when(F.char_length(part) < wide, part).otherwise(F.regexp_replace(part, cut, ""))
    return F.struct(span["value"].alias("value"), F.concat_ws(
        " ", whole(before, r"^\p{L}++"), whole(after, r"(?<!\p{L})\p{L}++$")).alias("beside"))


def _direct_findings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, an array of spans for each kind, and the ``surroundings`` of each finding."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), text.alias("text"), *[
        F.regexp_extract_all(text, F.lit(pattern), 0).alias(f"{kind}_values") for kind, pattern in PATTERNS.items()])
    found = found.select("doc_id", "text_key", "text", *[
        F.filter(match_spans(F.col("text"), F.col(f"{kind}_values"), F.lit(pattern)), partial(_valid, kind)).alias(kind)
        for kind, pattern in PATTERNS.items()])
    return found.select("doc_id", "text_key", *PATTERNS,
                        F.transform(F.concat(*PATTERNS), _surroundings).alias("surroundings"))


def _texts_per_word(direct: DataFrame, docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each ``word`` of ``wanted`` and the number of different ``texts`` that have it."""
    copied = staged(direct.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1"), "copied-texts")
    words = docs.select(text_key().alias("text_key"), _words("text").alias("words"))
    return (words.join(bounded_broadcast(copied), "text_key", "left")
            .select(F.explode("words").alias("word"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
            .join(bounded_broadcast(wanted), "word", "left_semi")
            .groupBy("word").agg(F.round(F.sum("part")).alias("texts")))


def revealing_words(direct: DataFrame, docs: DataFrame) -> DataFrame:
    """The distinct words that reveal a found value: ``word``."""
    places = direct.select(F.explode("surroundings").alias("s")).select("s.*").distinct()
    per_value = places.groupBy("value").agg(F.count("*").alias("value_places"))
    together = staged(places.select("value", F.explode(_words("beside")).alias("word")).where("word <> ''")
                      .groupBy("value", "word").agg(F.count("*").alias("places")).join(per_value, "value"), "words-beside")
    open_bits = (F.log2((F.greatest("texts", "places") + SMOOTHING) / F.col("places"))
                 + F.log2((F.col("value_places") + SMOOTHING) / F.col("places")))
    return staged(together.join(_texts_per_word(direct, docs, together.select("word").distinct()), "word")
                  .where(open_bits <= MAX_OPEN_BITS).select("word").distinct(), "revealing")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``text_key`` and an array of spans for each kind and for revealing words (``term``)."""
    direct = staged(_direct_findings(docs), "personal-data")
    rows = docs.select(_row_key(text_key()).alias("row_key"), "text")
    held = staged(rows.select("row_key", F.explode(_words("text")).alias("word"))
                  .join(bounded_broadcast(revealing_words(direct, docs)), "word", "left_semi")
                  .groupBy("row_key").agg(F.collect_set("word").alias("words")), "words-by-row")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    hits = (rows.join(bounded_broadcast(held), "row_key").withColumn("pattern", pattern)
            .withColumn("hits", F.regexp_extract_all("text", "pattern", F.lit(0))))
    spans = staged(hits.select("row_key", match_spans(F.col("text"), F.col("hits"), F.col("pattern")).alias(WORD))
                   .groupBy("row_key").agg(F.first(WORD).alias(WORD)), "revealing-words")
    return (direct.drop("surroundings").withColumn("row_key", _row_key(F.col("text_key"))).join(spans, "row_key", "left")
            .drop("row_key").withColumn(WORD, F.coalesce(F.col(WORD), F.array().cast(SPAN))))


def _listed(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a checksum of the pattern findings and the list of all spans as ``kind:start:end``."""
    direct = F.array_join(F.concat(*map(_listed, PATTERNS)), ",")
    return find_personal_data(docs).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(direct, 256).alias("base_sha256"),
        F.array_join(F.concat(*map(_listed, [*PATTERNS, WORD])), ",").alias("spans"))


def _tagged(instead: str, span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), F.lit(instead).alias("instead"))


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with every finding in ``text`` generalised to its kind, as in ``<email>``; revealing words go.

    Of overlapping findings the first is replaced, with what the others add to it.
    """
    key, spans = free_name(docs, "row_key"), free_name(docs, "all_spans")
    instead = {kind: f"<{kind}>" for kind in PATTERNS} | {WORD: ""}
    tagged = F.array_sort(F.concat(*[F.transform(kind, partial(_tagged, new)) for kind, new in instead.items()]))
    found = staged(find_personal_data(docs).select(_row_key(F.col("text_key")).alias(key), tagged.alias(spans))
                   .where(F.size(spans) > 0).groupBy(key).agg(F.first(spans).alias(spans)), "spans-by-row")

    def replace(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        added = F.concat(F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), span["instead"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(state["text"], added)).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.char_length("text")))
    joined = docs.withColumn(key, _row_key(text_key())).join(found, key, "left")
    return joined.withColumn("text", F.when(F.col(spans).isNull(), F.col("text"))
                             .otherwise(F.aggregate(spans, start, replace, rest))).select(*docs.columns)
