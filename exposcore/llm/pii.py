"""Personal data: exact patterns, and words that give protected values away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
patterns and checks. Some words reveal such a value almost as surely as the
value itself, like a rare name that only ever stands beside one address.
Corpus co-occurrence measures that: the pointwise mutual information of word
and value, as a share of the value's own information content. Words above a
threshold are masked wherever they occur.

Everything is DataFrame expressions, aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.llm.words import whole_text
from exposcore.sources.tables import materialize, table_path

#: A word is taken to reveal a value when it carries at least this share of the value's information ...
MIN_DISCLOSURE = 0.9
#: ... and stands beside it in at least so many different contexts.
MIN_CONTEXTS = 5
#: Characters on either side of a value that count as its context.
CONTEXT = 60

# Runs are possessive, and a match starts at the beginning of a run or where
# the last match ended: the same matches, but linear in the text's length.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a kind to be looked for at all; quick to test, and most texts hold none.
SIGNS = {
    "email": lambda text: F.contains(text, F.lit("@")),
    "ip": lambda text: text.rlike(r"[0-9]\.[0-9]"),
    "card": lambda text: text.rlike(r"[0-9](?:[ -]?[0-9]){11}"),
    "phone": lambda text: F.contains(text, F.lit("+")),
}
TERM = "term"
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        backwards = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0))
        luhn = F.aggregate(
            F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5))),
            F.lit(0).cast("long"),
            lambda a, x: a + x,
        )
        return F.when(F.length(digits).between(12, 19), luhn % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, rank: int, pattern: Column, sign: Column) -> Column:
    """Valid spans of all matches in texts that bear the sign. Their places
    follow from the text between them: splitting at the same pattern gives
    the gaps."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))

    def place(pair: Column, acc: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), lambda acc, p: place(p, acc), lambda acc: acc["spans"])
    return F.when(sign, F.filter(spans, lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """Spans of the four exact kinds, by start and then in the order of ``KINDS``."""
    return F.sort_array(F.concat(*[_spans(text, kind, rank, F.lit(p), SIGNS[kind](text)) for rank, (kind, p) in enumerate(KINDS.items())]))


def _revealing_words(found: DataFrame) -> DataFrame:
    """Texts that hold a word which gives a protected value away, with those words.

    ``found`` has ``text``, ``key`` (a hash of the text) and ``base``. Words,
    values and both together are counted in distinct texts, so a passage that
    many texts share weighs alike in all three; the least number of contexts
    counts such a passage once. Words are letters only, at least four, in
    lower case."""
    word = r"\p{L}{4,}+"
    around = found.filter(F.size("base") > 0).select("key", "text", F.explode("base").alias("span"))
    # One character more on either side shows whether the window cuts a word.
    before = F.expr(f"substring(text, greatest(span.start - {CONTEXT + 1}, 0) + 1, least(span.start, {CONTEXT + 1}))")
    after = F.expr(f"substring(text, span.end + 1, {CONTEXT + 1})")
    before = F.when(F.length(before) > CONTEXT, F.regexp_replace(before, r"^\S*", "")).otherwise(before)
    after = F.when(F.length(after) > CONTEXT, F.regexp_replace(after, r"\S*$", "")).otherwise(after)
    context = F.concat(before, F.lit(" "), after)
    contexts = around.select("key", F.lower("span.value").alias("value"), F.lower(context).alias("context")).distinct()
    values = contexts.groupBy("value").agg(F.count_distinct("key").alias("n_value"))
    beside = contexts.select("key", "value", F.xxhash64("context").alias("context"), F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(word), F.lit(0)))).alias("word"))
    together = (
        beside.groupBy("value", "word")
        .agg(F.count_distinct("key").alias("n_both"), F.count_distinct("context").alias("n_contexts"))
        .filter(F.col("n_contexts") >= MIN_CONTEXTS)
    )
    total = F.lit(float(max(found.select("key").distinct().count(), 1)))

    def reveals(n_word: str) -> Column:
        known = F.log(total / F.col("n_value"))
        told = F.log(total * F.col("n_both") / F.col("n_value") / F.col(n_word))
        return (known > 0) & (told >= MIN_DISCLOSURE * known)

    # A word stands in at least the texts where it is beside some value. That
    # alone rules common words out before they are looked for everywhere.
    least = beside.groupBy("word").agg(F.count_distinct("key").alias("n_least"))
    pairs = materialize(together.join(values, "value").join(least, "word").filter(reveals("n_least")))

    every = found.select("key", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(word), F.lit(0)))).alias("word"))
    places = materialize(every.join(materialize(pairs.select("word").distinct()), "word").distinct())
    revealing = pairs.join(places.groupBy("word").agg(F.count("*").alias("n_word")), "word").filter(reveals("n_word")).select("word").distinct()
    return materialize(places.join(revealing, "word").groupBy("key").agg(F.sort_array(F.collect_set("word")).alias("words")))


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans`` to every document: kind, start, end and value of all personal data.

    Starts and ends count code points, the end exclusive. Spans of kind
    ``term`` mark words that give a protected value away; spans of different
    kinds may overlap. A null text has no spans. Repeated rows and rows
    without an id are treated like any other.
    """
    text = whole_text(F.col(f"`{text_col}`"))
    found = docs.select(text.alias("text"), F.xxhash64(text).alias("key"), base_spans(text).alias("base"))
    words = _revealing_words(found)
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("key"), base_spans(text).alias("base"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    terms = _spans(F.col("text"), TERM, len(KINDS), pattern, F.col("words").isNotNull())
    rows = rows.join(words, "key", "left").select("row", F.sort_array(F.concat("base", terms)).alias("spans"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "spans"]
    return rows.select(*kept, "spans")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans share one mask."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        parts = F.when(span["start"] >= acc["at"], F.array_append(F.array_append(acc["parts"], gap), mask)).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), parts.alias("parts"))

    whole = F.aggregate(spans, start, step, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substr(text, acc["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``, and ``n_chars`` to match."""
    rows = find(docs).withColumn("text", masked(F.col("text"), F.col("spans")))
    changed = F.when(F.size("spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return rows.withColumn("n_chars", changed).select(*docs.columns)


def locate_personal_data(spark: SparkSession, src_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of the ``documents`` table."""
    rows = find(spark.read.parquet(table_path(src_dir, "documents")).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return rows.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
