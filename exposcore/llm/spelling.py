"""Spelling variants: words that differ from a more frequent one by one letter.

All words form a trie, stored as a table of edges, and so do the words read
backwards. States of a word, the node it has reached and the letters it has
used, are joined with the edges level by level. Up to its middle every word
follows its own path; from there on it may once leave out a letter or take
another one, and must then follow its remaining letters. States that end where
a word ends are its neighbours. An edit in the first half of a word is in the
second half of the same word read backwards, where few branches are left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcore.llm.words import whole_text
from exposcore.sources.tables import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 5, 3
#: A word is a variant of one that is at least so many times as frequent.
MIN_RATIO = 2
#: Longer words are compared by what they are without one letter, so that no text can ask for more levels.
MAX_DEPTH = 32
#: Bit that says in a node's letters that a word ends there.
END = 63


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``word``, A to Z in lower case, for every run of letters in the texts; null texts have none."""
    lower = F.translate(whole_text(F.col(f"`{text_col}`")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(f"`{id_col}`").alias("doc"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _node(back: Column, start: Column) -> Column:
    return F.xxhash64(back, start)


def _bit(letter: Column) -> Column:
    """The letter's place in a node's set of next letters; some letters share one."""
    return F.when(letter == "", F.lit(END)).otherwise(F.ascii(letter) % END).cast("int")


def _letter(at: Column) -> Column:
    """The letter behind the first ``at`` ones of ``word``, empty at its end."""
    return F.substr("word", at + 1, F.lit(1))


def _tries(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words both ways round, and the tries' edges from every level that states can reach."""
    both = words.select(F.explode(F.array(F.struct(F.lit(False).alias("back"), "word"), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("word")))).alias("x")).select("x.*")
    places = both.select("back", "word", F.explode(F.sequence(F.lit(MIN_LETTERS // 2), F.char_length("word") - 1)).alias("depth"))
    edges = places.select(
        "depth",
        _node(F.col("back"), F.substr("word", F.lit(1), F.col("depth"))).alias("node"),
        _letter(F.col("depth")).alias("letter"),
        _node(F.col("back"), F.substr("word", F.lit(1), F.col("depth") + 1)).alias("child"),
        _bit(_letter(F.col("depth") + 1)).alias("bit"),
    )
    return both, edges.groupBy("depth", "node", "letter", "child").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("next"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all words that differ by one letter put in, left out or replaced, both ways round.

    ``words`` has distinct words of at least ``MIN_LETTERS`` letters."""
    short = words.filter(F.char_length("word") <= MAX_DEPTH).select("word")
    deepest = short.agg(F.max(F.char_length("word"))).first()[0] or 0
    both, edges = _tries(short)
    both, edges = materialize(both), materialize(edges)
    # The last letter left out: the rest may be a word as it is.
    found = [both.select("back", "word", _node(F.col("back"), F.substr("word", F.lit(1), F.char_length("word") - 1)).alias("node"))]
    states = None
    for depth in range(MIN_LETTERS // 2, deepest):
        own = both.filter((F.char_length("word") > depth) & (F.floor(F.char_length("word") / 2) <= depth))
        node = _node(F.col("back"), F.substr("word", F.lit(1), F.lit(depth)))
        other = own.select("back", "word", node.alias("node"), F.lit(depth).alias("used"), F.lit(False).alias("edited"))
        less = other.filter(F.char_length("word") > depth + 1).select("back", "word", "node", (F.col("used") + 1).alias("used"), F.lit(True).alias("edited"))
        here = other.union(less) if states is None else other.union(less).union(states)
        level = edges.filter(F.col("depth") == depth).select("node", "letter", "child", "next")
        takes = (F.col("letter") == _letter(F.col("used"))) == F.col("edited")
        moved = here.join(level, "node").filter(takes & (F.getbit("next", _bit(_letter(F.col("used") + 1))) == 1))
        moved = materialize(moved.select("back", "word", F.col("child").alias("node"), (F.col("used") + 1).alias("used"), F.lit(True).alias("edited")))
        found.append(moved.filter(F.col("used") == F.char_length("word")).select("back", "word", "node"))
        states = moved.filter(F.col("used") < F.char_length("word"))
    ends = both.select(_node(F.col("back"), F.col("word")).alias("node"), F.col("word").alias("near"))
    pairs = reduce(DataFrame.union, found).join(ends, "node").filter("levenshtein(word, near, 1) = 1")
    turned = lambda c: F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    pairs = pairs.select(turned("word"), turned("near")).union(_long_neighbours(words))
    return pairs.union(pairs.select("near", "word")).distinct()


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for words of ``MAX_DEPTH`` letters and more: near ones are equal
    without one letter, or one is the other without a letter."""
    long = words.filter(F.char_length("word") >= MAX_DEPTH).select("word")
    less = F.expr("array_append(transform(sequence(1, char_length(word)), i -> xxhash64(substr(word, 1, i - 1), substr(word, i + 1))), xxhash64(word, ''))")
    keys = long.select("word", F.explode(F.array_distinct(less)).alias("key"))
    pairs = keys.join(keys.withColumnRenamed("word", "near"), "key").filter("word < near").select("word", "near").distinct()
    return pairs.filter("levenshtein(word, near, 1) = 1")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to.

    A form is at least twice as frequent as its word, so chains are short, and
    each step doubles how far a word has followed its own."""
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = materialize(now.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def variants(rows: DataFrame) -> DataFrame:
    """Spelling variants among the words of ``rows``, which has one row per occurrence of a ``word``.

    For every word of at least ``MIN_LETTERS`` letters with ``MIN_COUNT``
    occurrences: ``n``, how often it occurs; ``n_near``, how many of these
    words differ from it by one letter; ``form``, the most frequent of those
    if it is at least ``MIN_RATIO`` times as frequent, else null, with its
    count ``form_n``; and ``root``, the last word that forms lead to from
    here. Of equally frequent forms the first by code points counts. Null words
    are ignored; an empty table gives an empty result."""
    counts = rows.filter(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(counts.filter(F.col("n") >= MIN_COUNT))
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= MIN_RATIO * F.col("n"), -F.col("best.less")))
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n"))
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_in_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Spelling variants among all words of the texts."""
    return variants(words_of(docs, text_col, text_col).select("word"))
