"""Quality rules: robust multivariate outliers among document statistics.

Every document gets a vector of transformed text statistics. For each
language and source, a minimum-covariance-determinant estimate finds the
centre and spread of the densest three quarters of the documents, and
documents too far from it by Mahalanobis distance are rejected. Two plain
rules reject documents that are too short or mostly repeat themselves.

Everything is DataFrame expressions and aggregates. Strata are aggregated
with partial sums before the shuffle, and what is known about them travels to
the documents, not the other way round, so one source may hold most of them.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.llm.words import whole_text, words
from exposcore.sources.tables import materialize, table_path

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of a stratum's documents that the covariance is fitted to.
CORE_SHARE = 0.75
#: Concentration steps; each lowers the determinant, and few are needed.
STEPS = 3
#: Smallest stratum that gets an estimate of its own; smaller ones share that of their language, or of the corpus.
MIN_STRATUM = 200
#: Up to this many strata, their estimates are broadcast; more are joined with every large stratum dealt over ``SALTS`` tasks.
FEW_STRATA = 50_000
SALTS = 64
#: Squared distance above which a document is rejected: nine standard deviations.
MAX_DISTANCE = 81.0

#: Transformed statistics, each with the least spread it is taken to have:
#: where nearly all documents agree, small deviations are no outliers.
FEATURES = {
    "f_words": ("ln(1 + n_words)", 0.7),
    "f_length": ("ln(try_divide(word_chars, n_words))", 0.15),
    "f_symbols": ("sqrt(try_divide(n_symbols, word_chars))", 0.03),
    "f_lines": ("sqrt(try_divide(n_dup_lines, n_words))", 0.03),
    "f_repeats": ("try_divide(n_repeat_words, n_words)", 0.07),
}
NAMES = list(FEATURES)
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``STATISTICS`` to every document.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text. Hashes of the windows are packed with their
    positions into single longs and sorted, so equal windows become
    neighbours in n log n steps however long the text is. A null or empty
    text has zero everywhere.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in STATISTICS]
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    step = docs.select(*kept, whole_text(F.col(f"`{text_col}`")).alias("_text"))
    step = step.select(*kept, "_text", words(text).alias("_words"), lines.alias("_lines"))
    step = step.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "if(size(_words) < 4, cast(array() as array<bigint>), transform(sequence(0, size(_words) - 3), "
            "i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"
        ).alias("_windows"),
    )
    # Positions take the low bits, as many as the text needs.
    step = step.withColumn("_room", F.expr("shiftleft(1L, cast(ceil(log2(size(_windows) + 1)) as int))"))
    step = step.withColumn(
        "_sorted",
        F.expr(
            "if(size(array_distinct(_windows)) = size(_windows), cast(array() as array<bigint>), "
            "sort_array(transform(_windows, (h, i) -> h - pmod(h, _room) + i)))"
        ),
    )
    step = step.withColumn(
        "_places",
        F.expr(
            "sort_array(transform(filter(transform(_sorted, (p, i) -> struct(p, "
            "  p - pmod(p, _room) = coalesce(get(_sorted, i - 1) - pmod(get(_sorted, i - 1), _room), p + 1)"
            "  or p - pmod(p, _room) = coalesce(get(_sorted, i + 1) - pmod(get(_sorted, i + 1), _room), p + 1) as again)),"
            " x -> x.again), x -> pmod(x.p, _room)))"
        ),
    )
    repeated = F.expr("aggregate(transform(_places, (p, i) -> least(3L, coalesce(get(_places, i + 1) - p, 3L))), 0L, (a, x) -> a + x)")
    # Coming out of a generator, the counts are computed once: later filters cannot be pushed into their expressions.
    return step.select(*kept, F.inline(F.array(F.struct(*STATISTICS[:4], repeated.alias("n_repeat_words")))))


def base_failed() -> Column:
    """True for documents that are too short or mostly repeat themselves."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({n: F.coalesce(F.expr(c), F.lit(0.0)) for n, (c, _) in FEATURES.items()})


def _level(lang: Column, source: Column, level: int) -> Column:
    """Name of a document's stratum: the corpus, its language, or its language and source."""
    parts = [F.lit("all"), F.coalesce(lang, F.lit("")), F.coalesce(source, F.lit(""))][: level + 1]
    return F.to_json(F.array(*parts))


def _beside(rows: DataFrame, strata: DataFrame, few: bool, key: str = "stratum", how: str = "inner") -> DataFrame:
    """Rows joined to a table with one row per stratum, without gathering a stratum's rows in one task."""
    if few:
        return rows.join(F.broadcast(strata), key, how)
    dealt = rows.withColumn("_salt", (F.monotonically_increasing_id() % SALTS).cast("int"))
    copies = strata.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(copies, [key, "_salt"], how).drop("_salt")


def _with_distance(stats: DataFrame, fits: DataFrame, few: bool) -> DataFrame:
    """Squared Mahalanobis distance of each row to its stratum's fit, by forward substitution."""
    joined = _beside(stats, fits, few)
    for i, n in enumerate(NAMES):
        rest = F.col(n) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"y_{k}")
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    total = F.lit(0.0)
    for i in range(len(NAMES)):
        total = total + F.col(f"y_{i}") * F.col(f"y_{i}")
    return joined.select(*stats.columns, total.alias("distance"))


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of every stratum's rows."""
    pairs = list(combinations_with_replacement(range(len(NAMES)), 2))
    fits = rows.groupBy("stratum").agg(
        *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(NAMES)],
        *[F.covar_pop(NAMES[i], NAMES[j]).alias(f"c_{j}_{i}") for i, j in pairs],
    )
    for i, n in enumerate(NAMES):
        for k in range(i + 1):
            rest = F.col(f"c_{i}_{k}")
            if i == k:
                rest = rest + F.lit(FEATURES[n][1] ** 2)
            for j in range(k):
                rest = rest - F.col(f"l_{i}_{j}") * F.col(f"l_{k}_{j}")
            fits = fits.withColumn(f"l_{i}_{k}", F.sqrt(rest) if i == k else rest / F.col(f"l_{k}_{k}"))
    return fits.drop(*[f"c_{j}_{i}" for i, j in pairs])


def _core(rows: DataFrame, few: bool) -> DataFrame:
    """The ``CORE_SHARE`` of every stratum's rows with the smallest distance."""
    limits = rows.groupBy("stratum").agg(F.percentile_approx("distance", CORE_SHARE, 10_000).alias("limit"))
    return _beside(rows, limits, few).filter("distance <= limit")


def fit(stats: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant fit of every stratum.

    ``stats`` holds ``lang``, ``source`` and ``STATISTICS``; documents that
    fail the plain rules take no part. The result has one row per stratum
    with its centre ``m_*`` and Cholesky factor ``l_*``. The strata are the
    languages' sources, the languages and the whole corpus, those with at
    least ``MIN_STRATUM`` documents and always the corpus.
    """
    rows = _features(stats.filter(~base_failed()))
    levels = F.array(*[_level(F.col("lang"), F.col("source"), k) for k in range(3)])
    rows = rows.select(F.explode(levels).alias("stratum"), *NAMES)
    sizes = rows.groupBy("stratum").count().filter((F.col("count") >= MIN_STRATUM) | (F.col("stratum") == '["all"]'))
    sizes = materialize(sizes.select("stratum"))
    few = sizes.count() <= FEW_STRATA
    rows = _beside(rows, sizes, few)
    middles = rows.groupBy("stratum").agg(*[F.percentile_approx(n, 0.5, 10_000).alias(f"m_{i}") for i, n in enumerate(NAMES)])
    start = F.lit(0.0)
    for i, n in enumerate(NAMES):
        start = start + F.pow((F.col(n) - F.col(f"m_{i}")) / F.lit(FEATURES[n][1]), 2)
    fits = materialize(_estimate(_core(_beside(rows, middles, few).withColumn("distance", start), few)))
    for _ in range(STEPS):
        fits = materialize(_estimate(_core(_with_distance(rows, fits, few), few)))
    return fits


def judge(stats: DataFrame, fits: DataFrame) -> DataFrame:
    """Add ``base_failed``, the squared ``distance`` and ``kept`` to documents with statistics.

    A document is measured against the narrowest of its strata that has a
    fit. Documents that fail the plain rules are rejected whatever their
    distance. An empty table gives an empty result.
    """
    columns = [c for c in stats.columns if c not in ("base_failed", "distance", "kept", "stratum")]
    few = fits.count() <= FEW_STRATA
    rows = _features(stats.select(*[F.col(f"`{c}`") for c in columns]))
    for level in (2, 1):
        name, known = f"s_{level}", fits.select(F.col("stratum").alias(f"s_{level}"), F.lit(True).alias("_known"))
        rows = _beside(rows.withColumn(name, _level(F.col("lang"), F.col("source"), level)), known, few, name, "left")
        rows = rows.withColumn(name, F.when(F.col("_known"), F.col(name))).drop("_known")
    rows = rows.withColumn("stratum", F.coalesce("s_2", "s_1", F.lit('["all"]')))
    rows = _with_distance(rows, fits.unionByName(_no_fit(fits)), few)
    failed = base_failed()
    return rows.select(
        *[F.col(f"`{c}`") for c in columns],
        failed.alias("base_failed"),
        "distance",
        (~failed & ~(F.coalesce("distance", F.lit(0.0)) > MAX_DISTANCE)).alias("kept"),
    )


def _no_fit(fits: DataFrame) -> DataFrame:
    """A stand-in with null distances for a corpus without one document to fit to."""
    some = fits.agg(F.count("*").alias("n")).filter("n = 0")
    return some.select(*[(F.lit('["all"]') if f.name == "stratum" else F.lit(None)).cast(f.dataType).alias(f.name) for f in fits.schema.fields])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged.

    The statistics are computed once to fit the strata and once more to
    judge, which costs less than storing every text beside them."""
    narrow = docs.select("lang", "source", "text")
    fits = fit(materialize(with_statistics(narrow).drop("text")))
    inner = with_statistics(docs.select(F.struct("*").alias("row"), "lang", "source", "text")).drop("text")
    return judge(inner, fits).filter("kept").select("row.*")


def rate_documents(spark: SparkSession, src_dir: str) -> DataFrame:
    """Statistics and verdict of every document in the ``documents`` table."""
    docs = spark.read.parquet(table_path(src_dir, "documents")).select("doc_id", "lang", "source", "text")
    stats = materialize(with_statistics(docs).drop("text"))
    return judge(stats, fit(stats)).drop("lang", "source")
