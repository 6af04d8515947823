"""Quality rules: fixed base rules, then robust multivariate outliers.

Each document gets a vector of transformed text statistics. Every language and
source has its own minimum-covariance-determinant estimate of centre and
covariance, so that junk in the corpus does not shape the norm it is held
against; a document far from the norm, by Mahalanobis distance, is rejected.
Only built-in functions run, so all work stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.storage import SPACE, documents, written

SYMBOLS = "#*$%&|<>"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"
WINDOW = 8

# Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567
# Smallest standard deviation per statistic: below it, differences are noise of
# short texts, even where most of a group has the very same value.
FLOORS = (0.10, 0.05, 0.08, 0.08)
STATS = ("_x0", "_x1", "_x2", "_x3")
PAIRS = [(i, j) for i in range(4) for j in range(i + 1)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in the array."""
    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda p, j: F.coalesce(
            F.least(F.get(starts, j + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(step, F.lit(0).cast("long"), lambda total, n: total + n)

    def starts(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == F.get(ordered, other)["h"], F.lit(False))
        twins = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.sort_array(F.transform(twins, lambda x: x["i"]))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return _let(F.sort_array(placed), lambda s: _let(starts(s), covered))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all long.

    A null or blank text has 0 in all five. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.rlike(line, F.lit(NOT_SPACE)))
    plain = F.regexp_replace(body, f"[{SYMBOLS}]", "")

    def paired(hashes: str, gap: int) -> Column:
        """Hash of each element with the one `gap` further on: runs of twice the length."""
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + gap)))

    out = (
        docs.select("*", F.filter(F.split(body, SPACE + "+"), lambda w: w != "").alias("_split"),
                    lines.alias("_lines"))
        .withColumn("_words", F.transform("_split", lambda w: F.xxhash64(w)))
        .withColumn("_twos", paired("_words", 1))
        .withColumn("_fours", paired("_twos", 2))
        .withColumn("_eights", paired("_fours", 4))
        .withColumn("_windows", F.when(F.size("_words") > WINDOW,
                                       F.slice("_eights", 1, F.size("_words") - (WINDOW - 1))))
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return (
        out.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_split", "")).cast("long"))
        .withColumn("n_symbols", (F.length(body) - F.length(plain)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.when(repeats, _repeated_words(F.col("_windows"))).otherwise(F.lit(0))
                    .cast("long"))
        .drop("_split", "_lines", "_words", "_twos", "_fours", "_eights", "_windows")
    )


def _vector(rows: DataFrame) -> DataFrame:
    """Transformed statistics; half a typical line's worth of text steadies short ones."""
    words = F.col("n_words") + 20
    return rows.withColumns({
        "_x0": F.log((F.col("word_chars") + 100) / words),
        "_x1": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 100)),
        "_x2": F.sqrt(F.col("n_dup_lines") * WINDOW / words),
        "_x3": F.sqrt(F.col("n_repeat_words") / words),
    })


def _distance(rows: DataFrame) -> DataFrame:
    """Add _d2, the squared Mahalanobis distance, from _m* and the Cholesky factor _l*.

    Solves L z = x - m by forward substitution, one column per step.
    """
    for i in range(4):
        rest = F.col(STATS[i]) - F.col(f"_m{i}")
        for j in range(i):
            rest = rest - F.col(f"_l{i}{j}") * F.col(f"_z{j}")
        rows = rows.withColumn(f"_z{i}", rest / F.col(f"_l{i}{i}"))
    total = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(1, 4)), F.col("_z0") * F.col("_z0"))
    return rows.withColumn("_d2", total).drop(*[f"_z{i}" for i in range(4)])


def _factor(groups: DataFrame) -> DataFrame:
    """Replace the covariances _c* by their Cholesky factor _l*."""
    for i, j in PAIRS:
        rest = F.col(f"_c{i}{j}") + (F.lit(FLOORS[i] ** 2) if i == j else F.lit(0.0))
        for k in range(j):
            rest = rest - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
        value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"_l{j}{j}")
        groups = groups.withColumn(f"_l{i}{j}", value)
    return groups.drop(*[f"_c{i}{j}" for i, j in PAIRS])


def _moments(rows: DataFrame) -> DataFrame:
    """Centre and covariance of each group, as a Cholesky factor; sums combine map-side."""
    means = [F.avg(x).alias(f"_m{i}") for i, x in enumerate(STATS)]
    spread = [F.covar_pop(STATS[i], STATS[j]).alias(f"_c{i}{j}") for i, j in PAIRS]
    return _factor(rows.groupBy("_group").agg(*means, *spread))


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Medians and median absolute deviations, which half the rows cannot move."""
    centre = rows.groupBy("_group").agg(
        *[F.percentile_approx(x, 0.5, 10000).alias(f"_m{i}") for i, x in enumerate(STATS)])
    off = rows.join(centre, "_group").groupBy("_group").agg(
        *[F.first(f"_m{i}").alias(f"_m{i}") for i in range(4)],
        *[F.percentile_approx(F.abs(F.col(x) - F.col(f"_m{i}")), 0.5, 10000).alias(f"_a{i}")
          for i, x in enumerate(STATS)])
    spread = {f"_c{i}{j}": F.pow(1.4826 * F.col(f"_a{i}"), 2) if i == j else F.lit(0.0) for i, j in PAIRS}
    return _factor(off.withColumns(spread)).drop(*[f"_a{i}" for i in range(4)])


def _name(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def reject_outliers(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                    cutoff: float = 60.0, smallest_group: int = 100, steps: int = 4) -> DataFrame:
    """All rows of `docs`, their text replaced by its statistics, base_failed and kept.

    base_failed: fewer than 20 words, or over 30% of the words lie in repeated
    windows of 8. Others are kept if their squared distance from the norm of
    their language and source is at most `cutoff`; distances are scaled so that
    a group's median is that of normal data.

    Each of `steps` concentration steps re-estimates centre and covariance from
    the closer half of the group, which lowers the covariance's determinant.
    Languages and sources with under `smallest_group` documents share their
    language's estimate, or else the corpus's; where even the corpus is smaller,
    only the base rules reject. Null languages and sources are groups of their
    own. Repeated rows and ids are judged one by one; an empty table gives none.
    """
    names = [c for c in docs.columns if c != text]
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = text_statistics(docs, text).drop(text).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    rows = written(rows, "text-statistics")

    good = _vector(rows.where(~F.col("base_failed"))).select(
        _name(language).alias("_lang"), _name(source).alias("_source"), *STATS)
    sizes = good.groupBy("_lang", "_source").count()
    of_language = sizes.groupBy("_lang").agg(F.sum("count").alias("_n"))
    total = sizes.agg(F.sum("count").alias("_all"))
    groups = written(sizes.join(of_language, "_lang").join(F.broadcast(total)).select(
        "_lang", "_source", F.when(F.col("count") >= smallest_group, F.concat_ws("/", "_lang", "_source"))
        .when(F.col("_n") >= smallest_group, F.col("_lang"))
        .when(F.col("_all") >= smallest_group, F.lit("*")).alias("_group")), "statistic-groups")

    sample = good.join(groups, ["_lang", "_source"]).where(F.col("_group").isNotNull())
    estimate = written(_first_estimate(sample), "statistic-norms")
    for _ in range(steps):
        near = _distance(sample.join(estimate, "_group")).select("_group", *STATS, "_d2")
        half = near.groupBy("_group").agg(F.percentile_approx("_d2", 0.5, 10000).alias("_half"))
        estimate = written(_moments(near.join(half, "_group").where(F.col("_d2") <= F.col("_half"))),
                           "statistic-norms")
    scale = _distance(sample.join(estimate, "_group")).groupBy("_group").agg(
        F.greatest(F.percentile_approx("_d2", 0.5, 10000) / CHI2_MEDIAN, F.lit(1.0)).alias("_scale"))
    norms = written(groups.join(estimate.join(scale, "_group"), "_group"), "statistic-norms")

    judged = _distance(_vector(rows).withColumns({"_lang": _name(language), "_source": _name(source)})
                       .join(norms, ["_lang", "_source"], "left"))
    far = F.coalesce(F.col("_d2") / F.col("_scale") > cutoff, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).withColumn(
        "distance", F.sqrt(F.col("_d2") / F.col("_scale"))).select(
        *[c for c in names if c not in (*facts, "base_failed", "kept", "distance")],
        *facts, "base_failed", "kept", "distance")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict of every document of the corpus, with the figures behind it."""
    docs = documents(spark, base_dir).select("doc_id", "text", "lang", "source")
    return reject_outliers(docs).drop("lang", "source")
