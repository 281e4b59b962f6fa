"""Quality rules: text statistics and robust multivariate outliers.

Every document gets word, symbol and repetition counts. Short or repetitive
documents fail at once. The others become vectors of transformed statistics,
and a minimum-covariance-determinant (MCD) estimate per language and source
says how far each lies from the bulk of its own kind. The estimate rests on the
most compact share of a group, so junk cannot widen it to hide in it.

Everything is a DataFrame expression. Each concentration step of MCD is one
aggregation into distance bins that carry counts and moments, so a group of any
size costs its bins, not its rows, after the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import SPACE, if_small, keep_marked, settled, words
from kestrel.sources.tables import load

SYMBOLS = "#*$%&|<>"
WINDOW = 8
GROUP = ["_lang", "_source"]
# Stands for all languages and sources.
EVERY = "\x00every"
# Distance bins per doubling of the squared distance.
BINS = 16


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows of WINDOW words that occur twice or more."""
    windows = F.when(
        F.size(hashes) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])),
    )

    def covered(sorted_windows: Column) -> Column:
        twice = F.filter(
            sorted_windows,
            lambda w, i: F.coalesce(F.get(sorted_windows, i - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(sorted_windows, i + 1)["h"] == w["h"], F.lit(False)),
        )
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda w: w["i"])), start,
            lambda s, at: F.struct((at + WINDOW).alias("end"), (s["n"] + at + WINDOW - F.greatest(at, s["end"])).alias("n")),
            lambda s: s["n"],
        )

    def counted(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) < F.size(w), _let(placed, covered)).otherwise(0)

    return F.coalesce(_let(windows, counted), F.lit(0))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as ``_row`` with counts beside it. A null text has no words."""
    text = F.coalesce(F.col(f"_row.`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(F.struct("*").alias("_row")).select("_row", words(text).alias("_words"), lines.alias("_lines"))
    return counted.select(
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        _let(F.transform("_words", lambda w: F.xxhash64(w)), _repeated_words).cast("long").alias("n_repeat_words"),
    )


def transformed(prior_words: int = 50) -> dict[str, Column]:
    """Statistics on scales where the bulk of a group is compact. The added
    words stand for an average text and keep short documents, whose rates are
    noisy, near the middle."""
    n = F.col("n_words") + prior_words
    return {
        "word_length": F.log((F.col("word_chars") + 5.0 * prior_words) / n),
        "symbols": F.log1p(F.col("n_symbols") / n),
        "dup_lines": F.log1p(F.col("n_dup_lines") / (F.col("n_lines") + 10)),
        "repeats": F.log1p(F.col("n_repeat_words") / n),
    }


def _chi2_quantile(share: float, dims: int) -> float:
    """Quantile of the chi-squared distribution (Wilson-Hilferty)."""
    return dims * (1 - 2 / (9 * dims) + NormalDist().inv_cdf(share) * (2 / (9 * dims)) ** 0.5) ** 3


def _squared_distance(stats: Sequence[str]) -> Column:
    """Mahalanobis distance by forward substitution in the Cholesky factor ``l``."""
    total, solved = F.lit(0.0), []
    for i, s in enumerate(stats):
        left = F.col(s) - F.col("centre")[i]
        for j, y in enumerate(solved):
            left = left - F.col("l")[i * (i + 1) // 2 + j] * y
        solved.append(left / F.col("l")[i * (i + 1) // 2 + i])
        total = total + solved[-1] * solved[-1]
    return total / F.col("spread")


def _estimates(moments: DataFrame, stats: Sequence[str], floor: float) -> DataFrame:
    """Centre and Cholesky factor from counts, sums and product sums. ``floor``
    is the least spread that matters; it keeps a constant statistic invertible."""
    p = len(stats)
    mean = [F.col(f"s{i}") / F.col("n") for i in range(p)]
    table = moments.select(*GROUP, F.array(*mean).alias("centre"), *[
        (F.greatest(F.col(f"q{i}_{j}") / F.col("n") - mean[i] * mean[j], F.lit(0.0)) + floor**2 if i == j else F.col(f"q{i}_{j}") / F.col("n") - mean[i] * mean[j]).alias(f"c{i}_{j}")
        for i in range(p) for j in range(i + 1)
    ])
    for i in range(p):
        for j in range(i + 1):
            left = F.col(f"c{i}_{j}")
            for k in range(j):
                left = left - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            table = table.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(left, F.lit(floor**2 / 4))) if i == j else left / F.col(f"l{j}_{j}"))
    return table.select(*GROUP, "centre", F.array(*[f"l{i}_{j}" for i in range(p) for j in range(i + 1)]).alias("l"), F.lit(1.0).alias("spread"))


def robust_distances(
    rows: DataFrame, stats: Sequence[str], share: float = 0.75, steps: int = 5, floor: float = 0.05, least_rows: int = 40
) -> DataFrame:
    """``rows`` with ``distance2``, the squared robust distance from the centre
    of their language and source (columns ``_lang`` and ``_source``).

    Starts from medians, then repeats concentration steps: bin the distances,
    take the nearest bins that hold ``share`` of the group, and estimate anew
    from their moments. A source with fewer than ``least_rows`` rows joins the
    other small ones of its language; if those are too few as well, they are held
    against all rows. Only in a table of fewer rows is the distance null.
    """
    p = len(stats)
    sizes = settled(rows.groupBy(*GROUP).agg(F.count("*").alias("_n")))
    pooled = sizes.select(*GROUP, F.when(F.col("_n") >= least_rows, F.col("_source")).otherwise("\x00small").alias("_pool"), "_n")
    known = pooled.groupBy("_lang", "_pool").agg(F.sum("_n").alias("_all")).filter(F.col("_all") >= least_rows)
    enough = (sizes.agg(F.sum("_n")).first()[0] or 0) >= least_rows
    own, rest = F.col("_all").isNotNull(), F.lit(EVERY if enough else None).cast("string")
    pools = settled(pooled.join(if_small(settled(known)), ["_lang", "_pool"], "left").select(
        *GROUP, F.when(own, F.col("_lang")).otherwise(rest).alias("_to_lang"), F.when(own, F.col("_pool")).otherwise(rest).alias("_to_source"),
    ))
    rows = rows.join(if_small(pools), GROUP, "left").drop(*GROUP).withColumnsRenamed({"_to_lang": "_lang", "_to_source": "_source"})
    fit = rows.filter("_source is not null")
    if not pools.filter(F.col("_to_lang") == EVERY).isEmpty():
        fit = fit.filter(F.col("_lang") != EVERY).unionByName(fit.withColumns({c: F.lit(EVERY) for c in GROUP}))

    middles = fit.groupBy(*GROUP).agg(*[F.percentile_approx(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(s) for s in stats])
    widths = [F.greatest((F.col(s)[2] - F.col(s)[0]) / 1.349, F.lit(floor)) for s in stats]
    now = settled(middles.select(
        *GROUP, F.array(*[F.col(s)[1] for s in stats]).alias("centre"),
        F.array(*[widths[i] if i == j else F.lit(0.0) for i in range(p) for j in range(i + 1)]).alias("l"), F.lit(1.0).alias("spread"),
    ))

    def binned(estimate: DataFrame) -> DataFrame:
        """Rows by distance bin, with the share of the group up to each bin's start."""
        placed = fit.join(if_small(estimate), GROUP).withColumn("bin", F.floor(F.log2(_squared_distance(stats) + 1e-9) * BINS))
        products = [F.sum(F.col(stats[i]) * F.col(stats[j])).alias(f"q{i}_{j}") for i in range(p) for j in range(i + 1)]
        bins = placed.groupBy(*GROUP, "bin").agg(F.count("*").alias("n"), *[F.sum(s).alias(f"s{i}") for i, s in enumerate(stats)], *products)
        group = Window.partitionBy(*GROUP)
        before = F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
        return bins.withColumn("before", before / F.sum("n").over(group))

    for _ in range(steps):
        near = binned(now).filter(F.col("before") < share).drop("before", "bin")
        now = settled(_estimates(near.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in near.columns if c not in GROUP]), stats, floor))
    # Scale so that the median distance is that of a normal distribution: the compact share alone looks too narrow.
    median = binned(now).filter(F.col("before") < 0.5).groupBy(*GROUP).agg(F.pow(F.lit(2.0), (F.max("bin") + 1) / BINS).alias("median"))
    scale = F.greatest(F.col("median") / _chi2_quantile(0.5, p), F.lit(1.0))
    now = settled(now.drop("spread").join(median, GROUP).select(*GROUP, "centre", "l", scale.alias("spread")))
    return rows.join(if_small(now), GROUP, "left").withColumn("distance2", _squared_distance(stats)).drop("centre", "l", "spread")


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", tail: float = 1e-6
) -> DataFrame:
    """One row per document: id, ``mark`` (hash of the row), its counts,
    ``base_failed``, ``distance2`` and ``kept``.

    Fewer than 20 words, or over 30 % of words in repeated windows, fail the
    base rules. Of the rest, a document is rejected if a normal bulk would put
    less than ``tail`` of its texts so far out. Null languages and sources count
    as empty names; a table too small to judge keeps everything that passed.
    """
    counted = text_statistics(docs, text_col)
    mark = F.xxhash64(*[F.col(f"_row.`{c}`") for c in docs.columns])
    name = lambda c: F.coalesce(F.col(f"_row.`{c}`").cast("string"), F.lit(""))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]
    rows = settled(
        counted.select(F.col(f"_row.`{id_col}`").alias("_id"), mark.alias("mark"), name(lang_col).alias("_lang"), name(source_col).alias("_source"), *counts)
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    )
    stats = transformed()
    judged = robust_distances(rows.filter("not base_failed").withColumns(stats), list(stats))
    columns = ["_id", "mark", *counts, "base_failed"]
    limit = _chi2_quantile(1 - tail, len(stats))
    every = judged.select(*columns, "distance2").unionByName(rows.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance2")))
    return every.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance2", F.lit(0.0)) <= limit)).withColumnRenamed("_id", id_col)


def passing_documents(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """``docs`` without those that the rules reject."""
    rejected = quality_verdicts(docs, id_col, **how).filter("not kept").select(F.col(id_col).alias("id"), "mark").distinct()
    return keep_marked(docs, settled(rejected), "left_anti", id_col)


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    found = quality_verdicts(load(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance2")
