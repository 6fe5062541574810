"""Quality rules with robust multivariate outliers, in DataFrame functions only.

Each text becomes a vector of transformed statistics. For every language and
source, minimum-covariance-determinant steps estimate the centre and spread of
the texts that lie closest together, and texts with a large Mahalanobis
distance are rejected. The distance comes from a Cholesky factorisation written
out in columns, so everything runs inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.llm.tables import stored

#: Vector of a text, on scales where ordinary texts spread evenly, and the variance
#: added to each entry: a statistic that is equal in nearly all texts of a group
#: would otherwise put any other value infinitely far away.
VECTOR = {
    "v_length": ("ln(word_chars / n_words)", 0.005),
    "v_symbols": ("sqrt(n_symbols / word_chars)", 0.002),
    "v_lines": ("ln(1 + n_dup_lines)", 0.2),
    "v_repeats": ("sqrt(n_repeat_words / n_words)", 0.01),
    "v_words": ("ln(n_words)", 0.05),
}
#: Median of the squared distance of ordinary texts (chi-squared, five entries).
MEDIAN = 4.35
#: Squared distance that one in a million ordinary texts exceeds: the 99.9999 % quantile
#: of chi-squared with five degrees of freedom.
LIMIT = 35.89
#: Groups that are sent to all tasks at most, a few hundred bytes each.
MOST_BROADCAST = 20_000
_SPACE = " \t\n\x0b\x0c\r"


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word and line statistics; null is an empty text.

    ``n_words``, ``word_chars``, ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word, equal to an earlier line) and
    ``n_repeat_words`` (words in windows of three words found twice or more).
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def alike(i: str) -> str:
        """Whether the windows x and s[i] hold the same words; hashes are compared first."""
        words = " AND ".join(f"get(_w, x.place + {k}) = get(_w, get(_s, {i}).place + {k})" for k in range(3))
        return f"(coalesce(x.hash = get(_s, {i}).hash, false) AND {words})"

    return (
        docs.withColumn("_t", F.btrim(text, F.lit(_SPACE)))
        .withColumn("_w", F.expr("if(_t = '', cast(array() as array<string>), split(_t, '[ \\\\t-\\\\r]+'))"))
        .withColumn("_l", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != ""))
        .withColumn("n_words", F.size("_w").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_w", "")).cast("long"))
        .withColumn("n_symbols", (F.length("_t") - F.length(F.regexp_replace("_t", "[#*$%&|<>]+", ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long"))
        .drop("_t", "_l")
        .withColumn("_s", F.expr(
            "if(n_words < 3, cast(array() as array<struct<hash:bigint,place:int>>), "
            "sort_array(transform(sequence(0, int(n_words) - 3), i -> struct(xxhash64(get(_w, i), get(_w, i + 1), get(_w, i + 2)) AS hash, i AS place))))"))
        .withColumn("_r", F.expr(f"sort_array(transform(filter(_s, (x, i) -> (i > 0 AND {alike('i - 1')}) "
                                 f"OR {alike('i + 1')}), x -> x.place))"))
        .withColumn("n_repeat_words", F.expr(
            "aggregate(transform(_r, (x, i) -> least(3L, coalesce(get(_r, i + 1) - x, 3L))), 0L, (a, x) -> a + x)"))
        .drop("_w", "_s", "_r")
    )


def _factorised(rows: DataFrame) -> DataFrame:
    """Centre ``m0``... and Cholesky factor ``f00``, ``f10``... of each ``_group`` of vectors."""
    names = list(VECTOR)
    spread = [F.covar_pop(a, b).alias(f"c{i}{j}") for i, a in enumerate(names) for j, b in enumerate(names) if j <= i]
    out = rows.groupBy("_group").agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(names)], *spread)
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (VECTOR[name][1] if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"f{i}{k}") * F.col(f"f{j}{k}")
            out = out.withColumn(f"f{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"f{j}{j}"))
    return out.select("_group", *[f"m{i}" for i in range(len(names))],
                      *[f"f{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def _beside(rows: DataFrame, groups: DataFrame, key: str = "_group", how: str = "inner") -> DataFrame:
    """Join one row per group to each of its texts.

    Groups are counted first. Unless there are very many, they go to the texts, so a
    group that holds most texts is never gathered in one task.
    """
    groups = stored(groups, "groups")
    return rows.join(F.broadcast(groups) if groups.count() <= MOST_BROADCAST else groups, key, how)


def _with_distance(rows: DataFrame, factors: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    out = _beside(rows, factors, how=how)
    total: Column = F.lit(0.0)
    for i, name in enumerate(VECTOR):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"f{i}{k}") * F.col(f"z{k}")
        out = out.withColumn(f"z{i}", rest / F.col(f"f{i}{i}"))
        total = total + F.col(f"z{i}") * F.col(f"z{i}")
    return out.withColumn("distance", total).select(*rows.columns, "distance")


def _closest(rows: DataFrame, share: float) -> DataFrame:
    """The ``share`` of each group's rows with the smallest distances."""
    limit = rows.groupBy("_group").agg(F.percentile_approx("distance", share, 1000).alias("_limit"))
    return _beside(rows, limit).where("distance <= _limit").drop("_limit")


def reject_outliers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source", share: float = 0.75, steps: int = 3, limit: float = LIMIT,
                    least_rows: int = 100) -> DataFrame:
    """Judge texts by fixed rules and by their distance from others like them.

    Returns the id, the statistics of ``text_statistics``, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated windows), ``distance``
    and ``kept``: false if a fixed rule fails or the squared distance exceeds
    ``limit``. Centres come from the closest ``share`` of the texts after
    ``steps`` refinements. Sources of a language with fewer than ``least_rows``
    texts are judged together, and so are languages with too few of them; null is a language or source of its own. Texts
    without words fail the fixed rules and have no distance. Repeated rows give
    repeated results.
    """
    part = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-"))
    counted = text_statistics(docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), part(lang_col).alias("_lang"),
        F.concat_ws("\n", part(lang_col), part(source_col)).alias("_key")),
        "_text").drop("_text")
    base = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    full = stored(counted.withColumn("base_failed", F.expr(base))
                  .withColumns({v: F.expr(f"if(n_words = 0, null, {e})") for v, (e, _) in VECTOR.items()}), "statistics")
    sizes = full.where("NOT base_failed").groupBy("_lang", "_key").agg(F.count("*").alias("_size"))
    # What is left of a language after its large sources is judged together, if there is enough of it.
    rest = F.sum(F.when(F.col("_size") < least_rows, F.col("_size"))).over(Window.partitionBy("_lang"))
    named = sizes.select("_key", F.when(F.col("_size") >= least_rows, F.col("_key")).when(rest >= least_rows, F.col("_lang"))
                         .otherwise("").alias("_group"))
    rows = _beside(full, named, "_key", "left").withColumn("_group", F.coalesce("_group", F.lit(""))).drop("_lang", "_key")

    fitted = rows.where("NOT base_failed")
    middle = fitted.groupBy("_group").agg(*[F.percentile_approx(v, 0.5, 1000).alias(f"{v}_mid") for v in VECTOR])
    start = sum((F.pow(F.col(v) - F.col(f"{v}_mid"), 2) / floor for v, (_, floor) in VECTOR.items()), F.lit(0.0))
    near = _beside(fitted, middle).withColumn("distance", start).select(*fitted.columns, "distance")
    for _ in range(steps):
        factors = _factorised(_closest(near, share))
        near = _with_distance(fitted, factors)
    # The closest texts spread less than all; the median distance puts the scale right.
    scale = near.groupBy("_group").agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / MEDIAN, F.lit(1.0)).alias("_scale"))
    judged = (_beside(_with_distance(rows, factors, "left"), scale, how="left")
              .withColumn("distance", F.col("distance") / F.col("_scale")))
    return judged.select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "distance",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"))
