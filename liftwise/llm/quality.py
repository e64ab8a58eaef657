"""Quality rules: robust multivariate outliers among documents' text statistics.

For each language and source, the minimum covariance determinant (MCD) method
finds the half of the documents that lies closest together, and from it the
usual mean and covariance. Documents far from that mean, by Mahalanobis
distance, are rejected. All steps are DataFrame operations: the matrices are
small, so their factors are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.llm.stages import stored

SYMBOLS = "[#*$%&|<>]"


def text_statistics(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (all by default) and statistics of each whole text; a missing text has no words.

    `n_words`, `word_chars` (characters in words), `n_symbols`, `n_lines` (with a
    word), `n_dup_lines` (equal to an earlier one) and `n_repeat_words` (words in
    3-word windows that the text has twice or more).
    """
    own = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(F.struct(*own).alias("row"), text.alias("text"),
                        F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"))
    windows = split.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: F.xxhash64(
            word, F.get("words", i + 1), F.get("words", i + 2))).alias("hashes"))
    # Sorted by hash, equal windows are neighbours; the lowest bits hold the window's place.
    place = F.lit((1 << 24) - 1).cast("long")
    ordered = windows.withColumn("places", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda value, i: value.bitwiseOR(place).bitwiseXOR(i.cast("long"))))))
    hash_of = lambda w: F.get("hashes", (place - w.bitwiseAND(place)).cast("int"))
    same = lambda a, b: a.bitwiseOR(place).eqNullSafe(b.bitwiseOR(place)) & (hash_of(a) == hash_of(b))
    repeated = ordered.withColumn("places", F.sort_array(F.transform(
        F.filter("places", lambda w, i: same(w, F.get("places", i + 1)) | same(w, F.get("places", i - 1))),
        lambda w: place - w.bitwiseAND(place))))
    # A window covers its three words, but for those that the next window covers too.
    covered = F.aggregate(F.transform("places", lambda at, i: F.coalesce(
        F.least(F.get("places", i + 1) - at, F.lit(3)), F.lit(3))), F.lit(0).cast("long"), lambda total, n: total + n)
    statistics = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    return repeated.select("row.*", *statistics, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


# What the distance looks at: logarithm of the mean word length, symbols a word, and shares of repeated lines and words.
FEATURES = {
    "log_word_length": lambda: F.ln(F.col("word_chars") / F.col("n_words")),
    "symbols": lambda: F.ln(1 + F.col("n_symbols") / F.col("n_words")),
    "dup_lines": lambda: F.col("n_dup_lines") / F.col("n_lines"),
    "repeat_words": lambda: F.col("n_repeat_words") / F.col("n_words"),
}
# Standard deviations that are normal in any group; they keep the covariance regular where most documents have none of a thing.
USUAL_SPREAD = {"log_word_length": 0.02, "symbols": 0.05, "dup_lines": 0.15, "repeat_words": 0.1}
# Of a normal distribution's covariance in four dimensions, the closest half of the points shows 1 / 2.1.
HALF_SCALE = 2.1


def _squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance, by forward substitution in the covariance's Cholesky factor `l_i_j`."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _factored(moments: DataFrame, n: int) -> DataFrame:
    """Adds the Cholesky factor `l_i_j` of the covariance `c_i_j`."""
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments


def fit_groups(features: DataFrame, groups: list[str], spread: dict[str, float], steps: int = 5) -> DataFrame:
    """The MCD mean and factored covariance of each group; `spread` names the columns and their usual spread.

    Starts from the documents closest to the medians. Each step keeps the half
    closest to the last estimate and estimates anew.
    """
    names = list(spread)
    estimates = features.groupBy(*groups).agg(
        *[F.percentile_approx(c, 0.5).alias(f"mean_{i}") for i, c in enumerate(names)],
        *[F.lit(spread[a] ** 2 if a == b else 0.0).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])])
    for _ in range(steps):
        last = stored(_factored(estimates, len(names)), "core")
        near = features.join(last, groups).select(*groups, *names, _squared_distance(names).alias("distance"))
        limits = near.groupBy(*groups).agg(F.percentile_approx("distance", 0.5).alias("limit"))
        core = near.join(limits, groups).filter("distance <= limit")
        estimates = core.groupBy(*groups).agg(
            *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(names)],
            *[(F.covar_pop(a, b) * HALF_SCALE + (spread[a] ** 2 if a == b else 0.0)).alias(f"c_{i}_{j}")
              for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])])
    return stored(_factored(estimates, len(names)), "core")


def outliers(statistics: DataFrame, lang_column: str = "lang", source_column: str = "source", max_distance: float = 8.0,
             least_documents: int = 100, fit_on: DataFrame | None = None) -> DataFrame:
    """`statistics` (see `text_statistics`) with `distance` and `outlier`.

    Sources with fewer than `least_documents` documents in a language are judged
    together, and languages with fewer as one group. A text without words has no
    distance and is an outlier. Missing languages and sources are groups too.
    `fit_on` are stored statistics of the same texts, where `statistics` are costly to keep.
    """
    fit_on = statistics if fit_on is None else fit_on
    known = fit_on.filter("n_words > 0")
    lang, source = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (lang_column, source_column))
    sizes = known.groupBy(lang.alias("_lang"), source.alias("_source")).count()
    sizes = sizes.withColumn("_own", F.when(F.col("count") >= least_documents, F.concat(F.lit("s"), "_source")).otherwise("rest"))
    of_lang = sizes.filter("_own = 'rest'").groupBy("_lang").agg((F.sum("count") >= least_documents).alias("_enough"))
    named = stored(sizes.join(of_lang, "_lang", "left").select("_lang", "_source", F.when(
        (F.col("_own") != "rest") | F.col("_enough"), F.to_json(F.array("_lang", "_own"))).otherwise("rest").alias("_group")), "groups")

    def with_features(table: DataFrame) -> DataFrame:
        keyed = table.withColumns({"_lang": lang, "_source": source}).join(named, ["_lang", "_source"], "left")
        return keyed.withColumns({f"_{k}": F.when(F.col("n_words") > 0, f()) for k, f in FEATURES.items()})

    spread = {f"_{k}": v for k, v in USUAL_SPREAD.items()}
    estimates = fit_groups(with_features(fit_on).filter("n_words > 0").select("_group", *spread), ["_group"], spread)
    distance = F.sqrt(_squared_distance(list(spread)))
    judged = with_features(statistics).join(estimates, "_group", "left").withColumn("_distance", distance)
    return judged.select(*[F.col(f"`{c}`") for c in statistics.columns], F.col("_distance").alias("distance"),
                         F.coalesce(F.col("_distance") > max_distance, F.lit(True)).alias("outlier"))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_report(docs: DataFrame, id_column: str = "doc_id", lang_column: str = "lang", source_column: str = "source", **options) -> DataFrame:
    """Each document's statistics, `base_failed`, `kept` and `distance`; `options` are those of `outliers`."""
    statistics = stored(text_statistics(docs, keep=[id_column, lang_column, source_column]), "statistics")
    judged = outliers(statistics, lang_column, source_column, **options)
    return judged.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed().alias("base_failed"), (~base_failed() & ~F.col("outlier")).alias("kept"), "distance")


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """`docs` without those that fail the base rules or are outliers; columns as they were."""
    # The texts are read twice, so that no copy of them is stored beside their statistics.
    basis = stored(text_statistics(docs.select("text", "lang", "source"), keep=["lang", "source"]), "statistics")
    whole = text_statistics(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text", "lang", "source"),
                            keep=["document", "lang", "source"])
    judged = outliers(whole, fit_on=basis, **options)
    # One condition that needs the distance stays above the joins. One on the counts alone would move below them, into
    # `text_statistics`, whose nested expressions it would repeat many times over.
    return judged.filter(F.greatest(base_failed().cast("int"), F.col("outlier").cast("int")) == 0).select("document.*")
