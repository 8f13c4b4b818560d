"""Quality filter with thresholds that follow each language and source.

Fixed base rules drop very short and very repetitive texts. The measures of the rest are summarized
in quantile sketches per language and source; sketches merge, so a source with few documents uses the
merged sketch of its language, and shards can be sketched apart. A document is dropped when a measure
lies far outside the middle half of its group.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus, stored

WORD_BREAK = r"[ \x09-\x0D]++"
WINDOW_WORDS = 8
SKETCH_SIZE = 1000
#: A measure may exceed its group's upper quartile by FENCE interquartile ranges, each range counted as this at least.
LEAST_RANGE = {"symbol_share": 0.01, "repeat_share": 0.05, "dup_line_share": 0.1, "word_length": 0.5}
#: These may also not fall as far below the lower quartile.
TWO_SIDED = ("word_length",)
FENCE = 3.0
#: Groups of fewer documents use the thresholds of their language.
LEAST_GROUP = 100


def _pairs(hashes: Column, distance: int) -> Column:
    """Hash of each element together with the one ``distance`` places on."""
    count = F.greatest(F.size(hashes) - distance, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, distance + 1, count), lambda a, b: F.xxhash64(a, b))


def _repeated_starts(placed: Column) -> Column:
    """Sorted starts of the windows that occur twice or more, given sorted (hash, start) pairs of all windows."""
    neighbours = F.zip_with(placed, F.slice(placed, 2, F.size(placed)),
                            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(neighbours, lambda x: x.isNotNull()))))


def _covered(starts: Column) -> Column:
    """Words covered by windows of eight words at the sorted ``starts``."""
    steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                       lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
    return F.aggregate(steps, F.lit(0), lambda total, n: total + n)


def text_measures(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text measures 0 everywhere. Windows of eight words are hashed by doubling: the hash of 2, 4 and
    then 8 words comes from two hashes of half as many.
    """
    out = docs.select(*keep, F.coalesce(docs[text_col], F.lit("")).alias("_text")).select(
        *keep, F.filter(F.split("_text", WORD_BREAK), lambda w: w != "").alias("_words"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]")).alias("_lines"))
    out = out.select(
        *keep, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols", F.size("_lines").cast("long").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    for distance in (1, 2, 4):
        out = out.withColumn("_hashes", _pairs(F.col("_hashes"), distance))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return out.withColumn("_placed", F.when(repeats, placed)).drop("_hashes") \
        .withColumn("_starts", _repeated_starts(F.col("_placed"))).drop("_placed") \
        .withColumn("n_repeat_words", F.coalesce(_covered(F.col("_starts")), F.lit(0)).cast("long")).drop("_starts")


def _limits() -> list[Column]:
    """Upper limit of every measure and lower limit of some, from the sketch in the column of its name."""
    def limits(name: str) -> list[Column]:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * F.greatest(high - low, F.lit(LEAST_RANGE[name]))
        return [(high + reach).alias(f"{name}_limit"), *([(low - reach).alias(f"{name}_floor")] if name in TWO_SIDED else [])]
    return [limit for name in LEAST_RANGE for limit in limits(name)]


def adaptive_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source", least_words: int = 20, most_repeats: float = 0.3) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``, the verdict of the adaptive thresholds.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more than ``most_repeats`` of their
    words in repeated windows; they do not enter the sketches. Null languages and sources are groups of their own.
    """
    words = F.greatest("n_words", F.lit(1))
    rows = docs.select(docs[id_col].alias("id"), docs[lang_col].cast("string").alias("lang"),
                       docs[source_col].cast("string").alias("source"), docs[text_col].alias("text"))
    measured = stored(text_measures(rows, keep=("id", "lang", "source")).withColumns({
        "base_failed": (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > round(100 * most_repeats) * F.col("n_words")),
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}), "quality")

    groups = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in LEAST_RANGE))
    languages = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in LEAST_RANGE))
    by_group = groups.where(F.col("docs") >= LEAST_GROUP).select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), F.struct(*_limits()).alias("own"))
    by_lang = languages.select(F.col("lang").alias("l_lang"), F.struct(*_limits()).alias("merged"))
    judged = measured.join(by_group, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left") \
        .join(by_lang, F.col("lang").eqNullSafe(F.col("l_lang")), "left").withColumn("limits", F.coalesce("own", "merged"))
    within = [F.col(c) <= F.col(f"limits.{c}_limit") for c in LEAST_RANGE] + [F.col(c) >= F.col(f"limits.{c}_floor") for c in TWO_SIDED]
    return judged.withColumn("kept", reduce(and_, within, ~F.col("base_failed"))) \
        .select(*measured.columns, "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return adaptive_quality(read_corpus(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
