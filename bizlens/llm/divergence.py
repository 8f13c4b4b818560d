"""Audit how the word use of each source differs from the other sources of its language.

Arrow kernels cut the texts into terms and count them inside the tasks, so only partial counts are shuffled. The merged
counts are then split into shards of terms. A shard is one columnar block with the probability of every term in every
source, which gives the shard's share of all distances at once.

All numbers are integers, probabilities in billionths, so results do not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus, stored

#: Everything in ASCII but letters separates terms.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Characters of text cut into terms at once, and partial counts a task holds before it passes them on.
CHARS_AT_ONCE, COUNTS_AT_ONCE = 16_000_000, 2_000_000
#: Pseudo-occurrences that every term has in every source.
PRIOR = 5
SCALE = 1_000_000_000
#: Probabilities in the block of one shard.
SHARD_CELLS = 2_000_000

COUNTS = "lang string, source string, term string, n long, docs long"


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``CHARS_AT_ONCE`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHARS_AT_ONCE, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _terms_of(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every term per language and source; one row with an empty term for each group."""
    words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), SEPARATORS)
    terms = pc.list_flatten(words).dictionary_encode()
    in_docs = pa.table({"doc": pc.list_parent_indices(words), "code": terms.indices}) \
        .group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")])
    groups = [batch[c].dictionary_encode() for c in ("lang", "source")]
    rows = pa.table({"lang": groups[0].indices.take(in_docs["doc"]), "source": groups[1].indices.take(in_docs["doc"]),
                     "code": in_docs["code"], "n": in_docs["count_all"]})
    counts = rows.group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    named = {"lang": groups[0].dictionary.take(counts["lang"]), "source": groups[1].dictionary.take(counts["source"]),
             "term": terms.dictionary.take(counts["code"]), "n": counts["n_sum"], "docs": counts["n_count"]}
    counted = pa.table(named).filter(pc.not_equal(named["term"], ""))
    present = pa.table({"lang": batch["lang"], "source": batch["source"]}).group_by(["lang", "source"], use_threads=False).aggregate([])
    zeros = pa.array(np.zeros(len(present), dtype=np.int64))
    return pa.concat_tables([counted, pa.table({"lang": present["lang"], "source": present["source"],
                                                "term": pa.array([""] * len(present)), "n": zeros, "docs": zeros})])


def _merged(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False) \
        .aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(["lang", "source", "term", "n", "docs"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of a task's texts, merged as long as they are few."""
    held: list[pa.Table] = []
    for batch in _sliced(batches):
        held.append(_terms_of(batch))
        if sum(map(len, held)) > COUNTS_AT_ONCE:
            held = [_merged(held)]
            if len(held[0]) > COUNTS_AT_ONCE // 2:
                yield from held.pop().to_batches(max_chunksize=10_000)
    if held:
        yield from _merged(held).to_batches(max_chunksize=10_000)


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term in billionths, rounded down, plus one; exact for counts of any size."""
    share = F.call_function("div", (count + PRIOR).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                            (total + PRIOR * terms).cast("decimal(20,0)"))
    return share + 1


def _shard_distances(shard: pa.Table) -> pa.Table:
    """Summed distance of every pair of sources over the terms of one shard. Rows without a term hold what a source
    gives to terms that it lacks."""
    absent = shard.filter(pc.is_null(shard["term"])).sort_by("source")
    sources, present = absent["source"].combine_chunks(), shard.filter(pc.is_valid(shard["term"]))
    codes = present["term"].combine_chunks().dictionary_encode()
    block = np.repeat(absent["p"].to_numpy()[:, None], len(codes.dictionary), axis=1)
    block[pc.index_in(present["source"], sources).to_numpy(), codes.indices.to_numpy()] = present["p"].to_numpy()
    count = len(sources)
    values = np.concatenate([np.abs(block - block[i]).sum(axis=1) for i in range(count)])
    pairs = pa.table({"lang": pa.repeat(shard["lang"][0], count * count), "source": sources.take(pa.array(np.repeat(np.arange(count), count))),
                      "item": sources.take(pa.array(np.tile(np.arange(count), count))), "value": values})
    return pairs.filter(pc.not_equal(pairs["source"], pairs["item"]))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source's choice of terms differs from the other sources and from its whole language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` ranks all other sources of
    the language by the summed difference of term probabilities, part ``term`` the terms that the source uses more
    often than its language does. Terms are runs of letters and non-ASCII characters, lower-cased in ASCII only, that
    occur in ``least_docs`` documents of the language. Null texts, languages and sources count as empty strings; a
    source without any term still takes part in the pairs. An empty table gives an empty result.

    The pairs grow with the square of the number of sources, as every pair is a row of the result.
    """
    rows = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name)
                         for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    counts = rows.mapInArrow(count_terms, COUNTS).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = Window.partitionBy("lang", "term")
    kept = stored(counts.select("lang", "source", "term", "n", F.sum("docs").over(by_term).alias("lang_docs"), F.sum("n").over(by_term).alias("lang_n"))
                  .where((F.col("term") == "") | (F.col("lang_docs") >= least_docs)).drop("lang_docs"), "source-terms")

    terms = kept.where("term <> ''")
    vocabulary = terms.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(vocabulary, "lang", "left") \
        .select("lang", "source", "total", F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total")
    totals = stored(totals.withColumn("absent", F.when(F.col("terms") > 0, _probability(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)), "source-totals")
    scored = terms.join(totals, ["lang", "source"]).withColumns({
        "p": _probability(F.col("n"), F.col("total"), F.col("terms")), "q": _probability(F.col("lang_n"), F.col("lang_total"), F.col("terms"))})

    size = totals.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    shards = size // SHARD_CELLS + 8
    blocks = scored.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "source", "term", "p").unionByName(
        totals.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "source",
                      F.lit(None).cast("string").alias("term"), F.col("absent").alias("p")))
    pairs = blocks.groupBy("lang", "shard").applyInArrow(_shard_distances, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = scored.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    ranked = [part.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(name))
              for part, name in ((pairs, "pair"), (more, "term"))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)) \
        .select("lang", "source", "part", "item", "value", "rank")


def source_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language and the terms typical of each source."""
    return source_divergence(read_corpus(spark, data_dir))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
vocabulary AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30),
sizes AS (SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM vocabulary GROUP BY lang),
sources AS (SELECT DISTINCT lang, source FROM docs),
found AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN vocabulary USING (lang, term) GROUP BY ALL),
filled AS (
  SELECT s.lang, s.source, v.term, v.lang_n, coalesce(f.n, 0) AS n
  FROM sources s JOIN vocabulary v USING (lang) LEFT JOIN found f USING (lang, source, term)),
scored AS (
  SELECT f.*, 1 + (1000000000::HUGEINT * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p,
         1 + (1000000000::HUGEINT * (lang_n + 5)) // (lang_total + 5 * v) AS q
  FROM filled f JOIN sizes USING (lang)),
found_pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM scored a JOIN scored b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
results AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN found_pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM scored WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
         CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
  FROM results)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 50
"""
