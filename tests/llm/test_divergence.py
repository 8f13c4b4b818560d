"""Source divergence against SQL and on small texts."""

import duckdb
import pytest

from bizlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def by_sql(documents) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == by_sql(docs.toArrow())


def test_small_texts(spark):
    """Nulls, no terms, ties, repeated rows, a language without any common term, a text of 2 MB."""
    texts = ["Zoo apple", "zoo ÉCLAIR éclair", "apple, APPLE;pear", "", None, "12 + 3", "\0nul\x7fend", "pear " * 400_000]
    rows = [(i, texts[i % 8], ["en", None, "xx"][i % 3] if i % 7 else "yy", f"s{i % 5}" if i % 11 else None, "taken", 1) for i in range(400)]
    docs = spark.createDataFrame(rows + rows[:40], SCHEMA)
    got = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    assert got == by_sql(docs.toArrow()) and {"pair", "term"} == {r[2] for r in got}
    assert [r for r in got if r[0] == "yy" and r[4] > 0] == []


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_do_not_depend_on_what_a_task_holds(spark, sf001, monkeypatch):
    batch = spark.read.parquet(f"{sf001}/documents.parquet").na.fill("").select("lang", "source", "text").toArrow().to_batches()
    whole = divergence.pa.Table.from_batches(divergence.count_terms(iter(batch)))
    monkeypatch.setattr(divergence, "COUNTS_AT_ONCE", 5000)
    monkeypatch.setattr(divergence, "CHARS_AT_ONCE", 20_000)
    parts = divergence._merged([divergence.pa.Table.from_batches(divergence.count_terms(iter(batch)))])
    order = [("lang", "ascending"), ("source", "ascending"), ("term", "ascending")]
    assert parts.sort_by(order) == whole.combine_chunks().sort_by(order)
