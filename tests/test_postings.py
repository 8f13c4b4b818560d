import pytest

from bizlens.plans import postings as po
from tests.conftest import data_root
from tests.support import assert_matches_sql

CASES = [
    (po.posting_region, po.POSTING_REGION_SQL),
    (po.industry_category, po.INDUSTRY_CATEGORY_SQL),
    (po.employer_size_industry, po.EMPLOYER_SIZE_INDUSTRY_SQL),
    (po.years_required, po.YEARS_REQUIRED_SQL),
    (po.degree_flags, po.DEGREE_FLAGS_SQL),
    (po.perk_lexicon_flags, po.PERK_LEXICON_FLAGS_SQL),
    (po.level_and_job_type, po.LEVEL_AND_JOB_TYPE_SQL),
    (po.follower_count_impute, po.FOLLOWER_COUNT_IMPUTE_SQL),
    (po.role_and_length_flags, po.ROLE_AND_LENGTH_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_posting_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rate_labels_match_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    sql = po.POSTING_RATE_LABELS_SQL.replace(
        "getvariable('job_postings_path')", f"'{data_dir}/job_postings.parquet'")
    assert_matches_sql(po.posting_rate_labels(spark, data_dir), sql, data_dir)


def test_text_rule_examples(spark):
    # Texts made up for the test.
    from pyspark.sql import functions as F

    from bizlens.functions import text as tx
    rows = [("10+ years or 2-4 years",), ("at least 3 years",), ("1 year",), ("5 years",),
            (None,), ("3 to 5 years",), ("2 + years",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(tx.years_required(F.col("t"))).collect()]
    assert got == [4, 3, None, 5, None, 5, 2]
    loc = spark.createDataFrame([("Delhi or Mumbai",), ("Hyderabad, Andhra Pradesh",), (None,),
                                 ("Port Blair, Andaman and Nicobar Islands",)], "l string")
    got = [r[0] for r in loc.select(tx.resolve_region(F.col("l"))).collect()]
    assert got == ["Maharashtra", "Andhra Pradesh", "Multi-state Jobs", "Andaman And Nicobar Islands"]
    ranges = spark.createDataFrame([("11-50",), ("51-200",), ("1,001-5,000",), ("10,001+",), (None,)],
                                   "r string")
    got = [r[0] for r in ranges.select(tx.size_rank(F.col("r"))).collect()]
    assert got == [1, 2, 3, 4, None]
    ind = spark.createDataFrame([("Hospitals",), ("Oil & Energy",), ("Zoos",), (None,)], "i string")
    got = [r[0] for r in ind.select(tx.industry_category(F.col("i"))).collect()]
    assert got == ["IT & Software", "Energy & Environment", "Other", None]
    hrs = spark.createDataFrame([("30 minutes",), ("3 hours",), ("2 days",), ("1 week",), ("5",),
                                 (None,)], "h string")
    got = [r[0] for r in hrs.select(tx.hours_since_posted(F.col("h"))).collect()]
    assert got == [0.5, 3.0, 48.0, None, 5.0, None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_term_lift_matches_a_plain_count(spark, folder):
    import math
    from collections import defaultdict

    import regex
    data_dir = f"{data_root()}/{folder}"
    rows = [(r["job_details"], r["above_avg"]) for r in po.rate_labels(po.first_per_job(spark, data_dir)).where("rate is not null").collect()]
    found, total, share = defaultdict(list), sum(label for _, label in rows), sum(label for _, label in rows) / len(rows)
    for text, label in rows:
        words = regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
        for term in {*words, *map(" ".join, zip(words, words[1:]))}:
            found[term].append(label)
    got = {r["term"]: r for r in po.posting_term_lift(spark, data_dir).collect()}
    assert got.keys() == found.keys()
    for term, labels in found.items():
        row, n, m = got[term], len(labels), len(rows) - len(labels)
        assert row["postings"] == n and row["share_with"] == pytest.approx(sum(labels) / n, abs=1e-12)
        if m == 0:
            assert row["share_without"] is None and row["z"] is None
            continue
        without = (total - sum(labels)) / m
        assert row["share_without"] == pytest.approx(without, abs=1e-12)
        assert row["z"] == pytest.approx((sum(labels) / n - without) / math.sqrt(share * (1 - share) * (1 / n + 1 / m)), abs=1e-9)


def test_term_lift_of_odd_texts(spark):
    # Texts made up for the test.
    rows = [("Top pay, TOP pay", 1), (None, 0), ("", 1), ("12 34", 0), ("top", 1)]
    got = {r["term"]: (r["postings"], r["share_with"]) for r in po.term_lift(spark.createDataFrame(rows, "t string, y int"), "t", "y").collect()}
    assert got == {"top": (2, 1.0), "pay": (1, 1.0), "top pay": (1, 1.0), "pay top": (1, 1.0)}
    assert po.term_lift(spark.createDataFrame([("a b", 1)], "t string, y int"), "t", "y").where("z is null and share_without is null").count() == 3
    assert po.term_lift(spark.createDataFrame([], "t string, y int"), "t", "y").count() == 0
