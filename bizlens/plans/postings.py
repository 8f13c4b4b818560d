"""Scraped job ads: application-rate labels and rule-based text features.

Raw postings repeat (re-scraped with changed fields) and every text column can
be NULL. Feature jobs return one row per input row; labelling and modelling
keep the first row per job id in file order, found with a min-by aggregate
over the row's file position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions import text as tx
from bizlens.sources.tables import SCHEMAS, read_table, read_with_position


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_postings")


def first_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row of each job id in file order."""
    df = read_with_position(spark, data_dir, "job_postings")
    cols = [f.name for f in SCHEMAS["job_postings"].fields]
    first = df.groupBy("job_ID").agg(
        F.min_by(F.struct(*cols), F.struct("_file", "_row")).alias("r"))
    return first.select("r.*")


def rate_labels(postings: DataFrame) -> DataFrame:
    """Hours since posting, applications, rate and the above-average label."""
    hours = tx.hours_since_posted(F.col("posted_day_ago"))
    apps = tx.to_number(F.col("no_of_application"))
    base = postings.select("*", hours.alias("hours"), apps.alias("applications"))
    base = base.withColumn("rate", F.when(F.col("hours") != 0, F.col("applications") / F.col("hours")))
    mean_rate = base.select(F.avg("rate")).scalar()
    return base.withColumn("above_avg", F.coalesce((F.col("rate") > mean_rate).cast("int"), F.lit(0)))


def posting_rate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job id: hours since posting, applications, rate and above_avg."""
    return rate_labels(first_per_job(spark, data_dir)).select(
        "job_ID", "hours", "applications", "rate", "above_avg")


def term_lift(texts: DataFrame, text: str, label: str) -> DataFrame:
    """For every word and pair of consecutive words, how much more often the texts that have it carry the label.

    Words are runs of letters and combining marks, in lower case. Returns ``term``, ``postings`` that have it, the
    mean label with and without it, and the z score of the difference of these shares."""
    total = texts.agg(F.count("*").alias("n"), F.sum(label).alias("hits")).first()
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]++"), F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    terms = texts.select(F.col(label).alias("label"), words.alias("words")).where(F.size("words") > 0) \
        .select("label", F.explode(F.array_distinct(F.concat("words", pairs))).alias("term"))
    found = terms.groupBy("term").agg(F.count("*").alias("postings"), F.sum("label").alias("hits"))
    n, m, share = F.col("postings"), F.lit(total["n"]) - F.col("postings"), (total["hits"] or 0) / max(total["n"], 1)
    found = found.select("term", "postings", (F.col("hits") / n).alias("share_with"), F.try_divide(F.lit(total["hits"]) - F.col("hits"), m).alias("share_without"))
    error = F.sqrt(F.lit(share * (1 - share)) * (1 / n + F.try_divide(F.lit(1), m)))
    return found.withColumn("z", F.try_divide(F.col("share_with") - F.col("share_without"), error))


def posting_term_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words and phrases of job ads go with above-average application rates; ads without a known rate are left out."""
    return term_lift(rate_labels(first_per_job(spark, data_dir)).where("rate is not null"), "job_details", "above_avg")


def posting_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indian state or territory named in the location, else 'Multi-state Jobs'."""
    return _raw(spark, data_dir).select("job_ID", "location",
                                        tx.resolve_region(F.col("location")).alias("region"))


def perk_flags(details: Column, synonyms: dict[str, list[str]] | None = None) -> list[Column]:
    out = []
    for cat, words in tx.PERK_LEXICON.items():
        terms = list(words) + list((synonyms or {}).get(cat, []))
        out.append(tx.any_substring(details, terms).cast("int").alias(cat))
    return out


def lexicon_from_table(synonyms: DataFrame) -> dict[str, list[str]]:
    """Synonym table (category, term) as lists per category; a lexicon is a
    small, bounded dimension, so it is gathered once and inlined."""
    out: dict[str, list[str]] = {}
    for r in synonyms.select("category", "term").distinct().collect():
        out.setdefault(r["category"], []).append(r["term"])
    return out


def posting_perk_flags(postings: DataFrame, synonyms: DataFrame | None = None) -> DataFrame:
    syn = lexicon_from_table(synonyms) if synonyms is not None else None
    return postings.select("job_ID", *perk_flags(F.col("job_details"), syn))


def perk_lexicon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefits, culture and growth keyword flags of each description."""
    return posting_perk_flags(_raw(spark, data_dir))


def years_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of experience each description asks for."""
    return _raw(spark, data_dir).select(
        "job_ID", tx.years_required(F.col("job_details")).alias("years"))


def degree_columns(details: Column) -> list[Column]:
    return [tx.any_substring(details, terms, lower=True).cast("int").alias(name)
            for name, terms in tx.DEGREE_TERMS.items()]


def degree_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent bachelor, master and PhD flags of each description."""
    return _raw(spark, data_dir).select("job_ID", *degree_columns(F.col("job_details")))


def level_and_job_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience level and job type named first in the employment field."""
    f = F.col("full_time_remote")
    return _raw(spark, data_dir).select(
        "job_ID", tx.first_listed(f, tx.EXPERIENCE_LEVELS).alias("experience_level"),
        tx.first_listed(f, tx.JOB_TYPES).alias("job_type"))


def employer_size_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company size range, industry and size rank from the employer field."""
    e = F.col("no_of_employ")
    rng = tx.employee_range(e)
    return _raw(spark, data_dir).select("job_ID", rng.alias("employee_range"),
                                        tx.industry_of(e).alias("industry"),
                                        tx.size_rank(rng).alias("size_rank"))


def industry_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of eleven industry categories by keyword, else 'Other'."""
    ind = tx.industry_of(F.col("no_of_employ"))
    return _raw(spark, data_dir).select("job_ID", ind.alias("industry"),
                                        tx.industry_category(ind).alias("category"))


def impute_followers(postings: DataFrame) -> DataFrame:
    base = postings.select("*", tx.follower_count(F.col("linkedin_followers")).alias("followers"))
    mean = base.where(F.col("followers") != 0).select(F.avg("followers")).scalar()
    return base.withColumn("followers_filled",
                           F.when(F.col("followers") == 0, mean)
                           .otherwise(F.col("followers").cast("double")))


def follower_count_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed follower counts with missing or zero counts set to the mean."""
    return impute_followers(_raw(spark, data_dir)).select("job_ID", "followers", "followers_filled")


def role_columns() -> list[Column]:
    job = F.lower(F.col("job"))
    return [F.coalesce(job.contains(p), F.lit(False)).alias(name)
            for name, p in tx.ROLE_PHRASES.items()]


def role_and_length_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role flags from the title, named hiring person flag, description length."""
    return _raw(spark, data_dir).select(
        "job_ID", *role_columns(),
        F.col("Hiring_person").isNotNull().cast("int").alias("hiring_person"),
        F.coalesce(F.length("job_details"), F.lit(0)).cast("int").alias("details_length"))


# ---------------------------------------------------------------- equivalent SQL

_WS = r"[\t\n\x{0B}\f\r\x{85}\pZ]"
_SQL_REGION_RULES = " ".join(
    f"WHEN {' OR '.join(f'contains(lower(location), {chr(39)}{w}{chr(39)})' for w in words)} "
    f"THEN '{label}'" for words, label in tx.region_rules())

POSTING_REGION_SQL = f"""
SELECT job_ID, location, CASE {_SQL_REGION_RULES} ELSE 'Multi-state Jobs' END AS region
FROM job_postings
"""

_SQL_INDUSTRY_RULES = " ".join(
    f"WHEN {' OR '.join(f'contains(lower(industry), {chr(39)}{w}{chr(39)})' for w in words)} "
    f"THEN '{label}'" for words, label in tx.INDUSTRY_RULES)

INDUSTRY_CATEGORY_SQL = f"""
WITH i AS (SELECT job_ID, CASE WHEN regexp_matches(no_of_employ, '·{_WS}+([^\\n]*)')
                               THEN regexp_extract(no_of_employ, '·{_WS}+([^\\n]*)', 1) END AS industry
           FROM job_postings)
SELECT job_ID, industry,
       CASE WHEN industry IS NULL THEN NULL {_SQL_INDUSTRY_RULES} ELSE 'Other' END AS category
FROM i
"""

EMPLOYER_SIZE_INDUSTRY_SQL = f"""
WITH e AS (
  SELECT job_ID,
         CASE WHEN regexp_matches(no_of_employ, '^([^\\n]*?){_WS}+employees')
              THEN regexp_extract(no_of_employ, '^([^\\n]*?){_WS}+employees', 1) END AS employee_range,
         CASE WHEN regexp_matches(no_of_employ, '·{_WS}+([^\\n]*)')
              THEN regexp_extract(no_of_employ, '·{_WS}+([^\\n]*)', 1) END AS industry
  FROM job_postings),
l AS (SELECT *, TRY_CAST(split_part(replace(replace(employee_range, '+', ''), ',', ''), '-', 1) AS BIGINT) AS low
      FROM e)
SELECT job_ID, employee_range, industry,
       CAST(CASE WHEN low <= 50 THEN 1 WHEN low <= 500 THEN 2 WHEN low <= 5000 THEN 3
                 WHEN low IS NOT NULL THEN 4 END AS INTEGER) AS size_rank
FROM l
"""

_Y1 = f"(?i)([0-9]+)(?:-|{_WS}?to{_WS}?)([0-9]+){_WS}years"
_Y2 = f"(?i)([0-9]+){_WS}?\\+{_WS}?years"
_Y3 = f"(?i)(?:at least{_WS})?([0-9]+){_WS}years"

YEARS_REQUIRED_SQL = f"""
SELECT job_ID,
       CASE WHEN regexp_matches(job_details, '{_Y1}')
                 THEN greatest(TRY_CAST(regexp_extract(job_details, '{_Y1}', 1) AS INTEGER),
                               TRY_CAST(regexp_extract(job_details, '{_Y1}', 2) AS INTEGER))
            WHEN regexp_matches(job_details, '{_Y2}') THEN TRY_CAST(regexp_extract(job_details, '{_Y2}', 1) AS INTEGER)
            WHEN regexp_matches(job_details, '{_Y3}') THEN TRY_CAST(regexp_extract(job_details, '{_Y3}', 1) AS INTEGER)
       END AS years
FROM job_postings
"""


def _sql_any(col: str, words: list[str], lower: bool) -> str:
    c = f"lower({col})" if lower else col
    return "(" + " OR ".join(f"contains({c}, '{w}')" for w in words) + ")"


DEGREE_FLAGS_SQL = "SELECT job_ID, " + ", ".join(
    f"CAST(coalesce({_sql_any('job_details', t, True)}, false) AS INTEGER) AS {n}"
    for n, t in tx.DEGREE_TERMS.items()) + " FROM job_postings"

PERK_LEXICON_FLAGS_SQL = "SELECT job_ID, " + ", ".join(
    f"CAST(coalesce({_sql_any('job_details', t, False)}, false) AS INTEGER) AS {n}"
    for n, t in tx.PERK_LEXICON.items()) + " FROM job_postings"


def _sql_first(col: str, vocab: list[str]) -> str:
    return "CASE " + " ".join(f"WHEN contains({col}, '{w}') THEN '{w}'" for w in vocab) + " END"


LEVEL_AND_JOB_TYPE_SQL = (
    f"SELECT job_ID, {_sql_first('full_time_remote', tx.EXPERIENCE_LEVELS)} AS experience_level, "
    f"{_sql_first('full_time_remote', tx.JOB_TYPES)} AS job_type FROM job_postings")

FOLLOWER_COUNT_IMPUTE_SQL = """
WITH f AS (SELECT job_ID, coalesce(TRY_CAST(trim(replace(replace(linkedin_followers, ',', ''), ' followers', ''))
                                            AS BIGINT), 0) AS followers FROM job_postings)
SELECT job_ID, followers,
       CASE WHEN followers = 0 THEN (SELECT avg(followers) FROM f WHERE followers <> 0)
            ELSE CAST(followers AS DOUBLE) END AS followers_filled
FROM f
"""

ROLE_AND_LENGTH_FLAGS_SQL = "SELECT job_ID, " + ", ".join(
    f"coalesce(contains(lower(job), '{p}'), false) AS {n}" for n, p in tx.ROLE_PHRASES.items()) + \
    ", CAST(Hiring_person IS NOT NULL AS INTEGER) AS hiring_person, " \
    "CAST(coalesce(length(job_details), 0) AS INTEGER) AS details_length FROM job_postings"

POSTING_RATE_LABELS_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_ID ORDER BY file_row_number) AS rn
                 FROM read_parquet(getvariable('job_postings_path'), file_row_number = true))
  WHERE rn = 1),
h AS (
  SELECT job_ID,
         CASE WHEN contains(posted_day_ago, 'minute') THEN TRY_CAST(regexp_extract(posted_day_ago, '^\\s*(\\S+)', 1) AS INTEGER) / 60.0
              WHEN contains(posted_day_ago, 'day') THEN TRY_CAST(regexp_extract(posted_day_ago, '^\\s*(\\S+)', 1) AS INTEGER) * 24.0
              WHEN contains(posted_day_ago, 'hour') THEN CAST(TRY_CAST(regexp_extract(posted_day_ago, '^\\s*(\\S+)', 1) AS INTEGER) AS DOUBLE)
              ELSE TRY_CAST(trim(posted_day_ago) AS DOUBLE) END AS hours,
         TRY_CAST(trim(no_of_application) AS DOUBLE) AS applications
  FROM first),
r AS (SELECT *, CASE WHEN hours <> 0 THEN applications / hours END AS rate FROM h)
SELECT job_ID, hours, applications, rate,
       CASE WHEN rate > (SELECT avg(rate) FROM r) THEN 1 ELSE 0 END AS above_avg
FROM r
"""
