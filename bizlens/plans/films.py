"""Film records: people's track records, group encodings, interquartile
outliers, box-plot statistics, a Gaussian linear model of the score with full
inference, ten-fold cross-validation, an orthogonal polynomial basis,
studentized residual outliers and the modelling feature table.

Films are ordered by release year, then id. The linear model is fitted from
distributed cross-products (two passes) and cross-validated from one grouped
pass that yields each fold's products.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.hashing import hash_fold
from bizlens.functions.stats import t_two_sided_p
from bizlens.operators import linear, profile
from bizlens.operators.windows import prior_stats
from bizlens.session import materialize, run_dir
from bizlens.sources.tables import read_table

DEFAULT_PRIOR_MEAN = 6.0
ROLES = ["director", "cinematographer", "actor1", "actor2", "actor3"]
GENRES = ["action", "thriller", "musical", "horror", "drama", "animation", "crime"]


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def person_history(films: DataFrame, person_cols: list[str]) -> DataFrame:
    """(person, movie_id) → number of the person's earlier films and the
    count and sum of their scores; a film counts once per person."""
    people = None
    for c in person_cols:
        part = films.select(F.col(c).alias("person"), "movie_id", "release_year", "imdb_score")
        people = part if people is None else people.unionByName(part)
    people = people.where(F.col("person").isNotNull()).dropDuplicates(["person", "movie_id"])
    return prior_stats(people, "person", "release_year", "movie_id", "imdb_score")


def history_features(films: DataFrame) -> DataFrame:
    """Per film and role: earlier films of that person and their mean score
    (6 when there is no earlier score); actors share one history."""
    hist = {"director": person_history(films, ["director"]),
            "cinematographer": person_history(films, ["cinematographer"]),
            "actor": person_history(films, ["actor1", "actor2", "actor3"])}
    out = films.select("movie_id", *ROLES)
    for role in ROLES:
        h = hist["actor" if role.startswith("actor") else role]
        h = h.select(F.col("person").alias(role), "movie_id",
                     F.col("prior_count").cast("int").alias(f"{role}_count"),
                     F.coalesce(F.try_divide(F.col("prior_sum"), F.col("prior_values")),
                                F.lit(DEFAULT_PRIOR_MEAN)).alias(f"{role}_mean"))
        out = out.join(h, [role, "movie_id"], "left")
    return out.select("movie_id", *[c for r in ROLES for c in (f"{r}_count", f"{r}_mean")])


def film_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier films and their mean score for each film's director,
    cinematographer and three lead actors."""
    return history_features(_films(spark, data_dir))


def group_encodings(films: DataFrame) -> DataFrame:
    """Distributor film count and mean score, director's best score."""
    dist = films.where(F.col("distributor").isNotNull()).groupBy("distributor").agg(
        F.count("*").alias("distributor_films"), F.avg("imdb_score").alias("distributor_mean_score"))
    direc = films.groupBy("director").agg(F.max("imdb_score").alias("director_max"))
    return films.select("movie_id", "distributor", "director") \
        .join(dist, "distributor", "left").join(direc, films["director"].eqNullSafe(direc["director"]),
                                                "left") \
        .select("movie_id", "distributor_films", "distributor_mean_score", "director_max")


def distributor_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's distributor count and mean score and its director's best."""
    return group_encodings(_films(spark, data_dir))


def news_log(films: DataFrame) -> Column:
    return F.log2(F.col("nb_news_articles").cast("double") + 1.0)


def outlier_flags(films: DataFrame) -> DataFrame:
    """Interquartile outliers in log news coverage and popularity meter,
    fences computed once from the unfiltered table."""
    base = films.withColumn("news_log", news_log(films))
    n_lo, n_hi = profile.iqr_fences(base, "news_log")
    m_lo, m_hi = profile.iqr_fences(base, "movie_meter_IMDBpro")

    def flag(c: str, lo, hi) -> Column:
        if lo is None:
            return F.lit(False)
        return F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))

    return base.select("*", flag("news_log", n_lo, n_hi).alias("news_outlier"),
                       flag("movie_meter_IMDBpro", m_lo, m_hi).alias("meter_outlier")) \
        .withColumn("kept", ~F.col("news_outlier") & ~F.col("meter_outlier"))


def film_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier flags in log news coverage and popularity meter per film."""
    return outlier_flags(_films(spark, data_dir)).select(
        "movie_id", "news_log", "news_outlier", "meter_outlier", "kept")


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of film score per maturity rating."""
    return profile.box_stats(_films(spark, data_dir), "maturity_rating", "imdb_score")


# ---------------------------------------------------------------- linear model

MODEL_TERMS = ["news_log", "movie_meter_IMDBpro", "duration"] + GENRES


def model_rows(films: DataFrame) -> DataFrame:
    kept = outlier_flags(films).where("kept")
    return kept.select("movie_id", "imdb_score", *MODEL_TERMS).na.drop()


def _features() -> dict[str, Column]:
    return {t: F.col(t) for t in MODEL_TERMS}


def film_glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian linear model of score on news, popularity, duration and
    genres after outlier removal: estimates, standard errors, t and p values,
    residual deviance and AIC."""
    rows = model_rows(_films(spark, data_dir)).transform(materialize)
    fit = linear.fit_ols(rows, _features(), F.col("imdb_score"))
    k = len(fit.kept) + 1
    aic = fit.n * math.log(2 * math.pi * fit.rss / fit.n) + fit.n + 2 * (k + 1) if fit.n else None
    out = [(t, b, se, tv, p, fit.n, fit.rss, aic) for t, b, se, tv, p in fit.table()]
    return spark.createDataFrame(
        out, "term string, estimate double, std_error double, t_value double, p_value double, "
             "n bigint, residual_deviance double, aic double")


def cross_validate(spark: SparkSession, rows: DataFrame, k: int = 10) -> DataFrame:
    """K-fold squared error from one grouped pass: each fold's fit uses the
    total cross-products minus the fold's own."""
    rows = rows.withColumn("fold", hash_fold("movie_id", k))
    grouped = linear.centered_moments(rows, _features(), F.col("imdb_score"), group="fold")
    fits = {f: linear.solve_ols(linear.moments_without(grouped, f)) for f in grouped["parts"]}
    pred = F.lit(None).cast("double")
    for f, fit in fits.items():
        pred = F.when(F.col("fold") == f, fit.prediction(_features())).otherwise(pred)
    err = rows.select("fold", F.pow(pred - F.col("imdb_score"), 2).alias("e2"))
    per = err.groupBy("fold").agg(F.count("*").alias("n"), F.avg("e2").alias("mse"))
    total = per.agg(F.sum("n").alias("n"),
                    (F.sum(F.col("n") * F.col("mse")) / F.sum("n")).alias("mse"))
    return per.select(F.col("fold").cast("int"), "n", "mse").unionByName(
        total.select(F.lit(None).cast("int").alias("fold"), "n", "mse"))


def film_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validated squared error per fold and overall."""
    return cross_validate(spark, model_rows(_films(spark, data_dir)).transform(materialize))


def duration_poly_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orthonormal degree-two polynomial basis of duration (as R's poly)."""
    films = _films(spark, data_dir).where(F.col("duration").isNotNull())
    x = F.col("duration").cast("double")
    mean = films.select(F.avg(x)).scalar()
    t = x - mean
    mom = films.agg(F.count("*").alias("n"), F.sum(t * t).alias("s2"),
                    F.sum(t * t * t).alias("s3")).first()
    n, s2, s3 = mom["n"], mom["s2"], mom["s3"]
    if not s2:
        return films.select("movie_id", F.lit(None).cast("double").alias("p1"),
                            F.lit(None).cast("double").alias("p2"))
    a, b = s2 / n, s3 / s2
    resid = t * t - F.lit(a) - F.lit(b) * t
    norm2 = films.select(F.sum(resid * resid)).first()[0]
    p2 = resid / math.sqrt(norm2) if norm2 and norm2 > 0 else F.lit(None).cast("double")
    return films.select("movie_id", (t / math.sqrt(s2)).alias("p1"), p2.alias("p2"))


def film_residual_outliers(spark: SparkSession, data_dir: str, top: int = 10,
                           alpha: float = 0.05) -> DataFrame:
    """Externally studentized residuals with Bonferroni p-values: up to ten
    largest |rstudent| below the significance level, else the single top row."""
    rows = model_rows(_films(spark, data_dir)).transform(materialize)
    feats = _features()
    fit = linear.fit_ols(rows, feats, F.col("imdb_score"))
    p = len(fit.kept) + 1
    df_out = fit.n - p - 1
    e = F.col("imdb_score") - fit.prediction(feats)
    h = fit.leverage(feats)
    # A film that alone carries a feature is fitted exactly: its residual says nothing.
    scored = rows.select("movie_id", e.alias("e"), h.alias("h")).where(F.col("h") < 1 - 1e-9)
    s_i = F.sqrt((F.lit(fit.rss) - F.col("e") * F.col("e") / (1 - F.col("h"))) / F.lit(df_out))
    scored = scored.select("movie_id", (F.col("e") / (s_i * F.sqrt(1 - F.col("h")))).alias("rstudent"))
    best = scored.orderBy(F.abs("rstudent").desc(), "movie_id").limit(top).collect()
    out = []
    for r in best:
        pu = t_two_sided_p(r["rstudent"], df_out)
        out.append((r["movie_id"], r["rstudent"], pu, min(1.0, fit.n * pu) if pu is not None else None))
    significant = [o for o in out if o[3] is not None and o[3] < alpha]
    chosen = significant if significant else out[:1]
    return spark.createDataFrame(chosen, "movie_id bigint, rstudent double, p_unadjusted double, "
                                         "p_bonferroni double")


# ---------------------------------------------------------------- feature table

AS_OF_YEAR = 2023
# Rating labels merged into broader maturity groups.
MATURITY_GROUPS = {"Approved": "PG", "PG-13": "PG", "Passed": "PG", "TV-14": "PG",
                   "TV-G": "G", "GP": "G", "NC-17": "R", "X": "R", "M": "R"}
ACADEMY_MONTHS = ["Sep", "Oct", "Nov"]


def feature_table(films: DataFrame) -> DataFrame:
    """The modelling feature table: release age and decade, scaled budget and
    popularity, log news, duration bands, country, season and genre flags,
    distributor flags, group encodings, merged maturity dummies and history."""
    stats = films.agg(F.avg("movie_budget").alias("bm"), F.stddev_samp("movie_budget").alias("bs"),
                      F.max("movie_budget").alias("bx"), F.avg("movie_meter_IMDBpro").alias("mm"),
                      F.stddev_samp("movie_meter_IMDBpro").alias("ms")).first()
    country = F.trim(F.regexp_replace("country", r"[\t\n\r]", ""))
    years = F.lit(AS_OF_YEAR) - F.col("release_year") + 1
    budget_z = F.try_divide(F.col("movie_budget") - F.lit(stats["bm"]), F.lit(stats["bs"]))
    budget_max = F.try_divide(F.col("movie_budget"), F.lit(stats["bx"]))
    rating = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in MATURITY_GROUPS.items()
                                                    for x in kv]), F.col("maturity_rating")),
                        F.col("maturity_rating"))
    base = films.select(
        "movie_id", "imdb_score",
        (country == "USA").cast("int").alias("country_usa"),
        (country == "UK").cast("int").alias("country_uk"),
        F.col("release_month").isin(*ACADEMY_MONTHS).cast("int").alias("academy_months"),
        years.alias("years_released"), F.ceil(years / 10).cast("int").alias("decade"),
        budget_z.alias("budget_z"), budget_max.alias("budget_max"),
        (years * budget_z).alias("years_budget_z"), (years * budget_max).alias("years_budget_max"),
        news_log(films).alias("news_log"),
        (F.col("duration") <= 100).cast("int").alias("duration_0_100"),
        ((F.col("duration") > 100) & (F.col("duration") <= 150)).cast("int").alias("duration_100_150"),
        (F.col("duration") > 150).cast("int").alias("duration_150"),
        F.try_divide(F.col("movie_meter_IMDBpro") - F.lit(stats["mm"]), F.lit(stats["ms"]))
        .alias("meter_z"),
        *GENRES,
        *[F.coalesce(F.lower("genres").contains(g), F.lit(False)).cast("int").alias(g)
          for g in ["comedy", "biography", "documentary"]],
        *[F.coalesce(F.lower("distributor").contains(d), F.lit(False)).cast("int").alias(d)
          for d in ["disney", "universal"]],
        *[(rating == g).cast("int").alias(f"maturity_{g}") for g in ["G", "PG", "R"]])
    base = base.withColumn("comedy_disney", F.col("comedy") * F.col("disney")) \
        .withColumn("animation_universal", F.col("animation") * F.col("universal"))
    return base.join(group_encodings(films), "movie_id").join(history_features(films), "movie_id")


def film_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film modelling feature table, one row per film."""
    return feature_table(_films(spark, data_dir))


def film_score_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the score model after outlier removal, write its coefficient table
    and ten-fold error, and score the films that have no score yet."""
    out_dir = out_dir or run_dir(spark, "film_score_model")
    films = _films(spark, data_dir)
    rows = model_rows(films).transform(materialize)
    fit = linear.fit_ols(rows, _features(), F.col("imdb_score"))
    spark.createDataFrame(fit.table(), "term string, estimate double, std_error double, "
                                       "t_value double, p_value double") \
        .write.mode("errorifexists").parquet(f"{out_dir}/coefficients")
    cross_validate(spark, rows).write.mode("errorifexists").parquet(f"{out_dir}/cross_validation")
    new = films.where(F.col("imdb_score").isNull()).withColumn("news_log", news_log(films))
    return new.select("movie_id", fit.prediction(_features()).alias("predicted_score"))


# ---------------------------------------------------------------- equivalent SQL

def _history_sql(role_cols: list[str]) -> str:
    parts = " UNION ".join(
        f"SELECT {c} AS person, movie_id, release_year, imdb_score FROM films WHERE {c} IS NOT NULL"
        for c in role_cols)
    return f"""(SELECT person, movie_id,
        count(*) OVER w AS n, count(imdb_score) OVER w AS c, sum(imdb_score) OVER w AS s
      FROM ({parts}) p
      WINDOW w AS (PARTITION BY person ORDER BY release_year, movie_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def _role_sql(role: str, hist: str) -> str:
    return (f"CAST({hist}_{role}.n AS INTEGER) AS {role}_count, "
            f"CASE WHEN f.{role} IS NULL THEN NULL "
            f"ELSE coalesce({hist}_{role}.s / nullif({hist}_{role}.c, 0), 6.0) END AS {role}_mean")


FILM_HISTORY_FEATURES_SQL = f"""
WITH hd AS {_history_sql(['director'])},
hc AS {_history_sql(['cinematographer'])},
ha AS {_history_sql(['actor1', 'actor2', 'actor3'])}
SELECT f.movie_id,
       {_role_sql('director', 'h')}, {_role_sql('cinematographer', 'h')},
       {_role_sql('actor1', 'h')}, {_role_sql('actor2', 'h')}, {_role_sql('actor3', 'h')}
FROM films f
LEFT JOIN hd h_director ON h_director.person = f.director AND h_director.movie_id = f.movie_id
LEFT JOIN hc h_cinematographer ON h_cinematographer.person = f.cinematographer
     AND h_cinematographer.movie_id = f.movie_id
LEFT JOIN ha h_actor1 ON h_actor1.person = f.actor1 AND h_actor1.movie_id = f.movie_id
LEFT JOIN ha h_actor2 ON h_actor2.person = f.actor2 AND h_actor2.movie_id = f.movie_id
LEFT JOIN ha h_actor3 ON h_actor3.person = f.actor3 AND h_actor3.movie_id = f.movie_id
"""

DISTRIBUTOR_ENCODING_SQL = """
SELECT movie_id,
       CASE WHEN distributor IS NOT NULL THEN count(*) OVER (PARTITION BY distributor) END AS distributor_films,
       CASE WHEN distributor IS NOT NULL THEN avg(imdb_score) OVER (PARTITION BY distributor) END
         AS distributor_mean_score,
       max(imdb_score) OVER (PARTITION BY director) AS director_max
FROM films
"""

FILM_SCORE_OUTLIERS_SQL = """
WITH b AS (SELECT *, log2(CAST(nb_news_articles AS DOUBLE) + 1) AS news_log FROM films),
q AS (SELECT quantile_cont(news_log, 0.25) AS n1, quantile_cont(news_log, 0.75) AS n3,
             quantile_cont(movie_meter_IMDBpro, 0.25) AS m1, quantile_cont(movie_meter_IMDBpro, 0.75) AS m3 FROM b),
f AS (SELECT movie_id, news_log,
             coalesce(news_log < n1 - 1.5 * (n3 - n1) OR news_log > n3 + 1.5 * (n3 - n1), false) AS news_outlier,
             coalesce(movie_meter_IMDBpro < m1 - 1.5 * (m3 - m1) OR movie_meter_IMDBpro > m3 + 1.5 * (m3 - m1), false)
               AS meter_outlier
      FROM b, q)
SELECT *, NOT news_outlier AND NOT meter_outlier AS kept FROM f
"""

SCORE_BOX_STATS_SQL = """
WITH v AS (SELECT maturity_rating, imdb_score AS x FROM films WHERE imdb_score IS NOT NULL),
q AS (SELECT maturity_rating, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY maturity_rating)
SELECT q.maturity_rating, q.n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON v.maturity_rating IS NOT DISTINCT FROM q.maturity_rating
GROUP BY q.maturity_rating, q.n, q.q1, q.median, q.q3
"""
