import struct
import zlib

import numpy as np
import pytest

from bizlens.plans import films as fm
from tests.conftest import data_root
from tests.support import assert_matches_sql, duckdb_rows

CASES = [
    (fm.film_history_features, fm.FILM_HISTORY_FEATURES_SQL),
    (fm.distributor_encoding, fm.DISTRIBUTOR_ENCODING_SQL),
    (fm.film_score_outliers, fm.FILM_SCORE_OUTLIERS_SQL),
    (fm.score_box_stats, fm.SCORE_BOX_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_film_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _model_data(data_dir):
    sql = (f"WITH o AS ({fm.FILM_SCORE_OUTLIERS_SQL}) SELECT f.movie_id, f.imdb_score, o.news_log, "
           "f.movie_meter_IMDBpro, f.duration, f.action, f.thriller, f.musical, f.horror, f.drama, "
           "f.animation, f.crime FROM films f JOIN o USING (movie_id) WHERE o.kept")
    _, rows = duckdb_rows(sql, data_dir)
    rows = [r for r in rows if all(v is not None for v in r)]
    ids = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    x = np.array([r[2:] for r in rows], dtype=float)
    return ids, y, np.column_stack([np.ones(len(y)), x])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_glm_matches_numpy(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    _, y, x = _model_data(data_dir)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    rss = float(np.sum((y - x @ beta) ** 2))
    got = {r["term"]: r for r in fm.film_glm_fit(spark, data_dir).collect()}
    names = ["(Intercept)"] + fm.MODEL_TERMS
    rank = np.linalg.matrix_rank(x)
    se = np.sqrt(np.diag(rss / (len(y) - rank) * np.linalg.pinv(x.T @ x)))
    for i, n in enumerate(names):
        if got[n]["estimate"] is None:
            continue
        assert got[n]["estimate"] == pytest.approx(beta[i], rel=1e-6, abs=1e-8)
        assert got[n]["std_error"] == pytest.approx(se[i], rel=1e-5)
    r = got["(Intercept)"]
    assert r["n"] == len(y)
    assert r["residual_deviance"] == pytest.approx(rss, rel=1e-8)


def test_cross_validation_matches_numpy(spark, sf001):
    ids, y, x = _model_data(sf001)
    fold = np.array([zlib.crc32(struct.pack("<q", int(i))) % 10 for i in ids])
    got = {r["fold"]: r for r in fm.film_cross_validation(spark, sf001).collect()}
    total = 0.0
    for f in sorted(set(fold)):
        tr, te = fold != f, fold == f
        beta, *_ = np.linalg.lstsq(x[tr], y[tr], rcond=None)
        mse = np.mean((y[te] - x[te] @ beta) ** 2)
        total += mse * te.sum()
        assert got[f]["n"] == te.sum()
        assert got[f]["mse"] == pytest.approx(mse, rel=1e-6)
    assert got[None]["n"] == len(y)
    assert got[None]["mse"] == pytest.approx(total / len(y), rel=1e-6)


def test_poly_basis_properties(spark, odd):
    rows = fm.duration_poly_basis(spark, odd).collect()
    p1 = np.array([r["p1"] for r in rows])
    p2 = np.array([r["p2"] for r in rows])
    assert abs(p1.sum()) < 1e-9 and abs(p2.sum()) < 1e-9
    assert np.dot(p1, p1) == pytest.approx(1) and np.dot(p2, p2) == pytest.approx(1)
    assert abs(np.dot(p1, p2)) < 1e-9


def test_history_example(spark):
    # Films made up for the test.
    rows = [(1, 2000, "d", 8.0), (2, 2001, "d", 4.0), (3, 2002, "d", 9.0), (4, 2002, None, 7.0)]
    df = spark.createDataFrame(rows, "movie_id long, release_year int, director string, imdb_score double")
    from pyspark.sql import functions as F
    for c in ["cinematographer", "actor1", "actor2", "actor3"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r["movie_id"]: r for r in fm.history_features(df).collect()}
    assert [got[i]["director_mean"] for i in (1, 2, 3)] == [6.0, 8.0, 6.0]
    assert [got[i]["director_count"] for i in (1, 2, 3)] == [0, 1, 2]
    assert got[4]["director_count"] is None and got[4]["director_mean"] is None


def test_feature_table_and_score_model(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    feats = fm.film_feature_build(spark, sf001)
    _, n = duckdb_rows("SELECT count(*) FROM films", sf001)
    assert feats.count() == n[0][0]
    r = feats.join(spark.read.parquet(f"{sf001}/films.parquet").select("movie_id", "release_year"), "movie_id") \
        .where(F.col("decade") != F.ceil((2023 - F.col("release_year") + 1) / 10)).count()
    assert r == 0
    pred = fm.film_score_model(spark, sf001, str(tmp_path)).collect()
    _, missing = duckdb_rows("SELECT movie_id FROM films WHERE imdb_score IS NULL", sf001)
    assert {p["movie_id"] for p in pred} == {m for (m,) in missing}
    cv = spark.read.parquet(f"{tmp_path}/cross_validation").where("fold IS NULL").first()
    assert cv["mse"] > 0
