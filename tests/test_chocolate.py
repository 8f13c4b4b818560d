import numpy as np
import pytest

from bizlens.plans import chocolate as ch
from tests.conftest import data_root
from tests.support import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_group_encoding_matches_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(ch.chocolate_group_encoding(spark, data_dir), ch.CHOCOLATE_GROUP_ENCODING_SQL,
                       data_dir)


def test_pca_matches_numpy(spark, sf001, tmp_path):
    _, rows = duckdb_rows(f"WITH e AS ({ch.CHOCOLATE_GROUP_ENCODING_SQL}) SELECT c.REF, c.Date, e.percent, "
                          "c.Rating, e.company_mean_rating FROM chocolate_bars c JOIN e USING (bar_id)", sf001)
    x = np.array([r for r in rows if all(v is not None for v in r)], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    vals, vecs = np.linalg.eigh(np.corrcoef(z, rowvar=False))
    order = np.argsort(-vals)
    got = {(r["component"], r["variable"]): r for r in ch.chocolate_pca(spark, sf001, str(tmp_path)).collect()}
    for j, c in enumerate(order):
        v = vecs[:, c]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        for i, name in enumerate(ch.PCA_VARIABLES):
            assert got[(j + 1, name)]["loading"] == pytest.approx(v[i], abs=1e-6)
            assert got[(j + 1, name)]["sdev"] == pytest.approx(np.sqrt(vals[c]), rel=1e-6)
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert scores.count() == len(x)


def test_rating_tree_leaves_cover_all_bars(spark, sf001):
    out = ch.chocolate_rating_tree(spark, sf001).collect()
    _, n = duckdb_rows("SELECT count(*) FROM chocolate_bars", sf001)
    assert sum(r["bars"] for r in out) == n[0][0]
    assert all(0 <= r["high_share"] <= 1 for r in out)
