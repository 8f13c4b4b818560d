"""Exact layouts: laws of the returned plans, and small layouts against every possible one."""

import random
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from bizlens.operators import layouts
from bizlens.operators import placement as pl
from bizlens.plans import boutique as bq
from tests.conftest import data_root
from tests.support import duckdb_rows


def invented_products(rng: random.Random, count: int) -> pd.DataFrame:
    rows = [(rng.choice(["SHOES", "RTW"]), rng.choice(layouts.GENDERS), rng.random() < 0.5, rng.randrange(-3, 9)) for _ in range(count)]
    return pd.DataFrame(rows, columns=["comm_category_subgroup", "Gender", "is_new", "value"])


@pytest.mark.parametrize("seed", range(12))
def test_small_layouts_are_the_best_of_all(seed):
    rng = random.Random(seed)
    pdf = invented_products(rng, 7)
    section = layouts.Section(("SHOES", "RTW"), ((1, 2), (3,)), "SHOES", (0,))
    value, least_new, least_female = pdf["value"].to_numpy(dtype=float), rng.randrange(1, 4), rng.randrange(0, 3)
    best = -np.inf
    for a, b, c, d in permutations(pdf.index, 4):
        shown = pdf.loc[a]
        placed = pdf.loc[[a, b, c, d]]
        if (shown["comm_category_subgroup"] == "SHOES" and shown["is_new"] and "Male" not in set(pdf.loc[[b, c], "Gender"]) and pdf.loc[d, "Gender"] != "Female"
                and placed["is_new"].sum() >= least_new and (placed["Gender"] == "Female").sum() >= least_female):
            best = max(best, 1.1 * value[a] + value[[b, c, d]].sum())
    got = layouts.best_layout(pdf, value, np.argsort(-value, kind="stable"), 1.1, [section], least_new, least_female)
    assert (got is None) == (best == -np.inf)
    if got:
        assert sorted(got) == [0, 1, 2, 3] and len(set(got.values())) == 4
        assert 1.1 * value[got[0]] + sum(value[got[s]] for s in (1, 2, 3)) == pytest.approx(best)


def allowed(zone, category, gender, is_new) -> bool:
    _, _, categories, excluded, new_only = zone
    return category in categories and gender != excluded and (is_new or not new_only)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_priority_layouts_keep_their_laws(spark, folder, tmp_path):
    data_dir = f"{data_root()}/{folder}"
    _, rows = duckdb_rows("SELECT DISTINCT ON (store_id, style_fabric_color) store_id, style_fabric_color, comm_category_subgroup, Gender, birth_season, "
                          "new, coalesce(revenue, 0), vip FROM boutique_products", data_dir)
    products = {(r[0], r[1]): (r[2], r[3], r[4] == pl.NEW_SEASON, r[5:]) for r in rows}
    zone = {slot: z for z in pl.ZONES for slot in z[1]}
    plans = {}
    for r in bq.store_priority_layouts(spark, data_dir, str(tmp_path)).collect():
        plans.setdefault((r["store_id"], r["priority"]), {})[r["slot"]] = r["style_fabric_color"]
    assert plans and {s for s, p in plans if p == "new"} == {s for s, p in plans if p == "revenue"}
    without = {r[0] for r in spark.read.parquet(f"{tmp_path}/no_plan").collect()}
    assert without == {s for s, _ in products} - {s for s, _ in plans}

    def totals(store, plan):
        scores = np.array([products[store, plan[s]][3] for s in range(88)])
        weight = np.where(np.arange(88)[:, None] < 4, [1.1, 1.1, 1.0], 1.0)
        return (scores * weight).sum(axis=0)

    written = {(r["store_id"], r["priority"]): r for r in spark.read.parquet(f"{tmp_path}/totals").collect()}
    for (store, priority), plan in plans.items():
        assert sorted(plan) == list(range(88)) and len(set(plan.values())) == 88
        info = [products[store, plan[s]] for s in range(88)]
        assert all(allowed(zone[s], *info[s][:3]) for s in range(88))
        new, female = sum(i[2] for i in info), sum(i[1] == "Female" for i in info)
        assert new >= 62 and female >= 44
        mine, order = totals(store, plan), [0, 1, 2] if priority == "new" else [1, 0, 2]
        assert list(mine) == pytest.approx([written[store, priority][c] for c in ("new_total", "revenue_total", "vip_total")])
        other = totals(store, plans[store, "revenue" if priority == "new" else "new"])
        assert not layouts._higher((other - mine)[order])
        for (s, name), (category, gender, is_new, scores) in products.items():
            if s != store or name in plan.values():
                continue
            for slot in range(88):
                out = info[slot]
                if (allowed(zone[slot], category, gender, is_new) and new - out[2] + is_new >= 62
                        and female - (out[1] == "Female") + (gender == "Female") >= 44):
                    assert scores[order[0]] <= out[3][order[0]] + 1e-6


def test_gaps_are_as_short_as_possible(spark):
    """Made-up stores: one complete, one that lacks belts, one with nothing that fits."""
    complete = [(1, f"{c}-{g}-{i}", 1.0, 1.0, 1.0, g, c, pl.NEW_SEASON) for c, n in pl.SHORTLIST_LIMITS.items() for g in layouts.GENDERS for i in range(n)]
    lacking = [(2, *r[1:]) for r in complete if r[6] != "BELT"]
    old = [(3, "scarf", 1.0, 1.0, None, "Female", "SILK & OTHER ACC", "Autumn / Winter 2018")]
    schema = "store_id long, style_fabric_color string, new double, vip double, revenue double, Gender string, comm_category_subgroup string, birth_season string"
    table = spark.createDataFrame(complete + lacking + old, schema)
    got = {}
    for r in layouts.assortment_gaps(table).collect():
        got.setdefault(r["store_id"], []).append(r)
    assert [tuple(r) for r in got[1]] == [(1, None, None, None, 0, 0)]
    assert {r["comm_category_subgroup"] for r in got[2]} == {"BELT"} and sum(r["products"] for r in got[2]) == got[2][0]["store_total"] == 10
    assert got[3][0]["store_total"] == 88 == sum(r["products"] for r in got[3])


def test_added_products_make_a_layout_possible(spark, sf001):
    data_dir = f"{data_root()}/sf0.1"
    table = bq._products(spark, data_dir).where("comm_category_subgroup <> 'BELT' or birth_season <> 'Spring / Summer 2019'")
    gaps = layouts.assortment_gaps(table).where("products > 0").collect()
    assert gaps
    new = [(r["store_id"], f"added-{i}-{j}", 1.0, 1.0, 1.0, r["Gender"], r["comm_category_subgroup"], pl.NEW_SEASON if r["new_season"] else "")
           for i, r in enumerate(gaps) for j in range(r["products"])]
    stores = {r["store_id"] for r in gaps}
    fits = layouts.store_layouts(table.unionByName(spark.createDataFrame(new, table.schema)), ["vip"]).select("store_id").distinct().collect()
    assert stores <= {r["store_id"] for r in fits}
    fewer = spark.createDataFrame([r for i, r in enumerate(new) if r[0] not in {x[0] for x in new[:i]}], table.schema)
    short = layouts.store_layouts(table.unionByName(spark.createDataFrame(new, table.schema)).join(fewer, ["store_id", "style_fabric_color"], "left_anti"), ["vip"])
    assert not stores & {r["store_id"] for r in short.select("store_id").distinct().collect()}
