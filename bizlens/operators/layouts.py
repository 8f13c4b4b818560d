"""The best layout of a store under a chosen priority, found exactly.

A layout fills 88 slots. Which product may go where depends on its category, gender and season only, and the quotas count
new-season and Female products. So what matters is how many products of each kind are placed, and of a kind the best ones
are. For each section of the store (zones that share categories) a table gives the highest value for every number
of new-season and Female products; combining the tables gives the best layout that meets both quotas, or shows that
there is none. Products of equal merit are then exchanged to raise the second and third total.

One task plans one store from its class leaders, whose number does not depend on the size of the assortment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators import placement as pl
from bizlens.session import materialize

#: Totals that decide, in order, for each priority.
PRIORITIES = {"vip": ["vip", "revenue", "new"], "revenue": ["revenue", "new", "vip"], "new": ["new", "revenue", "vip"]}
GENDERS = ["Female", "Male", "Unisex"]
TOLERANCE = 1e-9
STORES_PER_TASK = 2


@dataclass(frozen=True)
class Section:
    """Zones that share categories: window slots for new products of one category, and slots for the rest.

    With two groups of slots the first takes no Male and the second no Female products."""
    categories: tuple[str, ...]
    slots: tuple[tuple[int, ...], ...]
    window_category: str = ""
    window: tuple[int, ...] = ()

    @property
    def size(self) -> int:
        return sum(map(len, self.slots))


def _span(name: str) -> tuple[int, ...]:
    return next(tuple(slots) for zone, slots, *_ in pl.ZONES if zone == name)


SECTIONS = [
    Section(("BAGS", "HOME", "LICENSES"), (_span("bags_home_licenses"),), "BAGS", _span("window_bags")),
    Section(("SHOES", "RTW"), (_span("rtw_shoes_not_male"), _span("rtw_shoes_not_female")), "SHOES", _span("window_shoes")),
    Section(("BELT",), (_span("belts"),)), Section(("FASHION JEWELRY",), (_span("jewelry"),)), Section(("SLG",), (_span("slg"),))]


class _Kind:
    """Products of one gender, new and old ones apart, best first."""

    def __init__(self, rows: np.ndarray, is_new: np.ndarray, value: np.ndarray):
        self.rows = [rows[is_new[rows]], rows[~is_new[rows]]]
        self.sums = [np.concatenate([[0.0], np.cumsum(value[r])]) for r in self.rows]
        self.known: dict[int, np.ndarray] = {}

    def best(self, count: int) -> np.ndarray:
        """Highest value of ``count`` products for every number of new ones among them."""
        if count not in self.known:
            new, old = self.sums
            a = np.arange(count + 1)
            fits = (a < len(new)) & (count - a < len(old))
            self.known[count] = np.where(fits, new[np.minimum(a, len(new) - 1)] + old[np.minimum(count - a, len(old) - 1)], -np.inf)
        return self.known[count]

    def take(self, count: int, new: int) -> list[int]:
        return [*self.rows[0][:new], *self.rows[1][:count - new]]


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best sum for every total of two counts."""
    out = np.full(len(a) + len(b) - 1, -np.inf)
    few, many = sorted((a, b), key=len)
    for i in np.flatnonzero(few > -np.inf):
        part = out[i:i + len(many)]
        np.maximum(part, few[i] + many, out=part)
    return out


def _parts(a: np.ndarray, b: np.ndarray, total: int) -> int:
    """The count of ``a`` in the best sum for ``total``."""
    first = np.arange(max(0, total - len(b) + 1), min(total, len(a) - 1) + 1)
    return int(first[np.argmax(a[first] + b[total - first])])


class _Plans:
    """Best choice of products for a section, for one choice of the genders in its windows."""

    def __init__(self, section: Section, pools: dict[str, np.ndarray], shown: list[int], is_new: np.ndarray, value: np.ndarray, window_value: float):
        self.section, self.shown, self.window_value = section, shown, window_value
        self.kinds = {g: _Kind(rows[~np.isin(rows, shown)], is_new, value) for g, rows in pools.items()}
        women = range(len(section.slots[0]) + 1)
        self.rest = {f: self._others(section.size - f) for f in women}
        self.table = np.full((section.size + 1, len(women)), -np.inf)
        for f in women:
            self.table[:, f] = _joined(self.kinds["Female"].best(f), self._others_best(f))

    def _others(self, count: int) -> list[tuple[int, np.ndarray]]:
        """Ways to choose ``count`` products that are not Female: the number of Male ones and the value by new ones."""
        most = min(count, len(self.section.slots[-1]), sum(map(len, self.kinds["Male"].rows)))
        return [(m, _joined(self.kinds["Male"].best(m), self.kinds["Unisex"].best(count - m))) for m in range(most + 1)]

    def _others_best(self, women: int) -> np.ndarray:
        return reduce(np.maximum, [values for _, values in self.rest[women]])

    def choose(self, new: int, women: int) -> dict[int, int]:
        """Slots and products of the best choice with so many new and Female products beside the windows."""
        new_women = _parts(self.kinds["Female"].best(women), self._others_best(women), new)
        left, others = new - new_women, self.section.size - women
        men = max(self.rest[women], key=lambda way: way[1][left])[0]
        new_men = _parts(self.kinds["Male"].best(men), self.kinds["Unisex"].best(others - men), left)
        chosen = [*self.kinds["Female"].take(women, new_women), *self.kinds["Unisex"].take(others - men, left - new_men), *self.kinds["Male"].take(men, new_men)]
        return dict(zip([*self.section.window, *(s for slots in self.section.slots for s in slots)], [*self.shown, *chosen]))


def _section_plans(section: Section, pdf: pd.DataFrame, ranked: np.ndarray, value: np.ndarray, window_weight: float) -> Iterator[tuple[int, _Plans]]:
    """The section's plans for every choice of window genders, with the number of Female products in the windows."""
    category, is_new = pdf["comm_category_subgroup"].to_numpy(), pdf["is_new"].to_numpy(dtype=bool)
    told_apart = GENDERS[:2] if len(section.slots) > 1 else GENDERS[:1]
    gender = pdf["Gender"].where(pdf["Gender"].isin(told_apart), "Unisex").to_numpy()
    own = ranked[np.isin(category[ranked], section.categories)]
    pools = {g: own[gender[own] == g] for g in GENDERS}
    showable = {g: rows[is_new[rows] & (category[rows] == section.window_category)] for g, rows in pools.items()}
    for genders in combinations_with_replacement(GENDERS, len(section.window)):
        wanted = {g: genders.count(g) for g in GENDERS}
        if all(len(showable[g]) >= n for g, n in wanted.items()):
            shown = [row for g, n in wanted.items() for row in showable[g][:n]]
            yield wanted["Female"], _Plans(section, pools, shown, is_new, value, window_weight * value[shown].sum())


def best_layout(pdf: pd.DataFrame, value: np.ndarray, ranked: np.ndarray, window_weight: float = pl.WINDOW_WEIGHT,
                sections: list[Section] = SECTIONS, min_new: int = pl.MIN_NEW_SEASON, min_female: int = pl.MIN_FEMALE) -> dict[int, int] | None:
    """Row of ``pdf`` for every slot in the feasible layout of the highest total ``value``; None if there is none.

    ``ranked`` lists the rows by falling value; ``pdf`` has comm_category_subgroup, Gender and is_new."""
    tables, ways = [], []
    for section in sections:
        shown = len(section.window)
        table = np.full((section.size + shown + 1, len(section.slots[0]) + shown + 1), -np.inf)
        options = list(_section_plans(section, pdf, ranked, value, window_weight))
        for women, plans in options:
            part = table[shown:, women:women + plans.table.shape[1]]
            np.maximum(part, plans.table + plans.window_value, out=part)
        tables.append(table)
        ways.append(options)

    totals = [np.zeros((1, 1))]
    for table in tables:
        before = totals[-1]
        total = np.full((before.shape[0] + table.shape[0] - 1, before.shape[1] + table.shape[1] - 1), -np.inf)
        for a, b in zip(*np.nonzero(table > -np.inf)):
            part = total[a:a + before.shape[0], b:b + before.shape[1]]
            np.maximum(part, before + table[a, b], out=part)
        totals.append(total)
    met = totals[-1][min_new:, min_female:]
    if not met.size or met.max() == -np.inf:
        return None

    new, women = (int(i) for i in np.unravel_index(met.argmax(), met.shape))
    new, women, layout = new + min_new, women + min_female, {}
    for section, table, before, options in reversed(list(zip(sections, tables, totals, ways))):
        a, b = max(((a, b) for a, b in zip(*np.nonzero(table > -np.inf)) if 0 <= new - a < before.shape[0] and 0 <= women - b < before.shape[1]),
                   key=lambda at: before[new - at[0], women - at[1]] + table[at])
        at = a - len(section.window)
        shown_women, plans = max((o for o in options if 0 <= b - o[0] < o[1].table.shape[1]), key=lambda o: o[1].table[at, b - o[0]] + o[1].window_value)
        layout |= plans.choose(at, b - shown_women)
        new, women = new - a, women - b
    return layout


def _totals_of(pdf: pd.DataFrame, priority: str) -> tuple[np.ndarray, np.ndarray]:
    """The products' scores in the priority's order, and what a window slot multiplies them by."""
    names = PRIORITIES[priority]
    return pdf[names].to_numpy(dtype=float), np.array([1.0 if n == "vip" else pl.WINDOW_WEIGHT for n in names])


def _higher(gains: np.ndarray) -> np.ndarray:
    """Whether the first total that changes rises."""
    changed = np.abs(gains) > TOLERANCE
    first = changed.argmax(axis=-1)
    return changed.any(axis=-1) & (np.take_along_axis(gains, first[..., None], axis=-1)[..., 0] > 0)


def settle_ties(pdf: pd.DataFrame, layout: dict[int, int], priority: str) -> dict[int, int]:
    """Exchange products, placed or not, as long as the totals rise in the priority's order and both quotas hold."""
    scores, in_window = _totals_of(pdf, priority)
    allowed = np.zeros((pl.N_SLOTS, len(pdf)), dtype=bool)
    for zone in pl.ZONES:
        allowed[zone[1]] = pl.eligible_mask(pdf, zone)
    weight = np.where(np.isin(np.arange(pl.N_SLOTS), pl.WINDOW_SLOTS)[:, None], in_window, 1.0)
    counted = np.stack([pdf["is_new"], pdf["Gender"] == "Female"], axis=1).astype(int)
    placed = np.array([layout[s] for s in range(pl.N_SLOTS)])
    while True:
        free = np.setdiff1d(np.arange(len(pdf)), placed)
        gains = weight[:, None] * (scores[free] - scores[placed][:, None])
        counts = counted[placed].sum(axis=0) - counted[placed][:, None] + counted[free]
        better = allowed[:, free] & (counts >= [pl.MIN_NEW_SEASON, pl.MIN_FEMALE]).all(axis=2) & _higher(gains)
        if better.any():
            slot, row = max(zip(*np.nonzero(better)), key=lambda at: tuple(gains[at]))
            placed[slot] = free[row]
            continue
        moves = (weight[:, None] - weight) * (scores[placed] - scores[placed][:, None])
        fits = allowed[:, placed]
        better = fits & fits.T & _higher(moves)
        if not better.any():
            return dict(enumerate(placed.tolist()))
        a, b = max(zip(*np.nonzero(better)), key=lambda at: tuple(moves[at]))
        placed[[a, b]] = placed[[b, a]]


def class_leaders(products: DataFrame) -> DataFrame:
    """The products of each store that the best layout of any priority may need: the best of every category, gender and
    season by each score, as many as the category has slots."""
    p = pl.distinct_products(products).where(F.col("comm_category_subgroup").isin(*pl.SHORTLIST_LIMITS)).select(
        "store_id", "style_fabric_color", "comm_category_subgroup", "Gender", "is_new", "vip", "new", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    limit = F.element_at(F.create_map(*[F.lit(x) for item in pl.SHORTLIST_LIMITS.items() for x in item]), F.col("comm_category_subgroup"))
    kind = Window.partitionBy("store_id", "comm_category_subgroup", "Gender", "is_new")
    places = [F.row_number().over(kind.orderBy(*[F.desc(c) for c in order], "style_fabric_color")) for order in PRIORITIES.values()]
    return p.withColumn("_place", F.least(*places)).where(F.col("_place") <= limit).drop("_place")


def _spread(rows: DataFrame) -> DataFrame:
    """Deal the stores to tasks by their number: a store has few rows, but planning it takes about a second."""
    rows = materialize(rows)
    tasks = math.ceil(rows.select("store_id").distinct().count() / STORES_PER_TASK)
    return rows.repartition(max(tasks, 1), "store_id")


LAYOUTS = T.StructType([T.StructField("store_id", T.LongType()), T.StructField("priority", T.StringType()),
                        T.StructField("slot", T.IntegerType()), T.StructField("style_fabric_color", T.StringType())])


def store_layouts(products: DataFrame, priorities: list[str]) -> DataFrame:
    """The best layout of every store under each priority; stores that no layout fits are left out."""
    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("style_fabric_color").reset_index(drop=True)
        found = {}
        for priority in priorities:
            scores, in_window = _totals_of(pdf, priority)
            ranked = np.lexsort(tuple(-scores.T[::-1]))
            layout = best_layout(pdf, scores[:, 0], ranked, in_window[0])
            if layout is None:
                return pd.DataFrame(columns=LAYOUTS.names)
            found[priority] = settle_ties(pdf, layout, priority)
        rows = []
        for priority in priorities:
            scores, in_window = _totals_of(pdf, priority)
            weight = np.where(np.isin(np.arange(pl.N_SLOTS), pl.WINDOW_SLOTS)[:, None], in_window, 1.0)
            best = found[priority]
            for other in found.values():
                gain = (weight * (scores[[other[s] for s in range(pl.N_SLOTS)]] - scores[[best[s] for s in range(pl.N_SLOTS)]])).sum(axis=0)
                best = other if _higher(gain) else best
            rows += [(pdf["store_id"].iloc[0], priority, slot, pdf["style_fabric_color"].iloc[row]) for slot, row in sorted(best.items())]
        return pd.DataFrame(rows, columns=LAYOUTS.names)

    return _spread(class_leaders(products)).groupBy("store_id").applyInPandas(plan, LAYOUTS)


GAPS = T.StructType([T.StructField("store_id", T.LongType()), T.StructField("comm_category_subgroup", T.StringType()), T.StructField("Gender", T.StringType()),
                     T.StructField("new_season", T.BooleanType()), T.StructField("products", T.IntegerType()), T.StructField("store_total", T.IntegerType())])


def assortment_gaps(products: DataFrame) -> DataFrame:
    """The fewest further products, by kind, with which each store could fill its layout; one row with nulls and 0 for a
    store that already can.

    Products of every kind are offered at a cost of one each, next to the store's own at no cost."""
    offers = pd.DataFrame([(c, g, n) for c, limit in pl.SHORTLIST_LIMITS.items() for g, n in product(GENDERS, [True, False]) for _ in range(limit)],
                          columns=["comm_category_subgroup", "Gender", "is_new"])

    def gaps(pdf: pd.DataFrame) -> pd.DataFrame:
        store, own = pdf["store_id"].iloc[0], len(pdf)
        rows = pd.concat([pdf[offers.columns], offers], ignore_index=True)
        cost = np.where(np.arange(len(rows)) < own, 0.0, -1.0)
        layout = best_layout(rows, cost, np.arange(len(rows)), 1.0)
        bought = rows.iloc[[row for row in layout.values() if row >= own]]
        if bought.empty:
            return pd.DataFrame([(store, None, None, None, 0, 0)], columns=GAPS.names)
        counts = bought.groupby(list(offers.columns)).size()
        return pd.DataFrame([(store, *kind, n, len(bought)) for kind, n in counts.items()], columns=GAPS.names)

    # A store without any product that fits a slot still needs its list.
    return _spread(products.select("store_id").distinct().join(class_leaders(products), "store_id", "left")) \
        .groupBy("store_id").applyInPandas(gaps, GAPS)
