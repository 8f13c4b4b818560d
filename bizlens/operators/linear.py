"""Least-squares models fitted from distributed cross-products.

A linear model with p terms needs only the p×p matrix of centered
cross-products, the cross-products with the label and a few means, so each fit
is two aggregation passes over the rows (means, then centered products) and a
tiny solve on the driver. Per-row quantities (predictions, leverage,
studentized residuals) are Spark expressions with the fitted numbers as
literals. Cross-validation folds reuse the same idea: one grouped pass gives
each fold's products, and the fit without a fold is the total minus that fold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.stats import t_two_sided_p

INTERCEPT = "(Intercept)"


@dataclass
class Moments:
    n: int
    means: np.ndarray          # features then label
    cross: np.ndarray          # centered cross-products, features then label
    names: list[str] = field(default_factory=list)


def _design(features: dict[str, Column], label: Column) -> list[Column]:
    return [c.cast("double") for c in features.values()] + [label.cast("double")]


def centered_moments(df: DataFrame, features: dict[str, Column], label: Column,
                     group: str | None = None) -> dict | Moments:
    """Row count, means and centered cross-products of features and label over
    rows where all are present. With ``group``, one set per group value,
    centered on the overall means so the groups can be added and subtracted."""
    cols = _design(features, label)
    k = len(cols)
    data = df.select(*[c.alias(f"c{i}") for i, c in enumerate(cols)],
                     *([F.col(group).alias("_g")] if group else [])).na.drop(
        subset=[f"c{i}" for i in range(k)])
    head = data.agg(F.count("*").alias("n"), *[F.avg(f"c{i}").alias(f"m{i}") for i in range(k)]).first()
    means = np.array([head[f"m{i}"] if head[f"m{i}"] is not None else np.nan for i in range(k)])
    dev = [F.col(f"c{i}") - F.lit(float(means[i])) for i in range(k)]
    prods = [F.sum(dev[i] * dev[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    sums = [F.sum(dev[i]).alias(f"s{i}") for i in range(k)]
    names = list(features)

    def unpack(row) -> tuple[int, np.ndarray, np.ndarray]:
        m = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                m[i, j] = m[j, i] = row[f"p{i}_{j}"] or 0.0
        return row["n"], np.array([row[f"s{i}"] or 0.0 for i in range(k)]), m

    if group is None:
        n, sums, cross = unpack(data.agg(F.count("*").alias("n"), *sums, *prods).first())
        return _recentre(means, [(n, sums, cross)], names)
    rows = data.groupBy("_g").agg(F.count("*").alias("n"), *sums, *prods).collect()
    parts = {r["_g"]: unpack(r) for r in rows}
    return {"centre": means, "parts": parts, "names": names}


def _recentre(centre: np.ndarray, parts: list[tuple[int, np.ndarray, np.ndarray]],
              names: list[str]) -> Moments:
    n = sum(p[0] for p in parts)
    sums = sum(p[1] for p in parts)
    cross = sum(p[2] for p in parts)
    shift = sums / n if n else sums
    return Moments(n, centre + shift, cross - np.outer(sums, sums) / n if n else cross, names)


def moments_without(grouped: dict, left_out) -> Moments:
    """Moments of all groups except ``left_out``."""
    parts = [v for g, v in grouped["parts"].items() if g != left_out]
    return _recentre(grouped["centre"], parts, grouped["names"])


def moments_of(grouped: dict, group) -> Moments:
    return _recentre(grouped["centre"], [grouped["parts"][group]], grouped["names"])


def moments_for(m: Moments, names: list[str]) -> Moments:
    """The moments of some of the features and the label."""
    kept = [m.names.index(name) for name in names] + [len(m.names)]
    return Moments(m.n, m.means[kept], m.cross[np.ix_(kept, kept)], names)


def _independent(cross: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Columns kept in order, dropping any that is (nearly) a linear
    combination of earlier kept ones, as R's lm aliases them."""
    kept: list[int] = []
    for j in range(cross.shape[0]):
        if cross[j, j] <= 0:
            continue
        if kept:
            a = cross[np.ix_(kept, kept)]
            b = cross[np.ix_(kept, [j])]
            resid = cross[j, j] - (b.T @ np.linalg.solve(a, b)).item()
        else:
            resid = cross[j, j]
        if resid > tol * cross[j, j]:
            kept.append(j)
    return kept


@dataclass
class OlsFit:
    names: list[str]
    coef: dict[str, float | None]
    stderr: dict[str, float | None]
    n: int
    df_resid: int
    rss: float
    means: np.ndarray
    kept: list[int]
    inv: np.ndarray            # inverse centered cross-products of kept columns

    def prediction(self, features: dict[str, Column]) -> Column:
        expr = F.lit(self.coef[INTERCEPT])
        for name, c in features.items():
            b = self.coef.get(name)
            if b is not None:
                expr = expr + F.lit(b) * c.cast("double")
        return expr

    def leverage(self, features: dict[str, Column]) -> Column:
        cols = list(features.values())
        dev = [cols[j].cast("double") - F.lit(float(self.means[j])) for j in self.kept]
        expr = F.lit(1.0 / self.n)
        for a, da in enumerate(dev):
            for b, db in enumerate(dev):
                expr = expr + F.lit(float(self.inv[a, b])) * da * db
        return expr

    def table(self) -> list[tuple]:
        out = []
        for name in [INTERCEPT] + self.names:
            b, se = self.coef.get(name), self.stderr.get(name)
            t = b / se if b is not None and se not in (None, 0.0) else None
            p = t_two_sided_p(t, self.df_resid) if t is not None else None
            out.append((name, b, se, t, p))
        return out


def solve_ols(m: Moments, rss: float | None = None) -> OlsFit:
    """Least squares with intercept from centered moments."""
    p = len(m.names)
    xx, xy = m.cross[:p, :p], m.cross[:p, p]
    kept = _independent(xx)
    inv = np.linalg.inv(xx[np.ix_(kept, kept)]) if kept else np.zeros((0, 0))
    beta = inv @ xy[kept] if kept else np.zeros(0)
    coef: dict[str, float | None] = {name: None for name in m.names}
    for j, b in zip(kept, beta):
        coef[m.names[j]] = float(b)
    intercept = m.means[p] - sum(float(b) * m.means[j] for j, b in zip(kept, beta))
    coef[INTERCEPT] = float(intercept)
    if rss is None:
        rss = float(m.cross[p, p] - xy[kept] @ beta) if kept else float(m.cross[p, p])
    df_resid = m.n - len(kept) - 1
    sigma2 = rss / df_resid if df_resid > 0 else float("nan")
    stderr: dict[str, float | None] = {name: None for name in m.names}
    for a, j in enumerate(kept):
        stderr[m.names[j]] = float(np.sqrt(sigma2 * inv[a, a]))
    mk = m.means[kept]
    stderr[INTERCEPT] = float(np.sqrt(sigma2 * (1.0 / m.n + mk @ inv @ mk))) if m.n else None
    return OlsFit(m.names, coef, stderr, m.n, df_resid, rss, m.means, kept, inv)


def fit_ols(df: DataFrame, features: dict[str, Column], label: Column) -> OlsFit:
    """Fit, then measure the residual sum of squares with one more pass."""
    m = centered_moments(df, features, label)
    first = solve_ols(m)
    data = df.select(*[c.alias(n) for n, c in features.items()], label.cast("double").alias("_y")) \
        .na.drop()
    cols = {n: F.col(f"`{n}`") for n in features}
    resid = F.col("_y") - first.prediction(cols)
    rss = data.agg(F.sum(resid * resid)).first()[0] or 0.0
    return solve_ols(m, rss)


def lasso_from_moments(m: Moments, alpha: float, tol: float = 1e-13,
                       max_sweeps: int = 200000) -> tuple[float, dict[str, float]]:
    """Minimize (1/2n)·RSS + alpha·Σ|w| with an unpenalized intercept by
    coordinate descent on the centered cross-product matrix."""
    p = len(m.names)
    g = m.cross[:p, :p] / m.n
    c = m.cross[:p, p] / m.n
    w = np.zeros(p)
    diag = np.diag(g).copy()
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = c[j] - g[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(diag[j]))
            w[j] = new
        if biggest < tol:
            break
    intercept = float(m.means[p] - w @ m.means[:p])
    return intercept, {name: float(w[j]) for j, name in enumerate(m.names)}


def fit_scaled_target(df: DataFrame, features: dict[str, Column], label: Column) -> OlsFit:
    """Least squares on a standardized label (sample standard deviation),
    with coefficients and errors mapped back to the label's own units."""
    stats = df.agg(F.avg(label.cast("double")).alias("m"),
                   F.stddev_samp(label.cast("double")).alias("s")).first()
    m, s = stats["m"], stats["s"] or 1.0
    fit = fit_ols(df, features, (label.cast("double") - F.lit(m)) / F.lit(s))
    coef = {k: (None if v is None else v * s) for k, v in fit.coef.items()}
    coef[INTERCEPT] = fit.coef[INTERCEPT] * s + m
    stderr = {k: (None if v is None else v * s) for k, v in fit.stderr.items()}
    return OlsFit(fit.names, coef, stderr, fit.n, fit.df_resid, fit.rss * s * s, fit.means,
                  fit.kept, fit.inv)
