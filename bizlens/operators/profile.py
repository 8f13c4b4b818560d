"""Table profiling: overviews, describe, null profiles, histograms, crosstabs,
rare-level lumping, top-n with a remainder row, correlations, kernel densities
and box-plot statistics.

Each operator is one or two aggregation passes; wide results are built as one
``agg`` with many expressions and then unpivoted with ``stack`` so the scan is
shared. Windows only ever run over already-aggregated, bounded results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _stack(pairs: list[tuple[str, str]], names: tuple[str, ...]) -> Column:
    body = ", ".join(f"{a}, {b}" for a, b in pairs)
    return F.expr(f"stack({len(pairs)}, {body}) as ({', '.join(names)})")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max
    of each column, all as double, one row per column. Moments come from one
    aggregation; quartiles are exact without gathering any column whole."""
    from bizlens.operators.quantiles import exact_quantiles_multi
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(_q(c)).cast("double")
        aggs += [F.count(x).alias(f"d_n{i}"), F.avg(x).alias(f"d_mean{i}"),
                 F.stddev_samp(x).alias(f"d_sd{i}"), F.min(x).alias(f"d_min{i}"), F.max(x).alias(f"d_max{i}")]
    wide: dict = {}
    quart = exact_quantiles_multi(df, cols, [0.25, 0.5, 0.75], extra_aggs=aggs, extras_out=wide)
    rows = [(c, wide[f"d_n{i}"], wide[f"d_mean{i}"], wide[f"d_sd{i}"], wide[f"d_min{i}"], *quart[c],
             wide[f"d_max{i}"]) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column string, count bigint, mean double, std double, min double, q1 double, "
              "median double, q3 double, max double")


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: table name, column name, Spark type, rows and nulls."""
    fields = df.schema.fields
    wide = df.agg(F.count("*").alias("_rows"),
                  *[F.count_if(F.col(_q(f.name)).isNull()).alias(f"n{i}")
                    for i, f in enumerate(fields)])
    pairs = [(f"'{table}', '{f.name}', '{f.dataType.simpleString()}'", f"_rows, n{i}")
             for i, f in enumerate(fields)]
    return wide.select(_stack(pairs, ("table", "column", "type", "rows", "nulls")))


def equal_width_histogram(values: DataFrame, series: str, bins: int = 50) -> DataFrame:
    """Equal-width bins of the non-null ``value`` column between its min and
    max, last bin closed; a constant series puts every value in bin 1. Empty
    bins are kept. Output: series, bin, bin_lo, bin_hi, rows."""
    v = values.select(F.col("value").cast("double").alias("v")).where(F.col("v").isNotNull())
    span = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if span["lo"] is None:
        return values.sparkSession.createDataFrame(
            [], "series string, bin int, bin_lo double, bin_hi double, rows bigint")
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    w = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / w) + 1, F.lit(bins))).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count("*").alias("rows"))
    spine = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = spine.join(F.broadcast(counts), "bin", "left")
    return out.select(F.lit(series).alias("series"), "bin",
                      (lo + (F.col("bin") - 1) * w).alias("bin_lo"),
                      (lo + F.col("bin") * w).alias("bin_hi"),
                      F.coalesce("rows", F.lit(0)).alias("rows"))


def crosstab_long(df: DataFrame, row: str, col: str, count_name: str = "n",
                  pct_name: str = "row_pct", max_levels: int = 1000) -> DataFrame:
    """Counts for every present row level × every present column level
    (absent pairs are 0) with percentages within each row level. Column
    levels are pivoted, so their number must be small (e.g. genders)."""
    levels = [r[0] for r in df.select(col).distinct().orderBy(col).limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels; use a long-form count instead")
    wide = df.groupBy(row).pivot(col, levels).count().na.fill(0)
    pairs = [(f"'{lv}'", _q(str(lv))) for lv in levels]
    long = wide.select(row, _stack(pairs, (col, count_name)))
    return long.select(row, col, count_name,
                       (100.0 * F.col(count_name) / F.sum(count_name).over(Window.partitionBy(row)))
                       .alias(pct_name))


def lump_rare(df: DataFrame, key: str, min_count: int, other: str = "Others",
              name: str = "level") -> DataFrame:
    """Rows per level; levels with fewer than ``min_count`` rows are merged into
    ``other``, listed last. Output: level, rows, share, position."""
    counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    lumped = counts.select(
        F.when(F.col("rows") < min_count, F.lit(other)).otherwise(F.col(key)).alias(name),
        (F.col("rows") < min_count).alias("_other"), "rows") \
        .groupBy(name, "_other").agg(F.sum("rows").alias("rows"))
    w = Window.orderBy(F.col("_other"), F.col("rows").desc(), F.col(name))
    return lumped.select(name, "rows",
                         (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
                         F.row_number().over(w).cast("int").alias("position"))


def pairwise_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every pair a before b, with the number
    of rows where both are present; null when n < 2 or a column is constant."""
    aggs, pairs = [], []
    k = 0
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_count(y, x).alias(f"n{k}"), F.regr_sxy(y, x).alias(f"sxy{k}"),
                     F.regr_sxx(y, x).alias(f"sxx{k}"), F.regr_syy(y, x).alias(f"syy{k}")]
            r = (f"CASE WHEN n{k} < 2 OR sxx{k} = 0 OR syy{k} = 0 THEN CAST(NULL AS DOUBLE) "
                 f"ELSE sxy{k} / sqrt(sxx{k} * syy{k}) END")
            pairs.append((f"'{a}', '{b}'", f"n{k}, {r}"))
            k += 1
    wide = df.agg(*aggs)
    return wide.select(_stack(pairs, ("col_a", "col_b", "n", "r")))


def group_density(df: DataFrame, key: str, value: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on ``points`` evenly spaced
    grid points from the group's min to max, with Scott's bandwidth s·n^(-1/5).
    Equal values are counted first; each different value then contributes once,
    with its count, to every grid point of its group."""
    x = F.col(value).cast("double")
    stats = df.where(x.isNotNull()).groupBy(key).agg(
        F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
        F.stddev_samp(x).alias("s"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    grid = stats.select(key, "n", "h", "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    grid = grid.withColumn("x", F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo"))
                           / F.lit(points - 1))
    joined = df.select(key, x.alias("xi")).where(F.col("xi").isNotNull()).groupBy(key, "xi").agg(
        F.count("*").alias("times")).join(stats.select(key, "lo", "hi", "h"), key)
    expanded = joined.select(key, "xi", "times", "h",
                             F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"),
                             "lo", "hi")
    gx = F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    z = (gx - F.col("xi")) / F.col("h")
    kern = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    sums = expanded.where(F.col("h") > 0).groupBy(key, "j").agg(F.sum(kern * F.col("times")).alias("ksum"))
    out = grid.join(sums, [key, "j"], "left")
    density = F.when((F.col("n") >= 2) & (F.col("h") > 0),
                     F.col("ksum") / (F.col("n") * F.col("h")))
    return out.select(key, F.col("j").cast("int").alias("j"), "x", density.alias("density"))


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group over non-null values: n, interpolated quartiles, whiskers at
    the furthest values within 1.5·IQR of the box, and the outlier count."""
    x = F.col(value).cast("double")
    vals = df.select(F.col(key).alias("_k"), x.alias("v")).where(F.col("v").isNotNull())
    q = vals.groupBy("_k").agg(F.count("*").alias("n"),
                               F.percentile("v", [0.25, 0.5, 0.75]).alias("q"))
    q = q.select(F.col("_k").alias("_qk"), "n", F.col("q")[0].alias("q1"),
                 F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    lo_f = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    joined = vals.join(q, vals["_k"].eqNullSafe(q["_qk"]))
    out = joined.groupBy("_qk", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("whisker_hi"),
        F.count_if((F.col("v") < lo_f) | (F.col("v") > hi_f)).alias("outliers"))
    return out.select(F.col("_qk").alias(key), "n", "q1", "median", "q3", "whisker_lo",
                      "whisker_hi", "outliers")


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """Lower and upper interquartile fences of a column from the whole table."""
    from bizlens.operators.quantiles import exact_quantiles
    q1, q3 = exact_quantiles(df, col, [0.25, 0.75])
    if q1 is None:
        return None, None
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def binary_columns(df: DataFrame, table: str) -> DataFrame:
    """One row (``table``, ``column``, ``binary``) per numeric column: whether it holds both 0 and 1 and nothing else."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    tests = [F.coalesce(F.every(F.coalesce(F.col(c).isin(0, 1), F.lit(False))) & F.some(F.col(c) == 0) & F.some(F.col(c) == 1),
                        F.lit(False)).alias(c) for c in numeric]
    pairs = F.array(*(F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).alias("binary")) for c in numeric))
    return df.agg(*tests).select(F.inline(pairs))
