"""General table operators: selection by type, first row per key, null
handling, recoding, column alignment, outlier filters, counts and shares,
pivots, column totals, ratios, seasonal means, running ratios, latest row per
key, custom orders, top groups and concentration, keyed combination and
dimension lookups.

All are lazy DataFrame transformations; windows without a partition key are
applied only to already-aggregated results whose size the caller bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.operators.quantiles import exact_quantiles
from bizlens.session import materialize

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the numeric ('number') or text ('category') columns."""
    if kind == "number":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    elif kind == "category":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    else:
        raise ValueError("kind is 'number' or 'category'")
    return df.select(*[F.col(_q(c)) for c in keep])


def dedupe_first(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The first row per key by ``order_by`` (ties keep the smaller full row).
    A min-by aggregate, so a hot key is combined partially before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(_q(c)) for c in others]),
                                           F.struct(*[F.col(_q(c)) for c in order_by])).alias("_r"))
    return first.select(*keys, "_r.*")


def fill_nulls(df: DataFrame, values: dict) -> DataFrame:
    """Replace missing values per column with a constant."""
    return df.select(*[F.coalesce(F.col(_q(c)), F.lit(values[c])).alias(c) if c in values
                       else F.col(_q(c)) for c in df.columns])


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows missing any of ``cols`` (features and label together)."""
    return df.na.drop("any", subset=cols)


def recode(col: Column, mapping: dict, keep_unmapped: bool = True) -> Column:
    """Map values through ``mapping``; unmapped values pass through (or
    become NULL when ``keep_unmapped`` is false)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, col)
    return F.coalesce(hit, col) if keep_unmapped else hit


def align_columns(df: DataFrame, names: list[str], fill=0) -> DataFrame:
    """Exactly the training columns in training order: missing ones added
    with ``fill``, extra ones dropped."""
    have = set(df.columns)
    return df.select(*[F.col(_q(c)) if c in have else F.lit(fill).alias(c) for c in names])


def zscore_filter(df: DataFrame, cols: list[str], threshold: float = 5.0) -> DataFrame:
    """Keep rows whose |z| is below ``threshold`` in every listed column
    (mean and sample std of the table; constant columns are skipped, a NULL
    drops the row)."""
    stats = df.agg(*[F.avg(F.col(_q(c)).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_samp(F.col(_q(c)).cast("double")).alias(f"s{i}")
                     for i, c in enumerate(cols)]).first()
    cond = F.lit(True)
    for i, c in enumerate(cols):
        sd = stats[f"s{i}"]
        x = F.col(_q(c)).cast("double")
        if sd is None or sd == 0:
            cond = cond & x.isNotNull()
            continue
        cond = cond & (F.abs((x - F.lit(stats[f"m{i}"])) / F.lit(sd)) < threshold)
    return df.where(F.coalesce(cond, F.lit(False)))


def iqr_flags(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Add ``<col>_outlier``: strictly outside [q1 − k·IQR, q3 + k·IQR], fences
    from the whole table (a NULL value is not an outlier)."""
    out = df
    for c in cols:
        q1, q3 = exact_quantiles(df, c, [0.25, 0.75])
        if q1 is None:
            out = out.withColumn(f"{c}_outlier", F.lit(False))
            continue
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        x = F.col(_q(c))
        out = out.withColumn(f"{c}_outlier", F.coalesce((x < lo) | (x > hi), F.lit(False)))
    return out


def value_counts(df: DataFrame, col: str, keep_nulls: bool = False) -> DataFrame:
    """Rows and percentage per value (NULL counted only with ``keep_nulls``)."""
    base = df if keep_nulls else df.where(F.col(_q(col)).isNotNull())
    counts = base.groupBy(_q(col)).agg(F.count("*").alias("n")).transform(materialize)
    total = counts.select(F.sum("n")).first()[0] or 0
    return counts.withColumn("percent", F.try_divide(100.0 * F.col("n"), F.lit(total)))


def share_of_total(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Each group's sum of ``measure`` and its share of the grand total."""
    g = df.groupBy(_q(key)).agg(F.sum(_q(measure)).alias("total")).transform(materialize)
    grand = g.select(F.sum("total").cast("double")).first()[0]
    return g.withColumn("share", F.try_divide(F.col("total").cast("double"), F.lit(grand)))


def pivot_wide(df: DataFrame, index: list[str], column: str, value: str, agg: str = "sum",
               levels: list | None = None, fill=None) -> DataFrame:
    """Long to wide with one column per level; pass ``levels`` to fix them
    (otherwise the distinct levels are looked up first)."""
    g = df.groupBy(*index).pivot(column, levels).agg(getattr(F, agg)(_q(value)))
    return g.na.fill(fill) if fill is not None else g


def column_totals(df: DataFrame, labels: dict[str, tuple[str, str]]) -> DataFrame:
    """Sum wide count columns into (group, label, total, percent within group)
    rows; ``labels`` maps column → (group, label)."""
    wide = df.agg(*[F.coalesce(F.sum(_q(c)), F.lit(0)).cast("double").alias(f"c{i}")
                    for i, c in enumerate(labels)])
    body = ", ".join(f"'{g}', '{lab}', c{i}" for i, (g, lab) in enumerate(labels.values()))
    long = wide.select(F.expr(f"stack({len(labels)}, {body}) as (dimension, label, total)"))
    return long.withColumn("percent", F.try_divide(
        100.0 * F.col("total"), F.sum("total").over(Window.partitionBy("dimension"))))


def ratio_of_sums(df: DataFrame, key: str, part: str, whole: str) -> DataFrame:
    """100·Σpart / Σwhole per group (NULL when Σwhole is 0)."""
    return df.groupBy(_q(key)).agg(
        F.try_divide(100.0 * F.sum(_q(part)), F.sum(_q(whole))).alias("pct"))


def seasonal_mean(df: DataFrame, date: str, segment: str, value: str) -> DataFrame:
    """Mean of ``value`` per calendar month (number and full name) and segment."""
    g = df.groupBy(F.month(_q(date)).alias("month"), _q(segment)).agg(F.avg(_q(value)).alias("mean"))
    return g.withColumn("month_name", F.date_format(F.make_date(F.lit(2000), "month", F.lit(1)), "MMMM"))


def reverse_cumsum(agg: DataFrame, order_by: str, value: str) -> DataFrame:
    """Sum from each row to the end in ``order_by`` order, over a small
    aggregated table."""
    w = Window.orderBy(_q(order_by)).rowsBetween(0, Window.unboundedFollowing)
    return agg.withColumn(f"{value}_from_here", F.sum(_q(value)).over(w))


def step_ratio(agg: DataFrame, order_by: str, value: str) -> DataFrame:
    """Value over the previous value in order (first row dropped), over a
    small aggregated table."""
    w = Window.orderBy(_q(order_by))
    with_prev = agg.withColumn("_prev", F.lag(_q(value)).over(w))
    return with_prev.where(F.col("_prev").isNotNull()).withColumn(
        "ratio", F.try_divide(F.col(_q(value)).cast("double"), F.col("_prev"))).drop("_prev")


def latest_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """The most recent row per key (largest ``order_by``), by max-by aggregate."""
    others = [c for c in df.columns if c != key]
    g = df.groupBy(_q(key)).agg(F.max_by(F.struct(*[F.col(_q(c)) for c in others]),
                                         F.struct(*[F.col(_q(c)) for c in order_by])).alias("_r"))
    return g.select(_q(key), "_r.*")


def custom_rank(col: Column, order: list, last: bool = True) -> Column:
    """Position of a value in an explicit order (unlisted values last)."""
    pos = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in order]), col), F.lit(0))
    return F.when(pos == 0, F.lit(len(order) + 1) if last else F.lit(0)).otherwise(pos)


def top_groups(df: DataFrame, keys: list[str], measure: str | None, k: int) -> DataFrame:
    """Top k groups by sum of ``measure`` (row count when None), ties by key."""
    agg = F.sum(_q(measure)).alias("total") if measure else F.count("*").alias("total")
    g = df.groupBy(*[_q(c) for c in keys]).agg(agg)
    return g.orderBy(F.col("total").desc(), *[F.col(_q(c)) for c in keys]).limit(k)


def concentration(df: DataFrame, key: str, measure: str, k: int) -> float | None:
    """Share of the total held by the top k groups."""
    g = df.groupBy(_q(key)).agg(F.sum(_q(measure)).alias("t"))
    both = g.agg(F.sum("t").alias("all")).first()["all"]
    top = g.orderBy(F.col("t").desc(), F.col(_q(key))).limit(k).select(F.sum("t")).first()[0]
    return float(top) / float(both) if both else None


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates; missing columns NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def combine_keyed(a: DataFrame, b: DataFrame, on: list[str], value_a: str, value_b: str,
                  op: str = "divide") -> DataFrame:
    """Divide or subtract two keyed results; a key on one side only gives NULL."""
    j = a.join(b, on, "full_outer")
    x, y = F.col(_q(value_a)).cast("double"), F.col(_q(value_b)).cast("double")
    res = F.try_divide(x, y) if op == "divide" else x - y
    return j.select(*on, res.alias("result"))


def lookup(df: DataFrame, dim: DataFrame, key: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Left join a dimension; it is broadcast only after its size is checked."""
    n = dim.count()
    right = F.broadcast(dim) if n <= max_broadcast_rows else dim
    return df.join(right, key, "left")


def above_mean_label(df: DataFrame, numerator: str, denominator: str, name: str = "label") -> DataFrame:
    """1 when the row's rate is strictly above the mean rate; missing rate → 0."""
    rate = F.try_divide(F.col(_q(numerator)).cast("double"), F.col(_q(denominator)))
    with_rate = df.withColumn("_rate", rate)
    mean = with_rate.select(F.avg("_rate")).first()[0]
    return with_rate.withColumn(name, F.coalesce((F.col("_rate") > F.lit(mean)).cast("int"), F.lit(0))) \
        .drop("_rate")


def age_and_decade(year: Column, as_of_year: int) -> tuple[Column, Column]:
    """Years since release counting the release year, and its decade bucket."""
    age = F.lit(as_of_year) - year + 1
    return age, F.ceil(age / 10).cast("int")


def format_amount(col: Column, digits: int = 2, unit: str = "") -> Column:
    """Half-even rounded, thousands-separated label with an optional unit."""
    return F.concat(F.format_number(F.bround(col, digits), digits), F.lit(unit))
