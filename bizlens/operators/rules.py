"""Shop front-end rules applied to whole tables of requests: sign-up
validation, discount codes, survey decoding, basket pricing, member pricing,
return decisions and chat routing.

Rules are ordered ``CASE`` expressions and equi-joins; a customer's history is
summarised with aggregates and day-bounded windows so a very active customer
never lands in a single oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------- sign-ups

ACCOUNT_TYPES = ["regular", "wholesaler"]
KID_GENDERS = ["male", "female", "other"]
INSTITUTION_TYPES = ["education", "retailer", "startup"]


def fold(c: str | Column) -> Column:
    """Trimmed, lower-cased text, the form in which names are compared."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def signup_checks(signups: DataFrame) -> DataFrame:
    """Row-level checks of each sign-up: the folded name, the account type it
    would get and the reason it is rejected (NULL if it passes)."""
    t = fold("usertype")
    gender, inst = fold("Kid_Gender"), fold("Institution_Type")
    converted = (t == "wholesaler") & (F.col("accepts_min_purchase") == F.lit(False))
    reason = (F.when(t.isNull() | ~t.isin(*ACCOUNT_TYPES), "invalid_account_type")
              .when((t == "wholesaler") & F.col("accepts_min_purchase").isNull(),
                    "missing_minimum_purchase_answer")
              .when((t == "wholesaler") & ~converted &
                    (inst.isNull() | ~inst.isin(*INSTITUTION_TYPES)), "invalid_institution_type")
              .when((t == "regular") & F.col("Kid_Age").isNull(), "missing_kid_age")
              .when((t == "regular") & (gender.isNull() | ~gender.isin(*KID_GENDERS)),
                    "invalid_kid_gender"))
    final_type = F.when(converted, F.lit("regular")).otherwise(t)
    is_regular_kid = t == "regular"
    return signups.select(
        "*", fold("userid").alias("_name"), final_type.alias("_type"), reason.alias("_reason"),
        F.when(is_regular_kid, F.col("Kid_Age")).alias("_kid_age"),
        F.when(is_regular_kid, gender).alias("_kid_gender"),
        F.when((t == "wholesaler") & ~converted, inst).alias("_institution"))


def validate_signups(signups: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted members and rejected attempts with a reason.

    Sign-ups are taken in (signup_time, signup_id) order; a name goes to its
    first sign-up that passes the row checks, since a rejected attempt never
    takes a name. That first passing attempt is found with a min-by aggregate
    per name, so retries of one name never gather in one window partition.
    Names in ``members``, the table of earlier runs, stay with the sign-up that
    took them."""
    checked = signup_checks(signups)
    passing = checked.where(F.col("_reason").isNull())
    member = F.struct(
        F.col("_name").alias("userid"), F.col("_type").alias("usertype"),
        F.col("_kid_age").alias("Kid_Age"), F.col("_kid_gender").alias("Kid_Gender"),
        F.col("_institution").alias("Institution_Type"), "signup_id", "signup_time")
    accepted = passing.groupBy("_name").agg(
        F.min_by(member, F.struct("signup_time", "signup_id")).alias("m")).select("m.*")
    if members is not None:
        held = members.select("userid", F.col("signup_id").alias("_holder"))
        accepted = accepted.join(held, "userid", "left").where(
            F.coalesce(F.col("_holder") == F.col("signup_id"), F.lit(True))).drop("_holder")
    taken = checked.join(accepted.select(F.col("signup_id").alias("_winner")),
                         checked["signup_id"] == F.col("_winner"), "left")
    rejected = taken.where(F.col("_winner").isNull()).select(
        "signup_id", "signup_time", "userid", "usertype",
        F.coalesce(F.col("_reason"), F.lit("name_taken")).alias("reason"))
    return accepted, rejected


def discount_code(key: Column, seed: str, length: int = 6) -> Column:
    """A code of capital letters and digits derived from a seed and a key only,
    so reruns and growing input give the same code. Codes may collide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    base36 = F.upper(F.conv(F.substring(digest, 1, 12), 16, 36))
    return F.substring(F.lpad(base36, length + 4, "0"), -length, length)


def survey_answer(survey: Column, question: str) -> Column:
    """Answer of the first entry for ``question`` in a list of answers."""
    return F.get(F.filter(survey, lambda x: x["question"] == F.lit(question)), 0)["answer"]


def decode_choice(answer: Column, labels: dict[str, str]) -> Column:
    """Label of a trimmed coded answer; anything unlisted is NULL."""
    expr = F.lit(None).cast("string")
    for code, label in reversed(list(labels.items())):
        expr = F.when(F.trim(answer) == code, F.lit(label)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- purchases

MAX_BROADCAST_CATALOG = 1_000_000


def basket_totals(purchases: DataFrame, catalog: DataFrame, request: str = "request_id",
                  products: str = "products") -> DataFrame:
    """Price each basket from the catalog by exact item name. Known items keep
    entry order and repeats; unknown non-empty names are counted.

    The catalog is a dimension: it is broadcast when its row count is
    within ``MAX_BROADCAST_CATALOG`` and shuffled otherwise; items are exploded with their position and re-gathered per request,
    which is bounded by the basket's own length."""
    items = purchases.select(
        request, F.posexplode(F.split(F.col(products), ",")).alias("pos", "raw"))
    items = items.select(request, "pos", F.trim("raw").alias("item"))
    prices = catalog.select(F.col("ITEM").alias("item"), "PRICE")
    if prices.count() <= MAX_BROADCAST_CATALOG:
        prices = F.broadcast(prices)
    priced = items.join(prices, "item", "left")
    per = priced.groupBy(request).agg(
        F.array_sort(F.collect_list(F.when(F.col("PRICE").isNotNull(),
                                           F.struct("pos", "item")))).alias("_known"),
        F.count_if(F.col("PRICE").isNotNull()).cast("int").alias("item_count"),
        F.count_if(F.col("PRICE").isNull() & (F.col("item") != "")).cast("int").alias("unknown_count"),
        F.coalesce(F.sum("PRICE"), F.lit(0)).cast("decimal(28,2)").alias("subtotal"))
    baskets = per.select(request, F.transform("_known", lambda s: s["item"]).alias("items"),
                         "item_count", "unknown_count", "subtotal")
    empty = purchases.where(F.col(products).isNull()).select(
        request, F.array().cast("array<string>").alias("items"), F.lit(0).alias("item_count"),
        F.lit(0).alias("unknown_count"), F.lit(0).cast("decimal(28,2)").alias("subtotal"))
    return baskets.unionByName(empty)


GUEST = "na"
SHIPPING = 10


def member_price(member_type: Column, subtotal: Column) -> Column:
    """Amount paid: guests pay subtotal + shipping, regular members the
    subtotal; wholesalers pay subtotal + shipping under 200, the subtotal up
    to 500, 92% of it up to 1000 and 84% above, rounded half up to cents."""
    s = subtotal.cast("decimal(28,2)")
    g = s + F.lit(SHIPPING)
    wholesale = (F.when(g < 200, g).when(g <= 500, s)
                 .when(g <= 1000, s * F.lit(0.92).cast("decimal(3,2)"))
                 .otherwise(s * F.lit(0.84).cast("decimal(3,2)")))
    amount = (F.when(member_type == "guest", g).when(member_type == "regular", s)
              .when(member_type == "wholesaler", wholesale))
    return F.round(amount, 2).cast("decimal(18,2)")


def price_purchases(baskets: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows for purchases with at least one known item by a guest or a
    member, and the rejected purchases with their reason. ``baskets`` carries
    request_id, request_time, user (folded name), items and subtotal;
    ``members`` carries userid and usertype."""
    joined = baskets.join(members.select(F.col("userid").alias("user"), "usertype"), "user", "left")
    kind = F.when(F.col("user") == GUEST, F.lit("guest")).otherwise(F.col("usertype"))
    reason = (F.when(F.col("item_count") == 0, "no_known_item")
              .when(kind.isNull(), "unknown_user"))
    out = joined.select("*", kind.alias("member_type"), reason.alias("reason"))
    ledger = out.where(F.col("reason").isNull()).select(
        "request_id", F.to_date("request_time").alias("date"),
        F.when(F.col("user") == GUEST, F.lit("NA")).otherwise(F.col("user")).alias("username"),
        member_price(F.col("member_type"), F.col("subtotal")).alias("amount"),
        F.array_join("items", ", ").alias("products"),
        "request_time", "member_type")
    rejected = out.where(F.col("reason").isNotNull()).select(
        "request_id", "request_time", "user", "reason")
    return ledger, rejected


# ---------------------------------------------------------------- returns


def return_history(returns: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each return: the user's ledger purchases strictly before it
    (count, latest date) and the amount of the user's earliest purchase.

    Counts before a return are a running sum. It is split into whole days
    before the return's day (a window over the user's per-day totals, at most
    one row per day) and the purchases earlier on the same day (a window over
    that user and day), so no task holds more than one user-day of rows."""
    orders = ledger.select("user", F.col("request_time").alias("t"), "request_id",
                           F.to_date("request_time").alias("day"), "amount",
                           F.lit(1).alias("is_order"))
    rets = returns.select("user", F.col("request_time").alias("t"), "request_id",
                          F.to_date("request_time").alias("day"),
                          F.lit(None).cast("decimal(18,2)").alias("amount"),
                          F.lit(0).alias("is_order"))
    events = orders.unionByName(rets)
    in_day = Window.partitionBy("user", "day").orderBy("t", "is_order", "request_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("same_day_before", F.sum("is_order").over(in_day))
    daily = events.groupBy("user", "day").agg(F.sum("is_order").alias("n"))
    earlier = Window.partitionBy("user").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select("user", "day",
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("days_before"),
                         F.max(F.when(F.col("n") > 0, F.col("day"))).over(earlier)
                         .alias("last_day_before"))
    first = orders.groupBy("user").agg(
        F.min_by("amount", F.struct("t", "request_id")).alias("first_amount"))
    r = events.where(F.col("is_order") == 0).join(daily, ["user", "day"]) \
        .join(first, "user", "left")
    prior = F.col("days_before") + F.col("same_day_before")
    latest = F.when(F.col("same_day_before") > 0, F.col("day")).otherwise(F.col("last_day_before"))
    return r.select("request_id", "user", "day", prior.alias("prior_orders"),
                    latest.alias("latest_order_date"), "first_amount")


def decide_returns(returns: DataFrame, history: DataFrame, members: DataFrame,
                   fee_rate: float = 0.20, refund_days: int = 3) -> DataFrame:
    """Outcome per return, first matching rule: no orders, not a member,
    wholesaler to sales, recent choice within ``refund_days`` with several
    orders refunded, 'others' with several orders to sales, reason 1 refunded
    with a fee on the earliest order, reason 2 denied, else invalid."""
    r = returns.select("request_id", "order_choice", "reason").join(history, "request_id") \
        .join(members.select(F.col("userid").alias("user"), "usertype"), "user", "left")
    days = F.datediff(F.col("day"), F.col("latest_order_date"))
    several = F.col("prior_orders") > 1
    outcome = (F.when(F.col("prior_orders") == 0, "no_orders")
               .when(F.col("usertype").isNull(), "not_member")
               .when(F.col("usertype") == "wholesaler", "sales")
               .when(several & (F.col("order_choice") == "recent") & (days < refund_days), "refund")
               .when(several & (F.col("order_choice") == "others"), "sales")
               .when(F.col("reason") == 1, "refund_fee")
               .when(F.col("reason") == 2, "denied")
               .otherwise("invalid"))
    fee = F.round(F.col("first_amount") * F.lit(fee_rate).cast("decimal(3,2)"), 2).cast("decimal(18,2)")
    return r.select("request_id", outcome.alias("outcome"),
                    F.when(outcome == "refund_fee", fee).alias("fee"))


# ---------------------------------------------------------------- chat

# Exact commands, then keywords tested in order as substrings of the
# lower-cased message, with the intent each one routes to.
CHAT_COMMANDS = [("bye", "exit"), ("i want to buy sth", "purchase")]
CHAT_KEYWORDS = [("shipping policy", "shipping"), ("hi", "greeting"),
                 ("how are you", "wellbeing"), ("what are the offering", "offering")]


def route_message(message: Column, commands=CHAT_COMMANDS, keywords=CHAT_KEYWORDS,
                  default: str = "default") -> Column:
    """Intent of a chat message: exact command first, then the first keyword
    found as a substring (on purpose: 'this' contains 'hi'), else default."""
    text = F.lower(message)
    expr = F.when(text.isNull(), F.lit(default))
    for cmd, intent in commands:
        expr = expr.when(text == cmd, F.lit(intent))
    for word, intent in keywords:
        expr = expr.when(text.contains(word), F.lit(intent))
    return expr.otherwise(F.lit(default))
