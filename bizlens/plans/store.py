"""Toy shop front end run over whole tables: member registration, discount
codes, survey decoding, basket pricing, the purchase ledger, return decisions,
chat routing, and member reports and clusters built on the ledger.

Requests can arrive repeated (exact copies share a request id) and late, and
names are typed with stray case and spaces; every job dedupes requests and
folds names before it applies the shop's rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import month_name
from bizlens.operators import rules
from bizlens.session import materialize, run_dir
from bizlens.sources.files import append_once, read_if_exists
from bizlens.sources.tables import read_table

CODE_SEED = "toy-shop-codes"
# Coded answers of the toy-type survey question and their labels.
TOY_TYPES = {"1": "Brain Flakes", "2": "Stuffed Animals", "3": "Active Play"}
SURVEY_QUESTIONS = ["children_age", "children_gender", "toy_type", "toy_preference"]


def requests(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """Distinct requests (copies share a request id), optionally of one kind."""
    df = read_table(spark, data_dir, "store_requests").dropDuplicates(["request_id"])
    return df.where(F.col("kind") == kind) if kind else df


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = rules.validate_signups(read_table(spark, data_dir, "store_signups"))
    return accepted


def member_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate sign-ups into the member table: writes rejected attempts with a
    reason and merges accepted members by name without replacing existing
    ones; returns the members added by this run, so a rerun adds and returns none.
    A sign-up under a name that an earlier run gave away is rejected."""
    out_dir = out_dir or run_dir(spark, "member_registry")
    accepted, rejected = rules.validate_signups(read_table(spark, data_dir, "store_signups"), read_if_exists(spark, f"{out_dir}/members"))
    batch = uuid.uuid4().hex
    append_once(spark, rejected, f"{out_dir}/rejected_signups", "signup_id", batch)
    return append_once(spark, accepted, f"{out_dir}/members", "userid", batch)


def discount_codes(spark: SparkSession, data_dir: str, seed: str = CODE_SEED) -> DataFrame:
    """A stable six-character code for every regular member."""
    regular = members(spark, data_dir).where(F.col("usertype") == "regular")
    return regular.select("userid", rules.discount_code(F.col("userid"), seed).alias("code"))


def survey_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per survey respondent, toy-type choice decoded to its label."""
    s = read_table(spark, data_dir, "store_signups").where(F.col("survey").isNotNull())
    answers = {q: rules.survey_answer(F.col("survey"), q) for q in SURVEY_QUESTIONS}
    return s.select("signup_id", rules.fold("userid").alias("name"),
                    answers["children_age"].alias("children_age"),
                    answers["children_gender"].alias("children_gender"),
                    rules.decode_choice(answers["toy_type"], TOY_TYPES).alias("toy_type"),
                    answers["toy_preference"].alias("toy_preference"))


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = requests(spark, data_dir, "purchase")
    catalog = read_table(spark, data_dir, "store_catalog")
    totals = rules.basket_totals(purchases, catalog)
    return totals.join(purchases.select("request_id", "request_time",
                                        rules.fold("username").alias("user")), "request_id")


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase request's known items in order, counts and subtotal."""
    return _baskets(spark, data_dir).select(
        "request_id", "items", "item_count", "unknown_count", "subtotal")


def ledger_and_rejects(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return rules.price_purchases(_baskets(spark, data_dir), members(spark, data_dir))


LEDGER_COLUMNS = ["request_id", "date", "username", "amount", "products"]


def order_pricing_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price purchases by member type and append them to the ledger once per
    request; rejected purchases are written with their reason. Returns the requests
    this run added: all on the first run, none when it is repeated."""
    out_dir = out_dir or run_dir(spark, "order_pricing_ledger")
    ledger, rejected = ledger_and_rejects(spark, data_dir)
    batch = uuid.uuid4().hex
    append_once(spark, rejected, f"{out_dir}/rejected_purchases", "request_id", batch)
    written = append_once(spark, ledger.select(*LEDGER_COLUMNS), f"{out_dir}/ledger", "request_id", batch)
    return written.select(*LEDGER_COLUMNS)


def return_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and fee of each return request under the shop's rules."""
    ledger, _ = ledger_and_rejects(spark, data_dir)
    returns = requests(spark, data_dir, "return").select(
        "request_id", "request_time", rules.fold("username").alias("user"),
        "order_choice", "reason")
    history = rules.return_history(returns, ledger.select(
        F.lower("username").alias("user"), "request_time", "request_id", "amount"))
    return rules.decide_returns(returns, history, members(spark, data_dir))


def chat_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent of each chat message."""
    return requests(spark, data_dir, "chat").select(
        "request_id", rules.route_message(F.col("message")).alias("intent"))


def seasonal_member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger purchases and mean amount by calendar month and member type."""
    ledger, _ = ledger_and_rejects(spark, data_dir)
    agg = ledger.groupBy(F.month("date").alias("month"), "member_type").agg(
        F.count("*").alias("purchases"), F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    return agg.select(F.col("month").cast("int"),
                      month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
                      "member_type", "purchases", "mean_amount", "total_amount")


def member_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's ledger purchases, latest purchase and days since it,
    relative to the ledger's own last date."""
    ledger, _ = ledger_and_rejects(spark, data_dir)
    named = ledger.where(F.col("username") != "NA")
    per = named.groupBy("username").agg(
        F.count("*").alias("orders"),
        F.max_by(F.struct("date", "amount"), F.struct("request_time", "request_id")).alias("last"))
    latest = ledger.select(F.max("date")).scalar()
    return per.select("username", "orders", F.col("last.date").alias("last_date"),
                      F.col("last.amount").alias("last_amount"),
                      F.datediff(latest, F.col("last.date")).alias("days_since"))


def regular_members_with_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest passing regular sign-up with a child's age per folded name."""
    checked = rules.signup_checks(read_table(spark, data_dir, "store_signups"))
    ok = checked.where(F.col("_reason").isNull() & (rules.fold("usertype") == "regular")
                       & F.col("Kid_Age").isNotNull())
    return ok.groupBy(F.col("_name").alias("userid")).agg(
        F.max_by("Kid_Age", F.struct("signup_time", "signup_id")).alias("kid_age"))


def member_kid_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three clusters of regular members by standardized child age and total
    catalog spend, numbered by ascending centre age, then spend."""
    from bizlens.operators import clustering
    kids = regular_members_with_kids(spark, data_dir)
    spend = _baskets(spark, data_dir).groupBy(F.col("user").alias("userid")).agg(
        F.sum("subtotal").alias("spend"))
    data = kids.join(spend, "userid", "left").select(
        "userid", F.col("kid_age").cast("double").alias("kid_age"),
        F.coalesce(F.col("spend"), F.lit(0)).cast("double").alias("spend"))
    stats = data.agg(F.avg("kid_age").alias("ma"), F.stddev_pop("kid_age").alias("sa"),
                     F.avg("spend").alias("ms"), F.stddev_pop("spend").alias("ss")).first()

    def z(c: str, m, s):
        return (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)

    scaled = data.select("userid", z("kid_age", stats["ma"], stats["sa"]).alias("age_z"),
                         z("spend", stats["ms"], stats["ss"]).alias("spend_z")).transform(materialize)
    clustered, centres = clustering.lloyd_kmeans(scaled, ["age_z", "spend_z"], k)
    clustered, _ = clustering.renumber(clustered, centres)
    return clustered.select("userid", F.col("cluster").cast("int"))


def store_request_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the shop front end over a batch: register members, price purchases
    into the ledger, decide returns and route chat messages. Writes each
    table and returns one row per request with its kind, outcome and amount."""
    out_dir = out_dir or run_dir(spark, "store_request_batch")
    member_registry(spark, data_dir, f"{out_dir}/registry")
    ledger, rejected = ledger_and_rejects(spark, data_dir)
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected_purchases")
    append_once(spark, ledger.select(*LEDGER_COLUMNS), f"{out_dir}/ledger", "request_id", "batch")
    returns = return_decisions(spark, data_dir)
    returns.write.mode("errorifexists").parquet(f"{out_dir}/returns")
    chats = chat_routing(spark, data_dir)
    chats.write.mode("errorifexists").parquet(f"{out_dir}/chat_intents")
    led = spark.read.parquet(f"{out_dir}/ledger")
    rej = spark.read.parquet(f"{out_dir}/rejected_purchases")
    ret = spark.read.parquet(f"{out_dir}/returns")
    cht = spark.read.parquet(f"{out_dir}/chat_intents")
    outcomes = (led.select("request_id", F.lit("purchase").alias("kind"), F.lit("priced").alias("outcome"),
                           "amount")
                .unionByName(rej.select("request_id", F.lit("purchase").alias("kind"),
                                        F.col("reason").alias("outcome"),
                                        F.lit(None).cast("decimal(18,2)").alias("amount")))
                .unionByName(ret.select("request_id", F.lit("return").alias("kind"), "outcome",
                                        F.col("fee").alias("amount")))
                .unionByName(cht.select("request_id", F.lit("chat").alias("kind"),
                                        F.col("intent").alias("outcome"),
                                        F.lit(None).cast("decimal(18,2)").alias("amount"))))
    return outcomes


# ---------------------------------------------------------------- equivalent SQL

DEDUPED_REQUESTS_SQL = "(SELECT DISTINCT * FROM store_requests)"

CHAT_ROUTING_SQL = f"""
SELECT request_id,
       CASE WHEN message IS NULL THEN 'default'
            WHEN lower(message) = 'bye' THEN 'exit'
            WHEN lower(message) = 'i want to buy sth' THEN 'purchase'
            WHEN contains(lower(message), 'shipping policy') THEN 'shipping'
            WHEN contains(lower(message), 'hi') THEN 'greeting'
            WHEN contains(lower(message), 'how are you') THEN 'wellbeing'
            WHEN contains(lower(message), 'what are the offering') THEN 'offering'
            ELSE 'default' END AS intent
FROM {DEDUPED_REQUESTS_SQL} WHERE kind = 'chat'
"""

SURVEY_DECODE_SQL = """
WITH s AS (SELECT signup_id, lower(trim(userid)) AS name, survey FROM store_signups WHERE survey IS NOT NULL)
SELECT signup_id, name,
       list_filter(survey, lambda x: x.question = 'children_age')[1].answer AS children_age,
       list_filter(survey, lambda x: x.question = 'children_gender')[1].answer AS children_gender,
       CASE trim(list_filter(survey, lambda x: x.question = 'toy_type')[1].answer)
            WHEN '1' THEN 'Brain Flakes' WHEN '2' THEN 'Stuffed Animals' WHEN '3' THEN 'Active Play' END AS toy_type,
       list_filter(survey, lambda x: x.question = 'toy_preference')[1].answer AS toy_preference
FROM s
"""

MEMBERS_SQL = """
chk AS (
  SELECT *, lower(trim(userid)) AS name, lower(trim(usertype)) AS t,
         lower(trim(Kid_Gender)) AS g, lower(trim(Institution_Type)) AS inst
  FROM store_signups),
ok AS (
  SELECT *, CASE WHEN t = 'wholesaler' AND accepts_min_purchase = false THEN 'regular' ELSE t END AS final_type
  FROM chk
  WHERE t IN ('regular', 'wholesaler')
    AND NOT (t = 'wholesaler' AND accepts_min_purchase IS NULL)
    AND NOT (t = 'wholesaler' AND accepts_min_purchase AND (inst IS NULL OR inst NOT IN ('education', 'retailer', 'startup')))
    AND NOT (t = 'regular' AND (Kid_Age IS NULL OR g IS NULL OR g NOT IN ('male', 'female', 'other')))),
members AS (
  SELECT name AS userid, final_type AS usertype,
         CASE WHEN t = 'regular' THEN Kid_Age END AS Kid_Age,
         CASE WHEN t = 'regular' THEN g END AS Kid_Gender,
         CASE WHEN t = 'wholesaler' AND accepts_min_purchase THEN inst END AS Institution_Type,
         signup_id, signup_time
  FROM ok QUALIFY row_number() OVER (PARTITION BY name ORDER BY signup_time, signup_id) = 1)
"""

MEMBER_REGISTRY_SQL = f"WITH {MEMBERS_SQL} SELECT * FROM members"

DISCOUNT_CODE_MEMBERS_SQL = f"WITH {MEMBERS_SQL} SELECT userid FROM members WHERE usertype = 'regular'"

BASKETS_SQL = f"""
pur AS (SELECT * FROM {DEDUPED_REQUESTS_SQL} WHERE kind = 'purchase'),
it0 AS (SELECT request_id, unnest(range(len(string_split(products, ',')))) AS pos,
               unnest(string_split(products, ',')) AS item FROM pur),
it AS (SELECT request_id, pos, trim(item) AS item FROM it0),
pr AS (SELECT it.*, c.PRICE FROM it LEFT JOIN store_catalog c ON c.ITEM = it.item),
agg AS (SELECT request_id,
               coalesce(list(item ORDER BY pos) FILTER (WHERE PRICE IS NOT NULL), []::VARCHAR[]) AS items,
               CAST(count(*) FILTER (WHERE PRICE IS NOT NULL) AS INTEGER) AS item_count,
               CAST(count(*) FILTER (WHERE PRICE IS NULL AND item <> '') AS INTEGER) AS unknown_count,
               CAST(coalesce(sum(PRICE), 0) AS DECIMAL(28,2)) AS subtotal
        FROM pr GROUP BY request_id),
baskets AS (
  SELECT p.request_id, p.request_time, lower(trim(p.username)) AS usr,
         coalesce(a.items, []::VARCHAR[]) AS items, coalesce(a.item_count, 0) AS item_count,
         coalesce(a.unknown_count, 0) AS unknown_count,
         coalesce(a.subtotal, CAST(0 AS DECIMAL(28,2))) AS subtotal
  FROM pur p LEFT JOIN agg a USING (request_id))
"""

BASKET_TOTALS_SQL = f"""
WITH {BASKETS_SQL}
SELECT request_id, items, item_count, unknown_count, subtotal FROM baskets
"""

LEDGER_SQL = f"""
{MEMBERS_SQL}, {BASKETS_SQL},
typed AS (SELECT b.*, CASE WHEN b.usr = 'na' THEN 'guest' ELSE m.usertype END AS member_type
          FROM baskets b LEFT JOIN members m ON m.userid = b.usr),
ledger AS (
  SELECT request_id, CAST(request_time AS DATE) AS date,
         CASE WHEN usr = 'na' THEN 'NA' ELSE usr END AS username,
         CAST(round(CASE WHEN member_type = 'guest' THEN subtotal + 10
                         WHEN member_type = 'regular' THEN subtotal
                         WHEN subtotal + 10 < 200 THEN subtotal + 10
                         WHEN subtotal + 10 <= 500 THEN subtotal
                         WHEN subtotal + 10 <= 1000 THEN subtotal * 0.92
                         ELSE subtotal * 0.84 END, 2) AS DECIMAL(18,2)) AS amount,
         array_to_string(items, ', ') AS products, request_time, member_type
  FROM typed WHERE item_count > 0 AND member_type IS NOT NULL)
"""

ORDER_PRICING_LEDGER_SQL = f"WITH {LEDGER_SQL} SELECT request_id, date, username, amount, products FROM ledger"

SEASONAL_MEMBER_SPEND_SQL = f"""
WITH {LEDGER_SQL}
SELECT CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name, member_type,
       count(*) AS purchases, avg(CAST(amount AS DOUBLE)) AS mean_amount,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ledger GROUP BY ALL
"""

MEMBER_LAST_ORDER_SQL = f"""
WITH {LEDGER_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY request_time DESC, request_id DESC) AS rn,
             count(*) OVER (PARTITION BY username) AS orders
      FROM ledger WHERE username <> 'NA')
SELECT username, orders, date AS last_date, amount AS last_amount,
       CAST((SELECT max(date) FROM ledger) - date AS INTEGER) AS days_since
FROM r WHERE rn = 1
"""

RETURN_DECISIONS_SQL = f"""
WITH {LEDGER_SQL},
ret AS (SELECT request_id, request_time, lower(trim(username)) AS usr, order_choice, reason
        FROM {DEDUPED_REQUESTS_SQL} WHERE kind = 'return'),
hist AS (
  SELECT r.request_id,
         count(l.request_id) AS prior_orders,
         max(l.date) AS latest_date,
         arg_min(l.amount, (l.request_time, l.request_id)) AS first_amount
  FROM ret r LEFT JOIN ledger l ON lower(l.username) = r.usr AND l.request_time < r.request_time
  GROUP BY r.request_id),
firsts AS (SELECT lower(username) AS usr, arg_min(amount, (request_time, request_id)) AS first_amount
           FROM ledger GROUP BY 1),
d AS (
  SELECT r.*, h.prior_orders, h.latest_date, f.first_amount, m.usertype,
         CAST(r.request_time AS DATE) - h.latest_date AS days
  FROM ret r JOIN hist h USING (request_id)
  LEFT JOIN firsts f ON f.usr = r.usr
  LEFT JOIN members m ON m.userid = r.usr),
o AS (
  SELECT request_id, first_amount,
         CASE WHEN prior_orders = 0 THEN 'no_orders'
              WHEN usertype IS NULL THEN 'not_member'
              WHEN usertype = 'wholesaler' THEN 'sales'
              WHEN prior_orders > 1 AND order_choice = 'recent' AND days < 3 THEN 'refund'
              WHEN prior_orders > 1 AND order_choice = 'others' THEN 'sales'
              WHEN reason = 1 THEN 'refund_fee'
              WHEN reason = 2 THEN 'denied'
              ELSE 'invalid' END AS outcome
  FROM d)
SELECT request_id, outcome,
       CASE WHEN outcome = 'refund_fee' THEN CAST(round(first_amount * 0.20, 2) AS DECIMAL(18,2)) END AS fee
FROM o
"""
