"""Explicit schemas of the raw business tables and readers for them.

Every job reads its input with a declared schema rather than inferring one, so
a changed or dirty file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("event_time", _S), ("order_id", _L), ("product_id", _L), ("category_id", _L),
    ("category_code", _S), ("brand", _S), ("price", _MONEY), ("user_id", _L),
    ("age", _I), ("sex", _S), ("local", _S))

ORDER_CHANNELS = _schema(("order_id", _L), ("channel", _S))

PRODUCT_COSTS = _schema(("product_id", _L), ("online_unit_cost", _MONEY), ("retail_unit_cost", _MONEY))

PRICE_TEST_USERS = _schema(
    ("user_id", _L), ("city", _S), ("country", _S), ("lat", _D), ("long", _D))

PRICE_TEST_VISITS = _schema(
    ("user_id", _L), ("timestamp", _S), ("source", _S), ("device", _S),
    ("operative_system", _S), ("test", _I), ("price", _I), ("converted", _I))

PRESCRIBER_COUNTS = [
    "Tot_Clms", "Brnd_Tot_Clms", "Opioid_Tot_Clms", "Antbtc_Tot_Clms", "Antpsyct_GE65_Tot_Clms"]
PRESCRIBER_COSTS = [
    "Tot_Drug_Cst", "Gnrc_Tot_Drug_Cst", "Brnd_Tot_Drug_Cst", "GE65_Tot_Drug_Cst", "LIS_Drug_Cst"]
BENEFICIARY_COUNTS = [
    "Bene_Age_LT_65_Cnt", "Bene_Age_65_74_Cnt", "Bene_Age_75_84_Cnt", "Bene_Age_GT_84_Cnt",
    "Bene_Feml_Cnt", "Bene_Male_Cnt", "Bene_Race_Wht_Cnt", "Bene_Race_Black_Cnt",
    "Bene_Race_Api_Cnt", "Bene_Race_Hspnc_Cnt", "Bene_Race_Natind_Cnt", "Bene_Race_Othr_Cnt"]
PRESCRIBERS = _schema(
    ("PRSCRBR_NPI", _L), ("Prscrbr_Type", _S), ("Prscrbr_State_Abrvtn", _S),
    ("Prscrbr_Ent_Cd", _S), ("Prscrbr_Gndr", _S), ("Prscrbr_Cntry", _S),
    ("Prscrbr_RUCA_Desc", _S),
    *[(c, _L) for c in PRESCRIBER_COUNTS],
    *[(c, _MONEY) for c in PRESCRIBER_COSTS],
    *[(c, _L) for c in BENEFICIARY_COUNTS])

JOB_POSTINGS = _schema(
    ("job_ID", _L), ("job", _S), ("company_name", _S), ("work_type", _S), ("location", _S),
    ("full_time_remote", _S), ("no_of_employ", _S), ("no_of_application", _S),
    ("posted_day_ago", _S), ("Hiring_person", _S), ("linkedin_followers", _S),
    ("job_details", _S))

SURGICAL_CASES = _schema(
    ("CASEID", _L), ("OPTIME", _D), ("AGE", _D), ("HEIGHT", _D), ("WEIGHT", _D), ("BMI", _D),
    ("SEX", _S), ("ELECTSURG", _S), ("HYPERMED", _S), ("DIALYSIS", _S), ("SMOKE", _S),
    ("DIAB", _S), ("CPT", _I), ("WNDCLAS", _S), ("ASACLAS", _S), ("Plastic", _I),
    ("After2014", _I), ("URR", _I), ("SSI", _I))

STORE_CATALOG = _schema(("ITEM", _S), ("PRICE", _MONEY))

SURVEY_ANSWER = T.StructType([
    T.StructField("question", _S, True), T.StructField("answer", _S, True)])
STORE_SIGNUPS = _schema(
    ("signup_id", _L), ("signup_time", T.TimestampNTZType()), ("userid", _S), ("usertype", _S),
    ("Kid_Age", _I), ("Kid_Gender", _S), ("Institution_Type", _S),
    ("accepts_min_purchase", T.BooleanType()), ("survey", T.ArrayType(SURVEY_ANSWER, True)))

STORE_REQUESTS = _schema(
    ("request_id", _L), ("request_time", T.TimestampNTZType()), ("username", _S), ("kind", _S),
    ("products", _S), ("order_choice", _S), ("reason", _I), ("message", _S))

BOUTIQUE_PRODUCTS = _schema(
    ("store_id", _L), ("style_fabric_color", _S), ("new", _D), ("vip", _D), ("revenue", _D),
    ("Gender", _S), ("comm_category_subgroup", _S), ("birth_season", _S))

FILMS = _schema(
    ("movie_id", _L), ("release_day", _I), ("release_month", _S), ("release_year", _I),
    ("duration", _I), ("nb_news_articles", _I), ("imdb_score", _D), ("movie_budget", _D),
    ("movie_meter_IMDBpro", _D), ("aspect_ratio", _D), ("country", _S), ("language", _S),
    ("genres", _S), ("distributor", _S), ("maturity_rating", _S), ("director", _S),
    ("cinematographer", _S), ("actor1", _S), ("actor2", _S), ("actor3", _S),
    ("actor1_star_meter", _L), ("actor2_star_meter", _L), ("actor3_star_meter", _L),
    ("action", _I), ("thriller", _I), ("musical", _I), ("horror", _I), ("drama", _I),
    ("animation", _I), ("crime", _I))

CHOCOLATE_BARS = _schema(
    ("bar_id", _L), ("Company", _S), ("Specific_Name", _S), ("REF", _L), ("Date", _I),
    ("Percent", _S), ("Location", _S), ("Rating", _D), ("Type", _S), ("Broad_origin", _S))

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_channels": ORDER_CHANNELS,
    "product_costs": PRODUCT_COSTS,
    "price_test_users": PRICE_TEST_USERS,
    "price_test_visits": PRICE_TEST_VISITS,
    "prescribers": PRESCRIBERS,
    "job_postings": JOB_POSTINGS,
    "surgical_cases": SURGICAL_CASES,
    "store_catalog": STORE_CATALOG,
    "store_signups": STORE_SIGNUPS,
    "store_requests": STORE_REQUESTS,
    "boutique_products": BOUTIQUE_PRODUCTS,
    "films": FILMS,
    "chocolate_bars": CHOCOLATE_BARS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table plus ``_file`` and ``_row`` giving each row's place in
    file order, independent of how the scan is split into partitions."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select("*", df["_metadata.file_path"].alias("_file"),
                     df["_metadata.row_index"].alias("_row"))
