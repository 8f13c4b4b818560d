import os
import shutil

import duckdb
import pytest

from bizlens.plans import store
from bizlens.streaming import chat_intents, order_revenue, request_ledger
from tests.support import assert_matches_sql, duckdb_rows

CHAT_INTENTS_SQL = chat_intents.CHAT_STREAM_INTENTS_SQL
DAILY_REVENUE_SQL = order_revenue.ORDER_STREAM_DAILY_REVENUE_SQL


def split_table(src_dir: str, dst_dir: str, name: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files, later files holding later rows."""
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{src_dir}/{name}.parquet'").fetchone()[0]
    paths = []
    step = -(-n // parts)
    for i in range(parts):
        path = f"{dst_dir}/staged/{name}_part{i}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        con.execute(f"COPY (SELECT * FROM '{src_dir}/{name}.parquet' LIMIT {step} OFFSET {i * step}) "
                    f"TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


def stage(paths, live_dir, upto):
    """Land the first files in the table's folder."""
    for p in paths[:upto]:
        folder = f"{live_dir}/{os.path.basename(p).split('_part')[0]}.parquet"
        os.makedirs(folder, exist_ok=True)
        target = f"{folder}/{os.path.basename(p)}"
        if not os.path.exists(target):
            shutil.copy(p, target)


@pytest.fixture()
def live(tmp_path, sf001):
    live_dir = tmp_path / "live"
    live_dir.mkdir()
    for t in ["store_catalog", "store_signups"]:
        shutil.copy(f"{sf001}/{t}.parquet", live_dir / f"{t}.parquet")
    return str(live_dir)


def test_chat_intents_stream_matches_batch(spark, sf001, tmp_path, live):
    parts = split_table(sf001, str(tmp_path), "store_requests", 3)
    out = str(tmp_path / "out")
    stage(parts, live, 1)
    chat_intents.run(spark, live, out)
    stage(parts, live, 3)
    chat_intents.run(spark, live, out)
    got = chat_intents.run(spark, live, out)
    assert_matches_sql(got, CHAT_INTENTS_SQL, sf001)


def test_ledger_stream_matches_batch_after_restarts(spark, sf001, tmp_path, live):
    parts = split_table(sf001, str(tmp_path), "store_requests", 3)
    out = str(tmp_path / "out")
    stage(parts, live, 2)
    request_ledger.run(spark, live, out)
    stage(parts, live, 3)
    request_ledger.run(spark, live, out)
    got = request_ledger.run(spark, live, out)
    assert_matches_sql(got, store.ORDER_PRICING_LEDGER_SQL, sf001)


def test_daily_revenue_stream_matches_batch(spark, sf001, tmp_path):
    live = tmp_path / "live"
    live.mkdir()
    parts = split_table(sf001, str(tmp_path), "shop_orders", 3)
    out = str(tmp_path / "out")
    stage(parts, str(live), 1)
    order_revenue.run(spark, str(live), out)
    stage(parts, str(live), 3)
    got = order_revenue.run(spark, str(live), out)
    assert_matches_sql(got, DAILY_REVENUE_SQL, sf001)
    _, bad = duckdb_rows("SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) WHERE NOT "
                         "regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC') "
                         "OR try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NULL", sf001)
    assert spark.read.parquet(f"{out}/quarantine").count() == bad[0][0]


def test_stream_starts_with_a_file_without_purchases(spark, sf001, tmp_path, live):
    requests = spark.read.parquet(f"{sf001}/store_requests.parquet")
    folder, out = f"{live}/store_requests.parquet", str(tmp_path / "out")
    requests.where("kind = 'chat'").coalesce(1).write.parquet(folder)
    assert request_ledger.run(spark, live, out).count() == 0
    requests.where("kind <> 'chat'").coalesce(1).write.mode("append").parquet(folder)
    assert_matches_sql(request_ledger.run(spark, live, out), store.ORDER_PRICING_LEDGER_SQL, sf001)
