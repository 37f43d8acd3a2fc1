"""Jobs without reference SQL checked against plain-Python computations on collected rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from platewise.plans import jobs


def test_order_value_percentiles_within_rank_tolerance(spark, small_dir):
    got = {r["fulfillment_method"]: r for r in jobs.order_value_percentiles(spark, small_dir).collect()}
    totals = defaultdict(list)
    for r in jobs.gold_orders(spark, small_dir).where("status = 'completed'").select("fulfillment_method", "total_amount").collect():
        totals[r[0]].append(r[1])
    assert set(got) == set(totals)
    for method, values in totals.items():
        values.sort()
        n = len(values)
        assert got[method]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[method][col]]
            assert ranks, (method, col)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (method, col)


def test_conversation_transcript_matches_plain_python(spark, small_dir):
    account = jobs.DEFAULT_TRANSCRIPT_ACCOUNT
    got = {r["conversation_id"]: [tuple(m) for m in r["messages"]] for r in jobs.conversation_transcript(spark, small_dir).collect()}
    threads = {r["conversation_id"]: r["account_id"] for r in spark.read.parquet(f"{small_dir}/chat_threads.parquet").collect()}
    want = defaultdict(list)
    for m in spark.read.parquet(f"{small_dir}/chat_messages.parquet").collect():
        owner = threads.get(m["conversation_id"])
        ok = m["content"] not in (None, "") and m["role"] in ("user", "ai") and owner == m["account_id"]
        if ok and owner == account:
            want[m["conversation_id"]].append((m["message_id"], m["role"], m["content"], m["created_at"]))
    for msgs in want.values():
        msgs.sort(key=lambda t: (t[3], t[0]))
    assert got.keys() == want.keys()
    for cid, msgs in want.items():
        assert [(a, b, c) for a, b, c, _ in got[cid]] == [(a, b, c) for a, b, c, _ in msgs]


def test_adhoc_sql_runs_read_only_queries_and_refuses_others(spark, small_dir):
    answer = jobs.adhoc_sql(spark, small_dir)
    expected = jobs.sales_by_location(spark, small_dir)
    assert sorted(map(tuple, answer.collect())) == sorted(map(tuple, expected.collect()))
    joined = jobs.adhoc_sql(
        spark, small_dir, "SELECT o.source_name, count(*) AS n FROM orders o JOIN order_items i ON o.order_id = i.order_id GROUP BY 1"
    )
    assert {r["source_name"] for r in joined.collect()} == {"square", "doordash", "toast"}
    with pytest.raises(ValueError):
        jobs.adhoc_sql(spark, small_dir, "DROP TABLE orders")
    with pytest.raises(ValueError):
        jobs.adhoc_sql(spark, small_dir, "SELECT * FROM orders; DELETE FROM orders")
    file = f"parquet.`{small_dir}/chat_messages.parquet`"
    columns = ", ".join(f"order_id AS c{i}" for i in range(60))
    for hidden in (
        f"SELECT * FROM orders JOIN {file} ON true",
        f"SELECT {columns}, (SELECT max(content) FROM {file}) AS x FROM orders",
        f"WITH a AS (SELECT content FROM {file}) SELECT * FROM a, orders",
        f"SELECT * FROM orders WHERE status IN (SELECT role FROM {file})",
    ):
        with pytest.raises(ValueError):
            jobs.adhoc_sql(spark, small_dir, hidden)


def test_raw_version_changes_matches_plain_python(spark, small_dir):
    from platewise.sources.exports import LANDED_EXPORTS

    got = {(r["source_name"], r["entity_type"], r["source_entity_id"]): r for r in jobs.raw_version_changes(spark, small_dir).collect()}
    groups = defaultdict(list)
    for source, entity, table, id_col in LANDED_EXPORTS:
        for row in spark.read.parquet(f"{small_dir}/{table}.parquet").collect():
            rid = row[id_col]
            if rid is None or rid.strip() == "":
                continue
            payload = tuple((k, repr(v)) for k, v in row.asDict(recursive=True).items() if k not in ("export_file", "export_pos"))
            groups[(source, entity, rid)].append((payload, row["export_file"]))
    want = {k: v for k, v in groups.items() if len(v) > 1}
    assert got.keys() == want.keys()
    for key, items in want.items():
        r = got[key]
        assert r["n_rows"] == len(items)
        assert r["n_versions"] == len({p for p, _ in items})
        assert (r["first_file"], r["last_file"]) == (min(f for _, f in items), max(f for _, f in items))
