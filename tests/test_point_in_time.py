"""Running totals, as-of joins, item context and the daily backlog against plain loops."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from supportlake.operators import issues as I
from supportlake.operators.timeline import as_of_join, running

CONTRACT = ("id int, contract_status string, customer_name string, domain string, public_sector_type string, csp string, "
            "contract_gb int, contract_users int, open_date date, contract_date date")
ITEM = "project_item_id string, customer_name string, issue_type string, created_at timestamp, closed_at timestamp"


@pytest.fixture(scope="module")
def history():
    """Made-up events: one key has most of them, and some have no key."""
    rng = random.Random(5)
    return [(rng.choice(["busy"] * 8 + ["a", "b", None]), rng.randrange(500), k, rng.choice([None, 1, 2, 5]))
            for k in range(4000)]


def test_running_totals_and_last_values(spark, history):
    rows = spark.createDataFrame(history, "key string, at int, id int, n int")
    found = running(rows, ["key"], ["at", "id"], {"total": "n"}, {"last": "n"})
    state, expected = {}, []
    for key, at, k, n in sorted(history, key=lambda row: row[1:3]):
        total, last = state.get(key, (0, None))
        expected.append((key, at, k, n, total, last))
        state[key] = (total + (n or 0), last if n is None else n)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[2]) == sorted(expected, key=lambda row: row[2])


def test_a_busy_key_is_spread_over_tasks(spark):
    rows = spark.range(100_000).select(F.lit("busy").alias("key"), F.col("id").alias("at"), F.lit(1).alias("one"))
    found = running(rows, ["key"], ["at"], {"before": "one"}).withColumn("task", F.spark_partition_id())
    assert found.where("before <> at").count() == 0
    largest = found.groupBy("task").count().agg(F.max("count")).first()[0]
    assert largest < 60_000


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join(spark, history, inclusive):
    right = {(key, at): k for key, at, k, _ in history[:900] if key}
    asked = [(k, key, at) for key, at, k, _ in history[900:1800]] + [(-1, "busy", None), (-2, None, 3)]
    left = spark.createDataFrame(asked, "id int, key string, at int")
    known = spark.createDataFrame([(*place, k) for place, k in right.items()], "key string, at int, found int")
    out = {row["id"]: row["found"] for row in as_of_join(left, known, "key", F.col("at"), F.col("at"), ["found"], inclusive).collect()}
    for k, key, at in asked:
        times = [t for name, t in right if name == key and at is not None and (t <= at if inclusive else t < at)]
        assert out[k] == (right[key, max(times)] if times else None)


def test_later_facts_change_no_item(spark):
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    items = spark.createDataFrame(
        [("p1", "A", "x", start, start - timedelta(days=1)), ("p2", "A", "x", start, start + timedelta(hours=1)),
         ("p3", "A", "x", start + timedelta(hours=1), None), ("p4", None, "x", start, None), ("p5", None, "x", start, None)], ITEM)

    def context(contracts, usage):
        found = I.item_context(items, spark.createDataFrame(contracts, CONTRACT),
                               spark.createDataFrame(usage, "usage_month string, domain string, usage_bytes long, active_users int"))
        return {row["project_item_id"]: row for row in found.collect()}

    def contract(day, gb):
        return (1, "ACTIVE", "A", "a.example", None, None, gb, 5, None, day)

    known = [contract(date(2025, 3, 1), 10)], [("2025-02", "a.example", 7, 1), ("2025-3", "a.example", 9, 9)]
    before = context(*known)
    after = context(known[0] + [contract(date(2025, 3, 2), 99)], known[1] + [("2025-03", "a.example", 8, 1)])
    assert before == after
    row = before["p3"]
    assert (row["contract_gb"], row["usage_bytes"], row["earlier_items"], row["open_items"], row["previous_item_id"]) == (10, 7, 2, 0, "p2")
    assert (before["p2"]["earlier_items"], before["p2"]["open_items"], before["p2"]["previous_item_id"]) == (1, 0, "p1")
    assert before["p1"]["earlier_items"] == 0
    for unnamed in ("p4", "p5"):
        assert (before[unnamed]["earlier_items"], before[unnamed]["previous_item_id"], before[unnamed]["domain"]) == (0, None, None)


def test_backlog_equals_a_day_by_day_loop(spark):
    rng = random.Random(8)
    start = datetime(2024, 12, 28, 22, tzinfo=timezone.utc)
    items = []
    for k in range(200):
        created = start + timedelta(hours=rng.randrange(2000))
        items.append((f"p{k}", "A", rng.choice(["bug", "outage", None]), created,
                      rng.choice([None, created + timedelta(hours=rng.randrange(-50, 900))])))
    found = {(row["day"], row["issue_type"]): tuple(row)[2:] for row in I.backlog_daily(spark.createDataFrame(items, ITEM)).collect()}
    spans = [(kind, a.date(), b and max(a, b).date()) for _, _, kind, a, b in items]
    day, last = min(a for _, a, _ in spans), max(b or a for _, a, b in spans)
    n = 0
    while day <= last:
        for kind in ("bug", "outage", None):
            own = [(a, b) for k, a, b in spans if k == kind]
            assert found[day, kind] == (sum(a == day for a, _ in own), sum(b == day for _, b in own),
                                        sum(a <= day and (b is None or b > day) for a, b in own))
            n += 1
        day += timedelta(days=1)
    assert n == len(found)
    assert I.backlog_daily(spark.createDataFrame([], ITEM)).count() == 0
