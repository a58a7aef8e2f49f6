from datetime import date

from pyspark.sql import functions as F

from supportlake.functions.common import pct_change, usage_tier
from supportlake.functions.sheets import (contract_id, contract_status, dotted_date, dotted_month,
                                          grouped_int)
from supportlake.operators.common import global_dense_rank, global_row_number
from supportlake.operators.marts import book_changes, revenue_rank
from supportlake.operators.sheets import clean_usage, dedupe_by_max
from supportlake.plans import sheets
from tests.helpers import plain_rows


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_dotted_month(spark):
    df = one_col(spark, ["25. 07. 31", "25.7.1", "25. 13. 1", "n/a", "2025-7", None, ""])
    got = [r[0] for r in df.select(dotted_month("v")).collect()]
    assert got == ["2025-07", "2025-07", "2025-13", "n/a", "2025-07", None, ""]


def test_dotted_date(spark):
    df = one_col(spark, ["25. 7. 3", "2025-07-03", "2025. 7. 3", "25. 2. 30", None, " 24. 10. 17 ", "25. 7. 3."])
    got = [r[0] for r in df.select(dotted_date("v")).collect()]
    assert got == [date(2025, 7, 3), date(2025, 7, 3), None, None, None, None, None]


def test_grouped_int(spark):
    df = one_col(spark, ["1,200", None, "", "1.5", "3,000,000,000", "N/A", "1,234.0", "-"])
    got = [r[0] for r in df.select(grouped_int("v", "int", null_as="0")).collect()]
    assert got == [1200, 0, None, 1, None, None, 1234, None]


def test_contract_number_cell(spark):
    df = one_col(spark, ["7", "종료", "예정", None, " 8"])
    got = [tuple(r) for r in df.select(contract_id("v"), contract_status("v")).collect()]
    assert got == [(7, "ACTIVE"), (None, "TERMINATED"), (None, "SCHEDULED"), (None, "ACTIVE"),
                   (None, "ACTIVE")]


def test_dedupe_by_max_mixes_rows(spark):
    df = spark.createDataFrame([("k", 10, 1), ("k", 5, 9)], "k string, a int, b int")
    assert [tuple(r) for r in dedupe_by_max(df, ["k"], ["a", "b"]).collect()] == [("k", 10, 9)]


def test_growth_against_previous_row(spark):
    df = spark.createDataFrame([(100, None), (150, 100), (0, 150), (10, 0), (1005, 1000), (None, 5)],
                               "c long, p long")
    got = [r[0] for r in df.select(pct_change("c", "p")).collect()]
    assert got == [None, 50.0, -100.0, None, 0.5, None]
    # 1.005 % exactly: rounds half away from zero on the exact ratio.
    df2 = spark.createDataFrame([(202010, 200000), (197990, 200000)], "c long, p long")
    assert [r[0] for r in df2.select(pct_change("c", "p")).collect()] == [1.01, -1.01]


def test_usage_tier(spark):
    df = one_col(spark, [10 ** 10 - 1, 10 ** 10, 10 ** 11, 10 ** 12, None], "long")
    got = [r[0] for r in df.select(usage_tier("v")).collect()]
    assert got == ["Small", "Medium", "Large", "Enterprise", "Small"]


def test_dense_rank_nulls_last_and_ties(spark):
    df = spark.createDataFrame([("a", 500), ("b", 500), ("c", 100), ("d", None)], "k string, v int")
    got = {r.k: r.rank for r in global_dense_rank(df, "v", "rank").collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 3}


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    got = global_row_number(df, [F.col("v").desc()], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 5001))
    assert [r.v for r in got] == sorted(range(5000), reverse=True)


def test_revenue_tiers(spark):
    rows = [(f"c{i}", "d", "x", 1000 - i, 1, "ACTIVE") for i in range(60)]
    df = spark.createDataFrame(rows, "customer_name string, domain string, csp string, "
                                     "contract_gb int, contract_users int, contract_status string")
    tiers = {r.revenue_rank: r.revenue_tier for r in revenue_rank(df).collect()}
    assert tiers[10] == "Top 10" and tiers[11] == "Top 50" and tiers[51] == "Others"


def test_clean_usage_repeats_change_nothing(spark):
    rows = [("25. 7. 31", " a.example ", "1,000", "2,000", "3")] * 3 + [("25. 7. 15", "a.example", "5", "9,000", None)]
    raw = spark.createDataFrame(rows, "extract_date string, domain_name string, mail_count string, "
                                      "size_bytes string, active_users string")
    got = [tuple(r) for r in clean_usage(raw).collect()]
    assert got == [("2025-07", "a.example", 1000, 9000, 3)]


def test_customer_master_one_row_per_customer(spark, sf_mid):
    df = sheets.customer_master(spark, sf_mid)
    assert df.count() == df.select("customer_name").distinct().count()
    first = plain_rows(df)
    assert plain_rows(sheets.customer_master(spark, sf_mid)) == first


def test_contract_book_law(spark, sf_small):
    book = sheets.contract_book_as_of(spark, sf_small, date(2100, 1, 1))
    master = sheets.customer_master(spark, sf_small).where(F.col("contract_date").isNotNull())
    cols = ["customer_name", "domain", "contract_status", "contract_gb", "contract_users", "contract_date"]
    assert plain_rows(book.select(*cols)) == plain_rows(master.select(*cols))


def test_book_changes_of_each_kind(spark):
    columns = ("customer_name string, domain string, contract_status string, contract_gb int, contract_users int, "
               "contract_date date")
    day, later = date(2025, 1, 1), date(2025, 6, 1)
    old = spark.createDataFrame([("kept", "k.example", None, 1, 2, day), ("left", "l.example", "open", 1, 2, day),
                                 ("grown", "g.example", "open", 1, None, day)], columns)
    new = spark.createDataFrame([("kept", "k.example", None, 1, 2, day), ("joined", "j.example", "open", 3, 4, later),
                                 ("grown", "g.example", "open", 1, 9, day)], columns)
    found = {row["customer_name"]: (row["change"], row["old_users"], row["new_users"])
             for row in book_changes(old, new).collect()}
    assert found == {"left": ("gone", 2, None), "joined": ("new", None, 4), "grown": ("changed", None, 9)}


def test_contract_book_changes_read_the_stored_snapshots(spark, sf_small):
    found = sheets.contract_book_changes(spark, sf_small, start=date(2024, 7, 15))
    books = [sheets.contract_book_as_of(spark, sf_small, day) for day in (date(2024, 6, 30), date(2025, 9, 30))]
    assert found.count() > 0
    assert plain_rows(found) == plain_rows(book_changes(*books))
    same_day = date(2025, 2, 15)
    assert sheets.contract_book_changes(spark, sf_small, start=same_day, end=same_day).count() == 0
    before_all = sheets.contract_book_changes(spark, sf_small, start=date(2020, 1, 1))
    assert {row["change"] for row in before_all.collect()} == {"new"}
