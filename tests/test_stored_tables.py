"""Stored tables: empty reruns, emptied partitions, SQL over the layers and CSV exports."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from supportlake.plans import pipeline, sheets
from supportlake.sources import lake as L
from supportlake.sources.sheets import export_csv, ingest_sheet
from tests.helpers import plain_rows


def test_an_empty_snapshot_replaces_the_old_one(spark, tmp_path):
    rows, target = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string"), str(tmp_path / "gold" / "marts")
    day, other = date(2025, 1, 1), date(2025, 1, 2)
    assert L.write_snapshot(rows.where("false"), target, day) == 0
    assert L.read_snapshot(spark, target, day).count() == 0
    assert L.write_snapshot(rows, target, day) == 2 and L.write_snapshot(rows, target, other) == 2
    assert L.write_snapshot(rows.where("false"), target, day) == 0
    assert L.read_snapshot(spark, target, day).columns == ["id", "name", "snapshot_date"]
    assert [L.read_snapshot(spark, target, at).count() for at in (day, other)] == [0, 2]
    assert L.read_layer(spark, str(tmp_path), "gold", "marts").count() == 2


def test_blank_sheet_rows_are_real_rows(spark, tmp_path):
    blank = spark.createDataFrame([(None, None)] * 3, "a string, b string")
    assert L.write_snapshot(blank, str(tmp_path / "blank"), date(2025, 1, 1), date_col="ingest_date") == 3
    assert L.read_snapshot(spark, str(tmp_path / "blank"), date(2025, 1, 1), "ingest_date").count() == 3


def test_an_empty_sorted_table_can_be_read(spark, tmp_path):
    rows = spark.createDataFrame([], "id int, month string")
    assert L.write_sorted(rows, str(tmp_path / "t"), ["month"], ["id"]) == 0
    assert spark.read.schema(rows.schema).parquet(str(tmp_path / "t")).count() == 0


def test_sql_joins_tables_of_different_layers(spark, sf_small):
    report = {row["entity"]: row for row in pipeline.layer_reconciliation(spark, sf_small).collect()}
    assert all(row["landed"] == row["bronze_rows"] + row["rejected_rows"] for row in report.values()) and len(report) == 5
    sheets.customer_master(spark, sf_small)
    joined = pipeline.run_sql(spark, sf_small, """
        SELECT count(DISTINCT b.entity_key) AS n FROM bronze_tracker_issue b
        JOIN silver_issues s ON s.issue_id = CAST(b.entity_key AS BIGINT)
        JOIN gold_issue_detail g ON g.repo = s.repo AND g.number = s.number AND g.doc_type = :kind""", {"kind": "ISSUE"})
    assert joined.first()["n"] == report["issue"]["silver_rows"]
    stored = pipeline.run_sql(spark, sf_small, "SELECT * FROM gold_customer_master")
    assert stored.count() == sheets.customer_master(spark, sf_small).count()


@pytest.fixture(scope="module")
def cells():
    """Made-up cells with everything that CSV files treat specially."""
    rng = random.Random(1)
    parts = ["", None, " ", "a", '"', '""', ",", "\\", '\\"', "\n", "\r\n", "\r", "  x ", "\t", "#c", "é한", "\ufeffa", "null", "\u2028"]
    return [(rng.choice(parts), "".join(x or "" for x in rng.choices(parts, k=3)), rng.choice(parts))
            for _ in range(2000)] + [(None, None, None)] * 3 + [("", "", "")] * 2


def test_csv_exports_keep_every_cell(spark, tmp_path, cells):
    sheet = spark.createDataFrame(cells, "a string, `b.c d` string, c string")
    export_csv(sheet, str(tmp_path / "sheet"))
    back = ingest_sheet(spark, str(tmp_path / "sheet"), "csv")
    assert back.columns == sheet.columns and sorted(map(tuple, back.collect()), key=repr) == sorted(cells, key=repr)


def test_csv_landing_replaces_its_own_date(spark, sf_small, tmp_path):
    lake = L.Lake(spark, str(tmp_path / "lake"))
    for run, name in enumerate(("first", "second")):
        for sheet, table in sheets.SHEETS.items():
            rows = spark.read.parquet(f"{sf_small}/{table}.parquet")
            export_csv(rows.where(F.lit(run == 0)) if sheet == "usage" else rows, str(tmp_path / name / sheet))
    first = sheets.csv_bronze_ingest(spark, str(tmp_path / "first"), lake)
    usage = spark.read.parquet(f"{sf_small}/usage_sheet.parquet")
    assert plain_rows(first.where("sheet = 'usage'").select("cells")) == plain_rows(usage.select(F.array(*usage.columns)))
    second = sheets.csv_bronze_ingest(spark, str(tmp_path / "second"), lake)
    assert {row["sheet"] for row in second.select("sheet").distinct().collect()} == {"contract", "contact"}
