"""The detail view updated night by night against the view worked out from all lines at once."""

import os
from datetime import date

from supportlake.operators import issues as I
from supportlake.plans import upkeep
from supportlake.plans.tracker import silver_frame
from supportlake.sources.lake import Lake
from supportlake.sources.tables import TRACKER_LANDINGS, read_landing


def rows(df):
    return sorted(repr(row) for row in df.collect())


def files(folder):
    return sorted((name, os.stat(os.path.join(where, name)).st_mtime_ns) for where, _, names in os.walk(folder) for name in names)


def test_nights_add_up_to_the_whole_view(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep, "COMPACT_EVERY", 2)
    landings = {entity: read_landing(spark, odd_dir, entity) for entity in TRACKER_LANDINGS}
    lake = Lake(spark, str(tmp_path))
    nights = [date(2024, 12, 31), date(2025, 6, 30), date(2025, 7, 1), date(2025, 12, 31)]
    for night in nights:
        upkeep.keep_details_current(spark, landings, lake, night)
    whole = {entity: silver_frame(spark, odd_dir, entity, nights[-1]) for entity in TRACKER_LANDINGS}
    expected = I.detail_view(whole["issue"], whole["pull"], whole["item"], whole["comment"], whole["timeline"])
    found = upkeep.current_details(spark, lake).select(*expected.columns)
    assert rows(found) == rows(expected)

    written = files(tmp_path)
    assert not upkeep.keep_details_current(spark, landings, lake, nights[-1])
    assert not upkeep.keep_details_current(spark, landings, lake, nights[0])
    assert files(tmp_path) == written


def test_a_run_that_stopped_before_its_record_is_repeated_in_full(spark, odd_dir, tmp_path, monkeypatch):
    landings = {entity: read_landing(spark, odd_dir, entity) for entity in TRACKER_LANDINGS}
    lake = Lake(spark, str(tmp_path))
    upkeep.keep_details_current(spark, landings, lake, date(2025, 6, 30))
    write = upkeep.write_partitions

    def stops(df, target, *args, **kwargs):
        if target.endswith("detail_runs"):
            raise RuntimeError("lost before the record")
        return write(df, target, *args, **kwargs)

    monkeypatch.setattr(upkeep, "write_partitions", stops)
    try:
        upkeep.keep_details_current(spark, landings, lake, date(2025, 12, 31))
    except RuntimeError:
        pass
    changes = spark.read.parquet(lake.path("gold", "detail_changes")).where("run = 1")
    first, view = rows(changes), rows(upkeep.current_details(spark, lake))
    assert first
    monkeypatch.setattr(upkeep, "write_partitions", write)
    assert upkeep.keep_details_current(spark, landings, lake, date(2025, 12, 31))
    assert rows(spark.read.parquet(lake.path("gold", "detail_changes")).where("run = 1")) == first
    assert rows(upkeep.current_details(spark, lake)) == view
