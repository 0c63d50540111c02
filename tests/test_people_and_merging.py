"""Erased accounts, merged areas, notices and compared settings, on made-up rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from exposcore.plans import areas, merging, people, tuning
from exposcore.sources import tables
from tests.builders import area, box, point, polygon, reports_from_sequences, write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_nothing_is_left_of_erased_people(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    first = people.erase_deleted_accounts(spark, sf001, out)
    assert first.count() > 0
    left = tables.read_snapshot(spark, f"{out}/reports")
    accounts = tables.read_app_users(spark, sf001)
    assert left.filter("user_id is not null").join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_anti").count() == 0
    whole = tables.read_reports(spark, sf001)
    assert left.filter("user_id is null").count() == whole.filter("user_id is null").count()
    # Again on what was written: the same log, and nothing to erase.
    again = str(tmp_path / "again")
    left.write.parquet(tables.table_path(again, "reports"))
    accounts.write.parquet(tables.table_path(again, "app_users"))
    tables.read_neighbourhoods(spark, sf001).write.parquet(tables.table_path(again, "neighbourhoods"))
    log = tables.read_snapshot(spark, f"{out}/daily_score_log")
    assert people.erase_deleted_accounts(spark, again, str(tmp_path / "out2"), log).count() == 0
    assert rows(tables.read_snapshot(spark, str(tmp_path / "out2" / "daily_score_log"))) == rows(log)
    from exposcore.plans.scoring import daily_scores_documented

    assert rows(log.select("neighbourhood_id", "date", "score")) == rows(daily_scores_documented(spark, again))


def test_reports_under_two_ids_of_an_area_are_one_stay(spark, tmp_path):
    src = write_tables(
        spark, str(tmp_path / "src"),
        neighbourhoods=[area(5, 11), area(7, 11), area(8, 12), area(9), (10, None, None, 0, "x", " 11 ", None, None), (11, None, None, 0, "y", "?", None, None)],
        reports=reports_from_sequences({1: [5, 7, 10, 8, 8, 8], 2: [None, 7, 99, 7]}),
        area_links=[(1, 8, 5), (2, 8, 7), (3, 5, 7), (4, 7, 99)],
        app_users=[(1, None, None, None, None, 10), (2, None, None, None, None, None), (3, None, None, None, None, 99)],
    )
    out = str(tmp_path / "out")
    got = {r["id"]: tuple(r)[1:] for r in merging.merge_duplicate_areas(spark, src, out).collect()}
    assert got == {5: ([7, 10], 5, 1, 1, 1), 8: ([], 3, 1, 1, 0), 9: ([], 0, 0, 0, 0), 11: ([], 0, 0, 0, 0)}
    again = str(tmp_path / "again")
    for name in ("neighbourhoods", "reports", "area_links", "app_users"):
        tables.read_snapshot(spark, f"{out}/{name}").write.parquet(tables.table_path(again, name))
    second = merging.merge_duplicate_areas(spark, again, str(tmp_path / "out2"))
    assert second.filter("size(merged_ids) > 0").count() == 0
    assert {r["id"]: tuple(r)[2:] for r in second.collect()} == {i: x[1:] for i, x in got.items()}


def test_who_wants_notices(spark):
    # Made-up account settings.
    texts = ['{"notify": true}', '{"a": {"notify": true}}', '{"notify": "true"}', '{"notify": 1}', '{"notify": null}', '[{"notify": true}]', '{"notify": true', "", None, '{"notify": false}', ' {"x": [1], "notify":true} ']
    found = spark.createDataFrame(list(enumerate(texts)), "id long, settings string").filter(people.wants_notices())
    assert sorted(r["id"] for r in found.collect()) == [0, 10]


def test_settings_side_by_side(spark, tmp_path):
    src = write_tables(
        spark, str(tmp_path / "src"),
        neighbourhoods=[area(1, 11), area(2, 12), area(3, -9, is_big=True)],
        reports=reports_from_sequences({1: [1, 1, 1, 1, 1, 1], 2: [1, 1, 1, 3], 3: [2, 2]}, datetime.datetime(2024, 1, 1, 8)),
        osm_polygons=[
            polygon(11, box(0, 0, 100, 100), place="neighbourhood"), polygon(12, box(200, 0, 300, 100), place="neighbourhood"),
            polygon(21, box(1, 1, 11, 11), building="apartments"), polygon(22, box(20, 1, 40, 11), building="house"),
            polygon(31, box(50, 50, 90, 90), landuse="cemetery"), polygon(32, box(60, 60, 70, 70), leisure="park"),
        ],
        osm_points=[point(1, 5, 5, shop="kiosk")],
    )
    got = {(r["setting"], r["neighbourhood_id"]): r for r in tuning.compare_scoring_settings(spark, src).collect()}
    assert len(got) == 10 and all(r["ratio"] is None and r["points"] == 0 and r["score"] is None for (_, i), r in got.items() if i == 2)
    # Park 100, shop in flats 100, house 200; the cemetery of 1600 holds the park.
    ratio = {"base": (50 + 25 + 60) / 400, "indoor": (30 + 60 + 80) / 400, "flats": (50 + 90) / 400, "green": (800 + 25 + 60) / 1900, "long": (50 + 25 + 60) / 400}
    for name, want in ratio.items():
        row = got[name, 1]
        # Stays of 6 and 3 reports.
        points = 2.0 if name == "long" else round(3**0.25 + 1, 2) + 1
        assert row["ratio"] == pytest.approx(want) and row["points"] == pytest.approx(points) and row["score"] == row["points"] * row["ratio"]


def test_base_setting_equals_the_documented_ratios(spark, sf001):
    got = {r["neighbourhood_id"]: r["ratio"] for r in tuning.compare_scoring_settings(spark, sf001, [tuning.BASE]).collect()}
    assert got == {r["neighbourhood_id"]: r["ratio"] for r in areas.area_ratios_documented(spark, sf001).collect()}
