"""Retired reports, recovered areas and forecasts, on invented rows and the test tables."""

import datetime

from pyspark.sql import functions as F

from exposcore.plans import forecast, positions, retention, scoring
from exposcore.sources import tables
from tests.builders import area, box, polygon, reports_from_sequences, write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_scores_follow_from_counts_and_later_reports(spark, sf001, tmp_path):
    first = str(tmp_path / "first")
    counts = retention.retire_old_reports(spark, sf001, first)
    left = tables.read_snapshot(spark, f"{first}/reports")
    border = tables.read_reports(spark, sf001).agg(F.to_date(F.max("ts"))).first()[0] - datetime.timedelta(days=6)
    whole = tables.read_reports(spark, sf001)
    assert counts.columns == ["neighbourhood_id", "date", "length", "stays"] and counts.count() > 0
    assert counts.agg(F.max("date")).first()[0] < border and rows(left) == rows(whole.filter(F.to_date("ts") >= F.lit(border)))
    registry = tables.read_neighbourhoods(spark, sf001)
    scores = retention.scores_from_counts(counts.unionByName(retention.stay_counts(left)), registry)
    assert rows(scores) == rows(scoring.daily_scores_documented(spark, sf001).select(scores.columns))
    # A second run on what the first one wrote keeps its counts.
    left.write.parquet(tables.table_path(str(tmp_path / "again"), "reports"))
    registry.write.parquet(tables.table_path(str(tmp_path / "again"), "neighbourhoods"))
    again = retention.retire_old_reports(spark, str(tmp_path / "again"), str(tmp_path / "second"), earlier=counts)
    assert rows(again) == rows(counts)


def test_reports_without_a_time_leave_and_empty_tables_pass(spark, tmp_path):
    reports = [(1, None, None, 1, 5, None), (2, None, None, 1, 5, datetime.datetime(2024, 1, 1))]
    src = write_tables(spark, str(tmp_path / "a"), neighbourhoods=[area(5, ratio=1.0)], reports=reports)
    assert retention.retire_old_reports(spark, src, str(tmp_path / "out")).count() == 0
    assert [r["id"] for r in tables.read_snapshot(spark, str(tmp_path / "out" / "reports")).collect()] == [2]
    src = write_tables(spark, str(tmp_path / "b"), neighbourhoods=[area(5, ratio=1.0)], reports=[])
    assert retention.retire_old_reports(spark, src).count() == 0
    assert forecast.forecast_area_severity(spark, src).count() == 0


def test_areas_found_by_position(spark, tmp_path):
    from decimal import Decimal

    at = lambda i, x, y, a: (i, None if x is None else Decimal(x), None if y is None else Decimal(y), 1, a, None)
    hole = box(0, 0, 100, 100) + box(40, 40, 60, 60)
    src = write_tables(
        spark, str(tmp_path / "src"),
        neighbourhoods=[area(1, 11), area(2, 12), area(3, 12), area(4)],
        osm_polygons=[
            polygon(11, hole, place="municipality", way_area=9600), polygon(12, box(0, 0, 20, 20), place="neighbourhood"),
            polygon(13, box(0, 0, 20, 10), place="suburb"), polygon(14, box(70, 70, 80, 80), place="county"), polygon(15, [box(0, 0, 9, 9)[0][:3]], place="county"),
        ],
        reports=[
            at(1, 5, 5, 1), at(1, 5, 5, 1), at(2, 5, 5, None), at(3, 50, 50, 99), at(4, 20, 5, 99), at(5, 75, 75, None),
            at(6, None, 5, None), at(7, 5, 5, 4), at(8, 100, 50, None), at(9, 30, 30, 98),
        ],
    )
    out = str(tmp_path / "out")
    got = positions.recover_report_areas(spark, src, lambda lon, lat: (lon, lat), out)
    # Report 4 lies on an edge of area 12, report 3 in a hole, report 5 in a division not yet registered.
    assert rows(got) == [
        (1, 1, 11, "phone"), (2, 2, 12, "position"), (3, None, None, None), (4, 1, 11, "position"), (5, None, 14, "position"),
        (6, None, None, None), (7, 4, None, "phone"), (8, None, None, None), (9, 1, 11, "position"),
    ]
    assert set(tables.read_reports(spark, src).columns) < set(tables.read_snapshot(spark, f"{out}/reports").columns)


def test_forecasts_rest_on_earlier_days_and_beat_repeating_the_last(spark, sf001, tmp_path):
    got = forecast.forecast_area_severity(spark, sf001).toPandas()
    days = sorted(got["date"].unique())
    assert len(days) == 8 and got["forecast"].notna().all() and (got["forecast"] >= 0).all()
    assert got[got["date"] == days[-1]]["actual"].isna().all() and got[got["date"] < days[-1]]["actual"].notna().all()
    past = forecast.severities(spark, sf001, 14).toPandas().sort_values("date")
    areas = past.groupby("neighbourhood_id")["actual"]
    past["before"], past["mean"] = areas.shift(1), areas.transform(lambda a: a.shift(1).rolling(7).mean())
    both = got.merge(past.drop(columns="actual"), on=["neighbourhood_id", "date"]).dropna(subset="actual")
    error = lambda column: (both[column] - both["actual"]).abs().mean()
    assert error("forecast") <= error("before") and error("forecast") <= 1.2 * error("mean")
    # Without the last day's reports, that day's forecast stays the same.
    cut = str(tmp_path / "cut")
    tables.read_reports(spark, sf001).filter(F.col("ts") < F.lit(days[-2]).cast("timestamp_ntz")).write.parquet(tables.table_path(cut, "reports"))
    tables.read_neighbourhoods(spark, sf001).write.parquet(tables.table_path(cut, "neighbourhoods"))
    earlier = forecast.forecast_area_severity(spark, cut).filter(F.col("date") == F.lit(days[-2])).toPandas()
    want = got[got["date"] == days[-2]].set_index("neighbourhood_id")["forecast"]
    assert ((earlier.set_index("neighbourhood_id")["forecast"] - want).abs() < 1e-9).all() and len(earlier) == len(want)
