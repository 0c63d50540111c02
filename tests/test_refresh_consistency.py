"""A refresh on the test tables agrees with the standalone jobs it combines."""

from exposcore.plans import areas, registry
from exposcore.sources import tables


def _osm(text):
    try:
        return int(text.strip())
    except (AttributeError, ValueError):
        return None


def test_refresh_matches_its_parts(spark, sf001, tmp_path):
    r = registry.Refresh(spark, sf001, str(tmp_path / "out"))
    stored = {x["id"]: x for x in tables.read_neighbourhoods(spark, sf001).collect()}
    new = {x["id"]: x for x in r.registry.collect()}
    ratios = {x["neighbourhood_id"]: x["ratio"] for x in areas.area_ratios(spark, sf001).collect()}
    flags = {x["osm_id"]: (x["has_children"], x["is_big"]) for x in areas.area_has_children(spark, sf001).collect()}
    edges = {tuple(x) for x in areas.area_hierarchy(spark, sf001).collect()}

    for i, old in stored.items():
        row = new[i]
        for c in ("name", "osm_id", "is_relation", "is_big", "live_count"):
            assert row[c] == old[c], (i, c)
        osm = _osm(old["osm_id"])
        assert row["has_children"] == (flags[osm][0] if osm in flags else False)
        if old["is_big"] is False:
            assert row["ratio"] == ratios.get(i)
        else:
            assert row["ratio"] == old["ratio"]

    held = {_osm(x["osm_id"]) for x in stored.values()} - {None}
    added = [x for i, x in new.items() if i not in stored]
    assert sorted(_osm(x["osm_id"]) for x in added) == sorted({c for _, c in edges} - held)
    assert min((x["id"] for x in added), default=max(stored) + 1) > max(stored)
    for x in added:
        osm = _osm(x["osm_id"])
        assert (x["has_children"], x["is_big"]) == flags[osm]
        assert x["is_relation"] == (osm < 0) and x["live_count"] == 0

    by_osm = {}
    for i, x in new.items():
        by_osm.setdefault(_osm(x["osm_id"]), []).append(i)
    want_links = {(p, c) for po, co in edges for p in by_osm.get(po, []) for c in by_osm.get(co, [])}
    kept = {(x["parent_id"], x["child_id"]) for x in tables.read_area_links(spark, sf001).collect()
            if x["parent_id"] not in new or new[x["parent_id"]]["osm_id"] is None}
    assert {tuple(x) for x in r.links.collect()} == want_links | kept


def test_scheduled_run_scores_with_refreshed_ratios_and_appends(spark, sf001, tmp_path):
    import datetime

    from pyspark.sql import functions as F

    from exposcore.operators import scores as sc

    out = str(tmp_path / "run")
    rows = registry.run_analysis(spark, sf001, run_date="2026-03-16", out_dir=out)
    got = sorted(map(tuple, rows.select("neighbourhood_id", "score", "date").collect()), key=str)
    refreshed = tables.read_snapshot(spark, f"{out}/neighbourhoods")
    want = sc.pooled_scores(tables.read_reports(spark, sf001), refreshed).withColumn("date", F.lit(datetime.date(2026, 3, 16)))
    assert got == sorted(map(tuple, want.select("neighbourhood_id", "score", "date").collect()), key=str)
    registry.run_analysis(spark, sf001, run_date="2026-03-16", out_dir=out)
    log = spark.read.parquet(f"{out}/score_log")
    assert log.count() == 2 * len(got)


def test_score_log_day_replaces_only_that_day(spark, sf001, tmp_path):
    import datetime

    from pyspark.sql import functions as F

    from exposcore.plans import scoring

    log = str(tmp_path / "log")
    daily = scoring.daily_scores_documented(spark, sf001)
    other = daily.filter(F.col("date") == F.lit(datetime.date(2026, 3, 11)))
    scoring.write_daily_score_log(other, log)
    # A stale row for the day to be written, which the write must replace.
    stale = spark.createDataFrame([(1, 99.0, datetime.date(2026, 3, 10))], "neighbourhood_id long, score double, date date")
    scoring.write_daily_score_log(stale, log)
    first = sorted(map(tuple, scoring.score_log_for_date(spark, sf001, "2026-03-10", log).collect()), key=str)
    again = sorted(map(tuple, scoring.score_log_for_date(spark, sf001, "2026-03-10", log).collect()), key=str)
    want = daily.filter(F.col("date") == F.lit(datetime.date(2026, 3, 10))).select("neighbourhood_id", "score", "date")
    assert first == again == sorted(map(tuple, want.collect()), key=str)
    kept = scoring.read_score_log(spark, log).filter(F.col("date") == F.lit(datetime.date(2026, 3, 11)))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, other.select("neighbourhood_id", "score", "date").collect()), key=str)
