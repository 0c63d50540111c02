"""Small hand-made tables for tests. All rows are made up for the tests:
ids, users, places and times are invented."""

from __future__ import annotations

import datetime
import os

from exposcore.sources import schemas

TAGS = schemas.POLYGON_TAGS


def box(x0, y0, x1, y1):
    return [[{"x": float(x), "y": float(y)} for x, y in [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]]


def polygon(osm_id, rings, part=0, name=None, way_area=None, **tags):
    if way_area is None:
        xs = [p["x"] for p in rings[0]]
        ys = [p["y"] for p in rings[0]]
        way_area = (max(xs) - min(xs)) * (max(ys) - min(ys))
    return (osm_id, part, name, float(way_area), rings) + tuple(tags.get(t) for t in TAGS)


def point(osm_id, x, y, **tags):
    return (osm_id, float(x), float(y)) + tuple(tags.get(t) for t in schemas.POI_TAGS)


def area(id_, osm_id=None, ratio=None, is_big=False, name=None, has_children=None, live_count=0):
    osm = None if osm_id is None else str(osm_id)
    rel = None if osm_id is None else osm_id < 0
    return (id_, ratio, has_children, live_count, name, osm, rel, is_big)


def reports_from_sequences(sequences: dict, start=datetime.datetime(2024, 1, 1, 8, 0), step=datetime.timedelta(minutes=15)):
    """One report per entry; ``sequences`` maps user -> (areas, step or None)."""
    rows, next_id = [], 1
    for user, spec in sequences.items():
        areas, user_step = spec if isinstance(spec, tuple) else (spec, None)
        for k, a in enumerate(areas):
            ts = start + k * (user_step or step)
            rows.append((next_id, None, None, user, a, ts))
            next_id += 1
    return rows


def write_tables(spark, folder: str, **tables) -> str:
    """Write each table as ``<name>.parquet`` under ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
