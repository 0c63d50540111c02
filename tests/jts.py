"""Brute-force spatial predicates through the JTS library bundled with Spark,
as an independent check of the grid joins and their exact tests."""

from __future__ import annotations


def _wkt_polygon(rings) -> str:
    parts = []
    for ring in rings:
        parts.append("(" + ", ".join(f"{p['x']!r} {p['y']!r}" for p in ring) + ")")
    return "POLYGON(" + ", ".join(parts) + ")"


class Jts:
    def __init__(self, spark):
        jvm = spark.sparkContext._jvm
        self.reader = jvm.org.locationtech.jts.io.WKTReader()

    def polygon(self, rings):
        return self.reader.read(_wkt_polygon(rings))

    def point(self, x, y):
        return self.reader.read(f"POINT({x!r} {y!r})")


def valid(rings) -> bool:
    if not rings:
        return False
    for r in rings:
        if len(r) < 4 or (r[0]["x"], r[0]["y"]) != (r[-1]["x"], r[-1]["y"]):
            return False
    return True


def bbox(rings):
    xs = [p["x"] for p in rings[0]]
    ys = [p["y"] for p in rings[0]]
    return min(xs), min(ys), max(xs), max(ys)


def box_inside(a, b) -> bool:
    return a[0] >= b[0] and a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3]


def boxes_meet(a, b) -> bool:
    return max(a[0], b[0]) <= min(a[2], b[2]) and max(a[1], b[1]) <= min(a[3], b[3])
