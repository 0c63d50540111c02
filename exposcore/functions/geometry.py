"""Planar polygon geometry as Spark SQL expressions.

Polygons arrive as ``rings: array<array<struct<x, y>>>``: the first ring
is the shell, the others are holes, and every ring is closed. All tests
are built from higher-order functions (``transform``, ``exists``,
``forall``, ``filter``) so they run inside the JVM on whole columns; no
Python runs per row.

Containment follows the usual "within" rule: A is within B when no point
of A lies outside B and their interiors meet, so A may touch B's border,
and a polygon is within itself. A point is within a polygon only when it
is strictly inside: a point on an edge or in a hole is not.

The polygon test splits every edge of A where it meets B's boundary and
requires the midpoint of every piece to be inside B or on its boundary;
then it requires one interior point of each hole of B to lie outside A.
Checking vertices alone would be wrong for concave containers and holes.
Axis-aligned rectangles without holes take a plain box comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance, in map units (metres), within which a computed point counts as
# lying on an edge. Only used for points derived by arithmetic (piece
# midpoints); given points are tested exactly.
EDGE_TOLERANCE = 1e-6
# Slack on intersection parameters along an edge.
PARAM_SLACK = 1e-12


def ring_valid_sql(rings: str = "rings") -> str:
    """Non-empty, every ring has at least 4 points and is closed."""
    return (
        f"(size({rings}) > 0 AND forall({rings}, r -> size(r) >= 4 "
        f"AND r[0].x = r[size(r) - 1].x AND r[0].y = r[size(r) - 1].y))"
    )


def _ring_edges_sql(ring: str, v: str) -> str:
    return (
        f"transform(sequence(0, size({ring}) - 2), {v} -> named_struct("
        f"'x1', {ring}[{v}].x, 'y1', {ring}[{v}].y, 'x2', {ring}[{v} + 1].x, 'y2', {ring}[{v} + 1].y))"
    )


def edges_sql(rings: str = "rings") -> str:
    """All edges of all rings as array<struct<x1, y1, x2, y2>>."""
    return f"flatten(transform({rings}, rr -> {_ring_edges_sql('rr', 'ei')}))"


def _scanline_point_sql(points: str, edges: str) -> str:
    """A point strictly inside the region bounded by ``edges`` (even-odd rule).

    The horizontal line halfway between the two lowest distinct vertex
    heights passes through no vertex; between its first two crossings the
    region is inside. A flat ring has no inside: its point is the middle of
    its extent.
    """
    ys = f"array_sort(array_distinct(transform({points}, sp -> sp.y)))"
    return (
        f"transform(array({ys}), ys -> transform(array((ys[0] + coalesce(get(ys, 1), ys[0])) / 2D), y0 -> "
        f"transform(array(array_sort(transform(filter({edges}, se -> (se.y1 < y0) != (se.y2 < y0)), "
        f"se -> se.x1 + (y0 - se.y1) * (se.x2 - se.x1) / (se.y2 - se.y1)))), xs -> "
        f"named_struct('x', coalesce((get(xs, 0) + get(xs, 1)) / 2D, "
        f"(array_min(transform({points}, fp -> fp.x)) + array_max(transform({points}, fp -> fp.x))) / 2D), 'y', y0))[0])[0])[0]"
    )


def hole_points_sql(rings: str = "rings") -> str:
    """One interior point per hole ring; flat holes take nothing away and have none."""
    holes = f"slice({rings}, 2, greatest(size({rings}) - 1, 0))"
    return (
        f"transform(filter({holes}, fh -> array_min(transform(fh, fp -> fp.y)) < array_max(transform(fh, fp -> fp.y))), hr -> "
        f"{_scanline_point_sql('hr', _ring_edges_sql('hr', 'hi'))})"
    )


def interior_point_sql(rings: str = "rings") -> str:
    """One point strictly inside the polygon (shell minus holes)."""
    return _scanline_point_sql(f"flatten({rings})", edges_sql(rings))


def prepared_columns(rings: str = "rings") -> dict[str, Column]:
    """Derived columns every spatial join uses: bounding box of the shell,
    edges, rectangle flag, hole points and an interior point."""
    shell = f"{rings}[0]"
    cols = {
        "xmin": F.expr(f"array_min(transform({shell}, p -> p.x))"),
        "ymin": F.expr(f"array_min(transform({shell}, p -> p.y))"),
        "xmax": F.expr(f"array_max(transform({shell}, p -> p.x))"),
        "ymax": F.expr(f"array_max(transform({shell}, p -> p.y))"),
        "edges": F.expr(edges_sql(rings)),
    }
    return cols


def rect_flag_sql() -> str:
    """True for a one-ring polygon that is an axis-aligned rectangle."""
    # get: Spark may evaluate shared terms before the size test, also for triangles.
    hv = "(e.x1 = e.x2) != (e.y1 = e.y2)"
    alt = " AND ".join(f"((get(edges, {i}).x1 = get(edges, {i}).x2) != (get(edges, {i + 1}).x1 = get(edges, {i + 1}).x2))" for i in range(3))
    return f"(size(rings) = 1 AND size(edges) = 4 AND xmax > xmin AND ymax > ymin AND forall(edges, e -> {hv}) AND {alt})"


def _on_edge(px: str, py: str, e: str, tol: float | None) -> str:
    cross = f"(({e}.x2 - {e}.x1) * ({py} - {e}.y1) - ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"
    if tol is None:
        return (
            f"({cross} = 0D AND {px} >= least({e}.x1, {e}.x2) AND {px} <= greatest({e}.x1, {e}.x2) "
            f"AND {py} >= least({e}.y1, {e}.y2) AND {py} <= greatest({e}.y1, {e}.y2))"
        )
    return (
        f"(abs({cross}) <= {tol!r}D * (abs({e}.x2 - {e}.x1) + abs({e}.y2 - {e}.y1)) "
        f"AND {px} >= least({e}.x1, {e}.x2) - {tol!r}D AND {px} <= greatest({e}.x1, {e}.x2) + {tol!r}D "
        f"AND {py} >= least({e}.y1, {e}.y2) - {tol!r}D AND {py} <= greatest({e}.y1, {e}.y2) + {tol!r}D)"
    )


def _odd_crossings(px: str, py: str, edges: str, v: str) -> str:
    return (
        f"(size(filter({edges}, {v} -> (({v}.y1 > {py}) != ({v}.y2 > {py})) AND "
        f"{px} < {v}.x1 + ({py} - {v}.y1) * ({v}.x2 - {v}.x1) / ({v}.y2 - {v}.y1))) % 2 = 1)"
    )


def point_strictly_inside_sql(px: str, py: str, edges: str, v: str = "pe", tol: float | None = None) -> str:
    """Point inside the polygon and not on any edge (even-odd over all rings)."""
    return f"(NOT exists({edges}, {v} -> {_on_edge(px, py, v, tol)}) AND {_odd_crossings(px, py, edges, v + 'c')})"


def point_inside_or_on_sql(px: str, py: str, edges: str, v: str = "qe", tol: float | None = EDGE_TOLERANCE) -> str:
    return f"(exists({edges}, {v} -> {_on_edge(px, py, v, tol)}) OR {_odd_crossings(px, py, edges, v + 'c')})"


def _intersection_params(s: str, t: str) -> str:
    """Parameters along segment ``s`` where it meets segment ``t``; for
    collinear segments, the projections of ``t``'s endpoints.

    Shared terms are bound once through a one-element array, which keeps
    the expression small and evaluates them once per pair of segments."""
    slack = f"{PARAM_SLACK!r}D"
    empty = "CAST(array() AS array<double>)"
    terms = (
        f"named_struct('rx', {s}.x2 - {s}.x1, 'ry', {s}.y2 - {s}.y1, 'sx', {t}.x2 - {t}.x1, 'sy', {t}.y2 - {t}.y1, "
        f"'qx', {t}.x1 - {s}.x1, 'qy', {t}.y1 - {s}.y1, 'ex', {t}.x2 - {s}.x1, 'ey', {t}.y2 - {s}.y1)"
    )
    derived = (
        "named_struct('d', g.rx * g.sy - g.ry * g.sx, 'c', g.qx * g.ry - g.qy * g.rx, "
        "'n', g.qx * g.sy - g.qy * g.sx, 'rr', g.rx * g.rx + g.ry * g.ry, "
        "'p0', g.qx * g.rx + g.qy * g.ry, 'p1', g.ex * g.rx + g.ey * g.ry)"
    )
    body = (
        f"CASE WHEN gd.d != 0D THEN "
        f"CASE WHEN gd.c / gd.d >= -{slack} AND gd.c / gd.d <= 1D + {slack} THEN array(gd.n / gd.d) ELSE {empty} END "
        f"WHEN gd.c = 0D AND gd.rr > 0D THEN array(gd.p0 / gd.rr, gd.p1 / gd.rr) ELSE {empty} END"
    )
    return f"transform(array({terms}), g -> transform(array({derived}), gd -> {body})[0])[0]"


def _piece_midpoints(s: str, other_edges: str, tv: str) -> str:
    """Midpoints of the pieces of segment ``s`` cut at ``other_edges``."""
    params = (
        f"array_sort(array_distinct(concat(array(0D, 1D), filter(flatten(transform({other_edges}, {tv} -> "
        f"{_intersection_params(s, tv)})), pv -> pv > 0D AND pv < 1D))))"
    )
    return (
        f"transform(array({params}), ps -> transform(sequence(1, size(ps) - 1), k -> named_struct("
        f"'x', {s}.x1 + (ps[k - 1] + ps[k]) / 2D * ({s}.x2 - {s}.x1), "
        f"'y', {s}.y1 + (ps[k - 1] + ps[k]) / 2D * ({s}.y2 - {s}.y1))))[0]"
    )


def strip_count_sql(edges: int) -> str:
    """Horizontal strips of equal height to cut a polygon into, for about ``edges`` edges in each."""
    return f"(CASE WHEN ymax > ymin THEN CAST(ceil(size(edges) / {edges}) AS INT) ELSE 1 END)"


def strip_sql(y: str, b: str) -> str:
    """Number of the strip of polygon ``{b}_*`` that height ``y`` falls in; heights beyond it count to the end strips.

    It never falls as ``y`` rises, so an edge reaching over a height is in the strip of that height."""
    at = f"floor(({y} - {b}_ymin) * {b}_strips / ({b}_ymax - {b}_ymin))"
    return f"(CASE WHEN {b}_strips > 1 THEN CAST(greatest(0, least({b}_strips - 1, {at})) AS INT) ELSE 0 END)"


def _reaches_strip(e: str, b: str, strip: str) -> str:
    """Edge ``e`` comes within the tolerance of this strip of polygon ``{b}_*``."""
    tol = f"{EDGE_TOLERANCE!r}D"
    low, high = strip_sql(f"least({e}.y1, {e}.y2) - {tol}", b), strip_sql(f"greatest({e}.y1, {e}.y2) + {tol}", b)
    return f"({low} <= {strip} AND {high} >= {strip})"


def strip_columns_sql(b: str, strip: str) -> dict[str, str]:
    """What the exact tests need of one strip of polygon ``{b}_*``: its edges,
    the same with the strip's borders as further cuts, and its hole points."""
    edges = f"filter({b}_edges, te -> {_reaches_strip('te', b, strip)})"
    height = f"({b}_ymin + tk * ({b}_ymax - {b}_ymin) / {b}_strips)"
    borders = (
        f"transform(filter(array({strip}, {strip} + 1), tk -> tk > 0 AND tk < {b}_strips), tk -> "
        f"named_struct('x1', {b}_xmin - 1D, 'y1', {height}, 'x2', {b}_xmax + 1D, 'y2', {height}))"
    )
    return {
        f"{b}_edges": edges,
        f"{b}_cuts": f"concat({edges}, {borders})",
        f"{b}_holes": f"filter({b}_holes, th -> {strip_sql('th.y', b)} = {strip})",
    }


def within_strip_sql(a: str, b: str, strip: str) -> str:
    """No point of polygon ``{a}_*`` in this strip of polygon ``{b}_*`` is outside it.

    With this true in every strip that A spans, and A's box in B's, A is within B."""
    return (
        f"(forall({a}_edges, wa -> NOT {_reaches_strip('wa', b, strip)} OR forall({_piece_midpoints('wa', f'{b}_cuts', 'wb')}, m -> "
        f"{strip_sql('m.y', b)} != {strip} OR {point_inside_or_on_sql('m.x', 'm.y', f'{b}_edges', 'wq')})) "
        f"AND forall({b}_holes, h -> NOT {_odd_crossings('h.x', 'h.y', f'{a}_edges', 'wh')}))"
    )


def interiors_meet_sql(a: str, b: str) -> str:
    """The interiors of polygons ``{a}_*`` and ``{b}_*`` have a point in common."""
    boxes = (
        f"(greatest({a}_xmin, {b}_xmin) < least({a}_xmax, {b}_xmax) AND "
        f"greatest({a}_ymin, {b}_ymin) < least({a}_ymax, {b}_ymax))"
    )

    def boundary_enters(p: str, q: str, v: str) -> str:
        return (
            f"exists({p}_edges, {v}a -> exists({_piece_midpoints(v + 'a', f'{q}_edges', v + 'b')}, {v}m -> "
            f"{point_strictly_inside_sql(v + 'm.x', v + 'm.y', f'{q}_edges', v + 'e', EDGE_TOLERANCE)}))"
        )

    general = (
        f"({boundary_enters(a, b, 'ia')} OR {boundary_enters(b, a, 'ib')} OR "
        f"{point_strictly_inside_sql(f'{a}_inner.x', f'{a}_inner.y', f'{b}_edges', 'ic', EDGE_TOLERANCE)} OR "
        f"{point_strictly_inside_sql(f'{b}_inner.x', f'{b}_inner.y', f'{a}_edges', 'id', EDGE_TOLERANCE)})"
    )
    return f"({boxes} AND (CASE WHEN {a}_is_rect AND {b}_is_rect THEN true ELSE {general} END))"


def oriented_edges_sql(rings: str = "rings") -> str:
    """Edges with the shell counter-clockwise and holes clockwise, so that
    the shoelace sum over any closed boundary gives its area with sign."""
    signed = "aggregate(sequence(0, size(rr) - 2), 0D, (acc, oi) -> acc + rr[oi].x * rr[oi + 1].y - rr[oi + 1].x * rr[oi].y)"
    fwd = "named_struct('x1', rr[oi].x, 'y1', rr[oi].y, 'x2', rr[oi + 1].x, 'y2', rr[oi + 1].y)"
    rev = "named_struct('x1', rr[oi + 1].x, 'y1', rr[oi + 1].y, 'x2', rr[oi].x, 'y2', rr[oi].y)"
    return (
        f"flatten(transform({rings}, (rr, rk) -> transform(array({signed}), sa -> "
        f"transform(sequence(0, size(rr) - 2), oi -> CASE WHEN (sa > 0D) = (rk = 0) THEN {fwd} ELSE {rev} END))[0]))"
    )


def _pieces(s: str, other_edges: str, tv: str) -> str:
    """Pieces of segment ``s`` cut at ``other_edges``, with their midpoints."""
    params = (
        f"array_sort(array_distinct(concat(array(0D, 1D), filter(flatten(transform({other_edges}, {tv} -> "
        f"{_intersection_params(s, tv)})), pv -> pv > 0D AND pv < 1D))))"
    )
    dx, dy = f"({s}.x2 - {s}.x1)", f"({s}.y2 - {s}.y1)"
    return (
        f"transform(array({params}), ps -> transform(sequence(1, size(ps) - 1), k -> named_struct("
        f"'x1', {s}.x1 + ps[k - 1] * {dx}, 'y1', {s}.y1 + ps[k - 1] * {dy}, "
        f"'x2', {s}.x1 + ps[k] * {dx}, 'y2', {s}.y1 + ps[k] * {dy}, "
        f"'mx', {s}.x1 + (ps[k - 1] + ps[k]) / 2D * {dx}, 'my', {s}.y1 + (ps[k - 1] + ps[k]) / 2D * {dy})))[0]"
    )


def overlap_area_sql(a: str, b: str) -> str:
    """Surface shared by polygons ``{a}_*`` and ``{b}_*`` (columns ``_oedges``
    from ``oriented_edges_sql`` and ``_edges``).

    By Green's theorem the area of A and B together is half the shoelace sum
    over the boundary of their intersection, which consists of the pieces of
    A's boundary inside B, the pieces of B's boundary inside A, and the
    boundary pieces they share running the same way (counted once). The
    shoelace terms are taken relative to A's box corner, so that large map
    coordinates do not cancel away the digits of small surfaces."""
    ox, oy = f"{a}_xmin", f"{a}_ymin"

    def inside_terms(p: str, q: str, v: str, shared: bool) -> str:
        on_same = (
            f"exists({q}_oedges, {v}e -> {_on_edge(v + 'p.mx', v + 'p.my', v + 'e', EDGE_TOLERANCE)} AND "
            f"(({v}p.x2 - {v}p.x1) * ({v}e.x2 - {v}e.x1) + ({v}p.y2 - {v}p.y1) * ({v}e.y2 - {v}e.y1)) > 0D)"
        )
        inside = point_strictly_inside_sql(f"{v}p.mx", f"{v}p.my", f"{q}_edges", v + "i", EDGE_TOLERANCE)
        cond = f"({inside} OR {on_same})" if shared else inside
        return (
            f"aggregate({p}_oedges, 0D, ({v}acc, {v}s) -> {v}acc + aggregate({_pieces(v + 's', f'{q}_oedges', v + 't')}, 0D, "
            f"({v}acc2, {v}p) -> {v}acc2 + CASE WHEN {cond} THEN "
            f"({v}p.x1 - {ox}) * ({v}p.y2 - {oy}) - ({v}p.x2 - {ox}) * ({v}p.y1 - {oy}) ELSE 0D END))"
        )

    boxes = (
        f"(greatest({a}_xmin, {b}_xmin) < least({a}_xmax, {b}_xmax) AND "
        f"greatest({a}_ymin, {b}_ymin) < least({a}_ymax, {b}_ymax))"
    )
    rect = (
        f"((least({a}_xmax, {b}_xmax) - greatest({a}_xmin, {b}_xmin)) * "
        f"(least({a}_ymax, {b}_ymax) - greatest({a}_ymin, {b}_ymin)))"
    )
    general = f"(0.5D * ({inside_terms(a, b, 'oa', True)} + {inside_terms(b, a, 'ob', False)}))"
    return f"(CASE WHEN NOT {boxes} THEN 0D WHEN {a}_is_rect AND {b}_is_rect THEN {rect} ELSE {general} END)"
