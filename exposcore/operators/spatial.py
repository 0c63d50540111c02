"""Containment joins between map polygons and points.

Spark has no spatial index, and a join on a range condition alone plans as
a nested loop. The joins here turn containment into an equi-join on grid
cells, then filter on bounding boxes, then apply the exact test of
``functions.geometry``:

* every feature has a home cell size, the power of two at which its
  bounding box spans at most 2 x 2 cells. A container gets one key per home
  cell its box covers;
* an inner feature gets one key per container cell size from its own
  upwards: the cell of its box's lower-left corner. A contained feature's
  corner lies in the container's box, so each candidate pair meets in
  exactly one cell;
* only ids, boxes and tags travel through that join. Edges are fetched for
  the pairs whose boxes fit;
* a container with many edges is cut into horizontal strips, and an inner
  feature meets only the edges of the strips it spans. So a building is not
  compared with the whole border of a province, and no row carries one.

Rows with one key per cell or strip are many times what Spark expects from
the size of the files, and outlines take far more memory than they take on
disk. These joins ask for a merge join, so that neither is ever broadcast
from the driver. Dense cells are left to adaptive skew-join splitting. For intersection (not
containment) both features emit all cells their boxes cover, the smaller one
at the larger one's size, and a pair is kept only in the cell holding the
lower-left corner of the two boxes' overlap, so it is still seen once.

Polygon rows are told apart by ``osm_id`` and ``part``, and by the columns
named as ``same``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcore.functions import geometry as geo

# Cell sizes range from 2**MIN_LEVEL to 2**MAX_LEVEL map units.
MIN_LEVEL = -10
MAX_LEVEL = 50
# Edges a strip of a container should hold; more where single edges cross many strips.
STRIP_EDGES = 128


def prepare_polygons(polygons: DataFrame) -> DataFrame:
    """Keep one row per (osm_id, part) with valid rings, and add the derived
    geometry columns: box, edges, rectangle flag, hole points, interior point."""
    # Deriving geometry costs CPU: use every core on a small table, and several
    # tasks per file split on a large one.
    tasks = max(polygons.sparkSession.sparkContext.defaultParallelism, 4 * polygons.rdd.getNumPartitions())
    p = (
        polygons.repartition(tasks, "osm_id", "part")
        .dropDuplicates(["osm_id", "part"])
        .filter(F.expr(geo.ring_valid_sql()))
    )
    for name, col in geo.prepared_columns().items():
        p = p.withColumn(name, col)
    p = p.withColumn("is_rect", F.expr(geo.rect_flag_sql()))
    p = p.withColumn("strips", F.expr(geo.strip_count_sql(STRIP_EDGES)))
    p = p.withColumn("holes", F.expr(geo.hole_points_sql()))
    p = p.withColumn("inner", F.expr(geo.interior_point_sql()))
    return p


def prepare_points(points: DataFrame) -> DataFrame:
    p = points.dropDuplicates(["osm_id"])
    return p.withColumn("xmin", F.col("x")).withColumn("xmax", F.col("x")).withColumn(
        "ymin", F.col("y")
    ).withColumn("ymax", F.col("y"))


#: Columns that grow with a polygon's outline; joins fetch them only for pairs whose boxes fit.
SHAPE = ["edges", "holes", "inner"]
GEOMETRY = ["xmin", "ymin", "xmax", "ymax", "is_rect", "strips", *SHAPE]
OUTLINES = {*SHAPE, "rings", "oedges"}
KEY = ["osm_id", "part"]


def _prefixed(df: DataFrame, prefix: str, keep_as_is: list[str]) -> DataFrame:
    return df.select(
        *[F.col(c).alias(c if c in keep_as_is else f"{prefix}_{c}") for c in df.columns]
    )


def _narrow(df: DataFrame, prefix: str, same: list[str]) -> DataFrame:
    return _prefixed(df.drop(*OUTLINES), prefix, same)


def attach(rows: DataFrame, polygons: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` (with ``osm_id`` and ``part``) and the given columns of their polygons."""
    return rows.hint("merge").join(polygons.select(*KEY, *columns), KEY)


def _cell(v, level):
    return F.floor(v / F.pow(F.lit(2.0), level)).cast("long")


def _home(df: DataFrame, p: str) -> DataFrame:
    """Add the home cell size of columns ``{p}_*`` as ``_L``."""
    size = F.greatest(F.col(f"{p}_xmax") - F.col(f"{p}_xmin"), F.col(f"{p}_ymax") - F.col(f"{p}_ymin"), F.lit(2.0 ** MIN_LEVEL))
    return df.withColumn("_L", F.least(F.ceil(F.log2(size)), F.lit(MAX_LEVEL)).cast("int"))


def _climbing(df: DataFrame, p: str, others: DataFrame, above: int = 0) -> DataFrame:
    """One row per home cell size of ``others`` that is at least ``above`` steps larger than a row's own."""
    # At most MAX_LEVEL - MIN_LEVEL + 1 distinct values, so this is tiny.
    levels = F.array(*[F.lit(r[0]) for r in sorted(others.select("_L").distinct().collect())]).cast("array<int>")
    own = _home(df, p).withColumnRenamed("_L", "_own")
    return own.withColumn("_L", F.explode(levels)).filter(F.col("_L") >= F.col("_own") + above).drop("_own")


def _covered(df: DataFrame, p: str) -> DataFrame:
    """One row per cell of size ``_L`` that the box covers."""
    for axis in "xy":
        ends = [_cell(F.col(f"{p}_{axis}{end}"), F.col("_L")) for end in ("min", "max")]
        df = df.withColumn(f"_c{axis}", F.explode(F.sequence(*ends)))
    return df


def _fitting(inner: DataFrame, container: DataFrame, same: list[str]) -> DataFrame:
    """Pairs whose inner box lies in the container's box, without outlines."""
    c = _home(_narrow(container, "c", same), "c")
    i = _climbing(_narrow(inner, "i", same), "i", c)
    i = i.withColumn("_cx", _cell(F.col("i_xmin"), F.col("_L"))).withColumn("_cy", _cell(F.col("i_ymin"), F.col("_L")))
    pairs = i.hint("merge").join(_covered(c, "c"), ["_L", "_cx", "_cy", *same]).drop("_L", "_cx", "_cy")
    return pairs.filter("i_xmin >= c_xmin and i_xmax <= c_xmax and i_ymin >= c_ymin and i_ymax <= c_ymax")


def _strips(container: DataFrame, same: list[str]) -> DataFrame:
    """The outlines of containers that are no rectangles, one row per strip."""
    c = _prefixed(container.filter("not is_rect").select(*same, *[x for x in KEY if x not in same], *GEOMETRY), "c", same)
    c = c.withColumn("strip", F.explode(F.expr("sequence(0, c_strips - 1)")))
    parts = {name: F.expr(sql).alias(name) for name, sql in geo.strip_columns_sql("c", "strip").items()}
    return c.select(*same, "c_osm_id", "c_part", "strip", *parts.values())


def polygons_within(inner: DataFrame, container: DataFrame, same: list[str] | None = None) -> DataFrame:
    """Pairs (inner row, container row) where the inner polygon is within the
    container. Columns are prefixed ``i_`` and ``c_``, without outlines (see
    ``attach``); ``same`` names columns present in both inputs that must also
    be equal (kept unprefixed)."""
    same = same or []
    pairs = _fitting(inner, container, same)
    shaped = pairs.filter("not c_is_rect")
    spans = shaped.withColumn("strip", F.explode(F.expr(f"sequence({geo.strip_sql('i_ymin', 'c')}, {geo.strip_sql('i_ymax', 'c')})")))
    edges = _prefixed(inner.select(*same, *KEY, "edges"), "i", same)
    tested = spans.hint("merge").join(_strips(container, same), [*same, "c_osm_id", "c_part", "strip"])
    tested = tested.hint("merge").join(edges, [*same, "i_osm_id", "i_part"])
    tested = tested.select(*pairs.columns, F.expr(geo.within_strip_sql("i", "c", "strip")).alias("_fits"))
    found = tested.groupBy(*pairs.columns).agg(F.every("_fits").alias("_fits")).filter("_fits").drop("_fits")
    return pairs.filter("c_is_rect").unionByName(found)


def points_within(points: DataFrame, container: DataFrame, same: list[str] | None = None) -> DataFrame:
    """Pairs (point, container row) where the point is strictly inside, without outlines."""
    same = same or []
    pairs = _fitting(points, container, same)
    spots = pairs.filter("not c_is_rect").withColumn("strip", F.expr(geo.strip_sql("i_y", "c")))
    found = spots.hint("merge").join(_strips(container, same), [*same, "c_osm_id", "c_part", "strip"])
    found = found.filter(F.expr(geo.point_strictly_inside_sql("i_x", "i_y", "c_edges")))
    inside = "c_is_rect and i_x > c_xmin and i_x < c_xmax and i_y > c_ymin and i_y < c_ymax"
    return pairs.filter(inside).unionByName(found.select(*pairs.columns))


def polygons_overlapping(inner: DataFrame, container: DataFrame, same: list[str] | None = None) -> DataFrame:
    """Pairs whose interiors have a point in common, with all columns of both."""
    same = same or []
    i, c = _home(_narrow(inner, "i", same), "i"), _home(_narrow(container, "c", same), "c")
    cell = ["_L", "_cx", "_cy", *same]
    smaller = _covered(_climbing(i.drop("_L"), "i", c), "i").hint("merge").join(_covered(c, "c"), cell)
    larger = _covered(i, "i").hint("merge").join(_covered(_climbing(c.drop("_L"), "c", i, above=1), "c"), cell)
    pairs = smaller.unionByName(larger)
    for axis in "xy":
        low = F.greatest(F.col(f"i_{axis}min"), F.col(f"c_{axis}min"))
        pairs = pairs.filter((F.col(f"_c{axis}") == _cell(low, F.col("_L"))) & (low < F.least(F.col(f"i_{axis}max"), F.col(f"c_{axis}max"))))
    ids = [*same, "i_osm_id", "i_part", "c_osm_id", "c_part"]
    pairs = pairs.select(*ids).hint("merge").join(_prefixed(inner, "i", same), [*same, "i_osm_id", "i_part"])
    pairs = pairs.hint("merge").join(_prefixed(container, "c", same), [*same, "c_osm_id", "c_part"])
    return pairs.filter(F.expr(geo.interiors_meet_sql("i", "c")))
