"""Readers and writers.

Inputs are Parquet tables named ``<name>.parquet`` (a file or a folder)
under a source directory. Outputs are written as immutable snapshots:
each write goes to a fresh, time-named folder and becomes current only
once Spark has committed it, so a stopped run leaves the previous snapshot
readable and a reader never sees a half-written table.
"""

from __future__ import annotations

import datetime
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from exposcore.sources import schemas


def table_path(src_dir: str, name: str) -> str:
    return os.path.join(src_dir, f"{name}.parquet")


def read_table(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(src_dir, name))


def read_reports(spark, src_dir):
    return read_table(spark, src_dir, "reports")


def read_neighbourhoods(spark, src_dir):
    return read_table(spark, src_dir, "neighbourhoods")


def read_osm_polygons(spark, src_dir):
    return read_table(spark, src_dir, "osm_polygons")


def read_osm_points(spark, src_dir):
    return read_table(spark, src_dir, "osm_points")


def read_area_links(spark, src_dir):
    return read_table(spark, src_dir, "area_links")


def read_app_users(spark, src_dir):
    return read_table(spark, src_dir, "app_users")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their snapshots, logs and lineage cuts there. A local
    session without the setting gets a fresh folder of its own; a cluster
    session must name one, because a machine-local folder would not be
    visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="exposcore-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "exposcore", f"{job}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


#: Ending of snapshots that count only once their release is committed.
JOINT = "-joint"
RELEASES = "_releases"


def _snapshot_name() -> str:
    """A name that sorts behind those of all earlier snapshots."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table kept in ``table_dir``.

    Snapshot folders are named by their UTC write time, so they sort in
    write order. A snapshot counts only once Spark has committed it (its
    ``_SUCCESS`` marker exists); a stopped write is never read, and the
    previous snapshot stays current. Returns the snapshot path.
    """
    snap = os.path.join(table_dir, _snapshot_name())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snap)
    return snap


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed snapshot in ``table_dir``, if any."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if not name.startswith("snapshot-"):
            continue
        markers = [os.path.join(table_dir, name, "_SUCCESS")]
        if name.endswith(JOINT):
            markers.append(os.path.join(os.path.dirname(table_dir.rstrip("/")), RELEASES, name))
        if all(fs.exists(_fs(spark, m)[1]) for m in markers):
            return os.path.join(table_dir, name)
    return None


class Release:
    """Snapshots of several tables in one folder that become current together.

    ``write`` stores a table's snapshot beside its earlier ones, where readers
    do not see it yet. ``commit`` then creates the one file that makes all of
    them current. A run that stops before leaves the last release as it was."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.name = spark, folder, _snapshot_name() + JOINT

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` as the table's snapshot of this release and read it back."""
        path = os.path.join(self.folder, table, self.name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(self, notes: dict | None = None) -> None:
        """Make everything written current, with ``notes`` for whoever reads it next."""
        fs, marker = _fs(self.spark, os.path.join(self.folder, RELEASES, self.name))
        # Written under another name first: the marker is never seen half-written.
        draft = _fs(self.spark, os.path.join(self.folder, RELEASES, f".{self.name}"))[1]
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(notes or {}).encode()))
        out.close()
        if not fs.rename(draft, marker):
            raise OSError(f"could not commit {marker.toString()}")


def release_notes(spark: SparkSession, folder: str) -> dict | None:
    """Notes of the last committed release in ``folder``; None before the first."""
    fs, path = _fs(spark, os.path.join(folder, RELEASES))
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    names = [n for n in names if n.startswith("snapshot-")]
    if not names:
        return None
    return json.loads(spark.read.text(os.path.join(folder, RELEASES, max(names)), wholetext=True).first()[0])


def read_snapshot(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    path = current_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot in {table_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append rows to a table partitioned by ``partition_by``."""
    # Rows of a partition meet first, or every task writes a file into each; large partitions are still split.
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; leave the others."""
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used for intermediate tables that several later steps read (prepared
    polygons, features per area, each step of a graph walk): they are
    computed once, survive the loss of an executor, and the plans of later
    steps start from a file scan, whose splits follow the data's size
    rather than the shuffle partition count."""
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "exposcore", "intermediate", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def named_columns(df: DataFrame, name: str) -> dict[str, str]:
    """Where ``df`` has the columns of an input table: under our names or the
    databases' own, in any order and case. Names what is missing."""
    there, found, missing = {c.lower(): c for c in df.columns}, {}, []
    for column in schemas.TABLES[name].fieldNames():
        other = schemas.DATABASE_COLUMNS.get(name, {}).get(column, column)
        hit = there.get(column.lower(), there.get(other.lower()))
        if hit is None:
            missing.append(other)
        found[column] = hit
    if missing:
        raise ValueError(f"{schemas.DATABASE_TABLES.get(name, name)} has no column {', '.join(missing)}")
    return found


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the names and types of an input table."""
    found = named_columns(df, name)
    return df.select(*[df[f"`{found[f.name]}`"].cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    table: str | None = None,
    id_column: str = "id",
    bounds: tuple[int, int] | None = None,
    partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """Read one input table from a database over JDBC, split on ``id_column``
    into ``partitions`` parallel range reads, and cast to the declared schema.
    Columns may have our names or the databases' own (``schemas.DATABASE_COLUMNS``).

    ``bounds`` (lowest, highest id) spreads the reads; without it the table
    is read by a single connection. The JDBC driver must be on the classpath.
    """
    props = dict(properties or {})
    source = table or name
    if bounds is None:
        df = spark.read.jdbc(url, source, properties=props)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url, source, column=id_column, lowerBound=lo, upperBound=hi + 1, numPartitions=partitions, properties=props
        )
    return conform(df, name)
