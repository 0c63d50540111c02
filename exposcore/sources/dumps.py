"""Text dumps of the scoring system's and the map's databases.

A dump is delimited text with a header, one file or folder per table, named
after the database's table. Columns have the databases' names, in any order
and case. Shapes are well-known text, booleans 0 or 1. An empty field is null
and a quoted empty one is an empty text. Everything is read as text and cast
to the declared types: a value that does not fit stops the run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exposcore.sources import schemas, tables

#: What a quoted empty field is read as, so that it is not taken for null.
EMPTY = "\x01"


def rings_of(way: str) -> Column:
    """Rings of a POLYGON in well-known text, closed or not; null for other text."""
    inside = F.regexp_extract(way, r"(?is)^\s*POLYGON\s*\(\s*\((.*)\)\s*\)\s*$", 1)
    number = lambda pair, k: F.split(pair, r"\s+")[k].cast("double")
    point = lambda pair: F.struct(number(pair, 0).alias("x"), number(pair, 1).alias("y"))
    ring = lambda text: F.when(F.trim(text) == "", F.array().cast(schemas.RINGS.elementType)).otherwise(F.transform(F.split(F.trim(text), r"\s*,\s*"), point))
    empty = F.array().cast(schemas.RINGS)
    return F.when(F.rlike(way, F.lit(r"(?i)^\s*POLYGON\s+EMPTY\s*$")), empty).when(F.rlike(way, F.lit(r"(?i)^\s*POLYGON\s*\(")), F.transform(F.split(inside, r"\)\s*,\s*\("), ring))


def coordinate(way: str, k: int) -> Column:
    """First or second coordinate of a POINT in well-known text."""
    return F.nullif(F.regexp_extract(way, r"(?i)^\s*POINT\s*\(\s*(\S+)\s+([^\s)]+)\s*\)\s*$", k + 1), F.lit("")).cast("double")


def read_dump(spark: SparkSession, dump_dir: str, name: str) -> DataFrame:
    """An input table from its dump ``<database table>.csv``, with our names and types.

    Tables without text columns are split while reading. In the others a field
    may hold line breaks, so each file is read by one task: dump large maps to
    several files."""
    schema = schemas.TABLES[name]
    texts = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    path = os.path.join(dump_dir, f"{schemas.DATABASE_TABLES[name]}.csv")
    raw = spark.read.options(header=True, inferSchema=False, quote='"', escape='"', multiLine=texts, mode="FAILFAST", emptyValue=EMPTY).csv(path)
    found = tables.named_columns(raw, name)
    shapes = {"rings": rings_of, "x": lambda way: coordinate(way, 0), "y": lambda way: coordinate(way, 1)}

    def value(f: T.StructField) -> Column:
        if f.name in shapes:
            return shapes[f.name](f"`{found[f.name]}`")
        text = F.col(f"`{found[f.name]}`")
        empty = F.lit("") if isinstance(f.dataType, T.StringType) else F.lit(None)
        return F.when(text == EMPTY, empty).otherwise(text).cast(f.dataType)

    return raw.select(*[value(f).alias(f.name) for f in schema.fields])


def import_dumps(spark: SparkSession, dump_dir: str, dst_dir: str) -> str:
    """Write the five dumped tables as Parquet under ``dst_dir``, where every job can read them."""
    for name in schemas.DATABASE_TABLES:
        read_dump(spark, dump_dir, name).write.mode("errorifexists").parquet(tables.table_path(dst_dir, name))
    return dst_dir
