"""Written tables that change without touching what readers use.

A table is a folder of Parquet files in numbered parts.  A change writes the
parts it replaces to a new folder and then one row to the table's log, which
makes it visible.  Until that row is there readers get the former state, so a
change that fails leaves the table as it was, and files are never overwritten
or deleted.  Only one writer may change a table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

PART = "subject_part"
_CHANGE = "change"
_LOG = "number int, folder string, parts array<int>, part_count int, keys array<string>, schema string"


def part_of(keys: Sequence[str], part_count: int) -> Column:
    """The part that holds the rows of a key."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(part_count)).cast("int")


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_LOG).parquet(f"{path}/log")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of the table at ``path``, or None when nothing has been written there yet."""
    log = _log(spark, path)
    last = log and log.orderBy(F.desc("number")).first()
    if not last:
        return None
    # One row per part, whatever the number of changes.
    newest = log.select("number", "folder", F.explode("parts").alias("part")).groupBy("part").agg(F.max_by("folder", "number").alias("folder"))
    parts: dict[str, list[int]] = {}
    for r in newest.collect():
        parts.setdefault(r.folder, []).append(r.part)
    schema = StructType.fromJson(json.loads(last.schema))
    stored = StructType([*schema.fields, StructField(_CHANGE, StringType()), StructField(PART, IntegerType())])
    rows = spark.read.schema(stored).parquet(f"{path}/data")
    return rows.where(reduce(or_, [(F.col(_CHANGE) == folder) & F.col(PART).isin(held) for folder, held in parts.items()])).select(*schema.names)


def write_table(df: DataFrame, path: str, keys: Sequence[str], part_count: int, replaced: Sequence[int] | None = None) -> None:
    """Make ``df`` the content of the table at ``path``, or of its ``replaced`` parts alone.

    Rows with equal ``keys`` lie in one part.  The number of parts and the keys
    are kept with the table, and other ones are an error.
    """
    spark = df.sparkSession
    log = _log(spark, path)
    last = log and log.orderBy(F.desc("number")).first()
    if last and (last.part_count, last.keys) != (part_count, list(keys)):
        raise ValueError(f"the table has {last.part_count} parts by {last.keys}, not {part_count} by {list(keys)}")
    number = last.number + 1 if last else 1
    folder = f"{number}-{uuid4().hex}"
    df.withColumn(PART, part_of(keys, part_count)).repartition(PART).write.partitionBy(PART).parquet(f"{path}/data/{_CHANGE}={folder}")
    change = (number, folder, list(range(part_count) if replaced is None else replaced), part_count, list(keys), df.schema.json())
    spark.createDataFrame([change], _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
