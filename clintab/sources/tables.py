"""Loading named domain tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clintab.sources.schemas import schema_of


class MissingColumnsError(ValueError):
    """A table lacks columns that its declared schema requires."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check and cast a DataFrame to the declared schema of table ``name``.

    Declared columns come first, cast to their declared types; undeclared
    columns follow unchanged.  A missing declared column is an error, never a
    column of nulls.
    """
    schema = schema_of(name)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(
            f"table {name!r} is missing required column(s): {', '.join(missing)}"
        )
    declared = [
        F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields
    ]
    known = set(schema.fieldNames())
    extra = [F.col(f"`{c}`") for c in df.columns if c not in known]
    return df.select(*declared, *extra)


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``data_dir``: ``name.parquet`` or ``name/``."""
    base = data_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(single):
        return single
    return f"{base}/{name}"


def load_domain(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` and conform it to its schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_domain(spark, data_dir, n) for n in names]


def stored(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write ``df`` with :func:`write_ordered` and return the written rows in ``order``, so nothing is computed twice."""
    write_ordered(df, path, order)
    return df.sparkSession.read.parquet(path).toDF(*df.columns).orderBy(*order)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it from there; an existing path is an error."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_ordered(df: DataFrame, path: str, order: list[str]) -> None:
    """Write ``df`` as a new Parquet table at ``path``, rows in ``order``.

    The sort range-partitions the rows, so part files follow each other in
    order and each is sorted; readers that list parts by name read in order.
    File formats compare column names without case, so names that differ only
    in case get a numeric suffix.
    """
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        k = c.lower()
        seen[k] = seen.get(k, 0) + 1
        names.append(c if seen[k] == 1 else f"{c}_{seen[k]}")
    df.toDF(*names).orderBy(*order).write.parquet(path)
