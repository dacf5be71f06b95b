"""Baseline characteristics of the subjects of each planned arm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clintab.functions.text import blanks_to_null
from clintab.plans.subject_level import KEYS, age_group_columns, subjects

TOTAL = "Total"
#: Characteristics counted by level.
COUNTED = ("AGEGR9", "SEX", "RACE")


def demographics_table(dm: DataFrame, adsl: DataFrame) -> DataFrame:
    """Age statistics and counts by age group, sex and race, per planned arm and overall.

    All subjects with a planned arm count; those missing from ``dm`` have null
    characteristics, and null is a level of its own.  Levels that occur
    anywhere appear in every arm, with 0 if need be.
    """
    arms = blanks_to_null(adsl).select(*KEYS, F.col("TRT01P").alias("arm")).dropDuplicates(KEYS).where(F.col("arm").isNotNull())
    who = arms.join(blanks_to_null(subjects(dm)).select(*KEYS, "AGE", "SEX", "RACE"), KEYS, "left").withColumn("AGEGR9", age_group_columns(F.col("AGE"))[0])
    # One row per arm and combination of levels and age is left of the subjects.
    combined = who.groupBy("arm", "AGE", *COUNTED).agg(F.count("*").alias("n"))
    every = combined.withColumn("arm", F.explode(F.array("arm", F.lit(TOTAL))))

    age = who.withColumn("arm", F.explode(F.array("arm", F.lit(TOTAL)))).groupBy("arm").agg(
        F.count("AGE").cast("double").alias("n"), F.avg("AGE").alias("mean"), F.stddev_samp("AGE").alias("sd"),
        F.median("AGE").alias("median"), F.min("AGE").alias("min"), F.max("AGE").alias("max"),
    )
    statistics = age.unpivot("arm", ["n", "mean", "sd", "median", "min", "max"], "level", "value").select(
        F.lit("AGE").alias("characteristic"), "level", "arm", "value", F.lit(None).cast("double").alias("pct")
    )

    levels = every.select("arm", "n", F.explode(F.array(*[F.struct(F.lit(c).alias("characteristic"), F.col(c).alias("level")) for c in COUNTED])).alias("of"))
    counts = levels.groupBy("of", "arm").agg(F.sum("n").alias("n"))
    per_level = counts.groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("arm", "n"))).alias("held"))
    # One row: the sizes of all arms.
    sizes = every.groupBy("arm").agg(F.sum("n").alias("size")).agg(F.collect_list(F.struct("arm", "size")).alias("arms"))
    cells = per_level.crossJoin(F.broadcast(sizes)).select("of", "held", F.explode("arms").alias("a"))
    value = F.coalesce(F.try_element_at("held", F.col("a.arm")), F.lit(0)).cast("double")
    return statistics.union(cells.select("of.characteristic", "of.level", "a.arm", value.alias("value"), (100 * value / F.col("a.size")).alias("pct")))
