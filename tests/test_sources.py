import pytest
from pyspark.sql import functions as F

from clintab.jobs import disposition, safety, subject_level
from clintab.sources.tables import MissingColumnsError, conform, load_domain


def test_missing_column_is_named(spark, sf001):
    ex = load_domain(spark, sf001, "ex").drop("EXDOSE", "EXTRT")
    with pytest.raises(MissingColumnsError, match="EXTRT, EXDOSE"):
        conform(ex, "ex")


def test_extra_columns_pass_through_and_types_are_declared(spark, sf001):
    ex = load_domain(spark, sf001, "ex").withColumn("EXTRA", F.lit("x")).withColumn("EXSEQ", F.col("EXSEQ").cast("string"))
    out = conform(ex, "ex")
    assert out.columns[-1] == "EXTRA" and dict(out.dtypes)["EXSEQ"] == "bigint"
    assert out.count() == ex.count()


def test_written_tables_are_ordered(spark, sf001, tmp_path):
    ds_path, adsl_path, t_path = str(tmp_path / "ds"), str(tmp_path / "adsl"), str(tmp_path / "teae")
    disposition.build_ds(spark, sf001, ds_path)
    subject_level.build_adsl(spark, sf001, adsl_path)
    safety.teae_summary_table(spark, sf001, t_path)
    keys = [(r.USUBJID, r.DSSEQ) for r in spark.read.parquet(ds_path).collect()]
    assert keys == sorted(keys)
    subjects = [r.USUBJID for r in spark.read.parquet(adsl_path).collect()]
    assert subjects == sorted(subjects)
    assert "N_ARM" in spark.read.parquet(t_path).columns
