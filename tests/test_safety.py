import pytest
from pyspark.sql import Row

from clintab.jobs import safety as jobs
from clintab.plans import safety
from tests.oracle import assert_same, duck

SQL_JOBS = [
    "filter_teae", "distinct_rows", "subject_incidence", "term_totals", "top_terms",
    "subjects_per_arm", "subject_count", "wald_interval", "top_ae_incidence",
    "top_ae_incidence_corrected", "top_ae_incidence_by_study", "forest_plot_data",
    "severity_distribution", "stacked_bar_data", "ordered_severity", "left_join_adsl",
    "teae_summary_table", "teae_max_severity", "teae_summary_table_by_study",
]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same(df, duck(sf01), getattr(jobs, f"{name.upper()}_SQL"))


def test_listing_order_matches_sql(spark, sf01):
    df = jobs.ae_listing_sorted(spark, sf01)
    con = duck(sf01)
    keys = ["USUBJID", "ASTDT", "AESEQ", "STUDYID"]
    got = [tuple(r[k] for k in keys) for r in df.select(*keys).collect()]
    want = [tuple(r) for r in con.sql(f"SELECT {', '.join(keys)} FROM ({jobs.AE_LISTING_SORTED_SQL})").fetchall()]
    assert got == want


def test_odd_tables_match_sql(spark, odd):
    con = duck(odd)
    for name in ["top_ae_incidence", "severity_distribution", "teae_summary_table", "wald_interval"]:
        assert_same(getattr(jobs, name)(spark, odd), con, getattr(jobs, f"{name.upper()}_SQL"))


ADAE_COLS = "STUDYID string, USUBJID string, AESEQ bigint, TRT01A string, AETERM string, AEDECOD string, AESOC string, AESEV string, AESER string, TRTEMFL string, ASTDT date"


def _adae(spark, rows):
    full = [("T01", u, i, arm, term, term, "SOC", sev, "N", fl, None) for i, (u, arm, term, sev, fl) in enumerate(rows)]
    return spark.createDataFrame(full, ADAE_COLS)


WORKED = [
    ("s1", "A", "RASH", "MILD", "Y"), ("s1", "A", "RASH", "SEVERE", "Y"),
    ("s2", "A", "RASH", "MILD", "Y"), ("s2", "A", "NAUSEA", "UNKNOWN", "Y"),
    ("s3", "A", "COUGH", "MILD", None), ("s4", "B", "COUGH", "MODERATE", "Y"),
    ("s5", "B", "RASH", None, "Y"), ("s6", None, "RASH", "MILD", "Y"),
]


def test_severity_worked_example(spark):
    got = {(r.TRT01A, r.AESEV): (r.Count, round(r.Percent, 6)) for r in safety.severity_distribution(_adae(spark, WORKED)).collect()}
    assert got == {("A", "MILD"): (2, 0.5), ("A", "SEVERE"): (1, 0.25), ("A", None): (1, 0.25), ("B", "MODERATE"): (1, 1.0)}


def test_incidence_worked_example(spark):
    got = {
        (r.TRT01A, r.AEDECOD): (r.n, r.total_n, round(r.proportion, 6), round(r.se, 6), round(r.lower, 6), round(r.upper, 6))
        for r in safety.top_ae_incidence(_adae(spark, WORKED), k=2).collect()
    }
    assert got == {
        ("A", "RASH"): (2, 3, 0.666667, 0.272166, 0.133222, 1.0),
        ("B", "COUGH"): (1, 2, 0.5, 0.353553, 0.0, 1.0),
        ("B", "RASH"): (1, 2, 0.5, 0.353553, 0.0, 1.0),
    }


def test_wald_unclamped(spark):
    df = spark.createDataFrame([Row(n=5, total_n=20)])
    r = safety.with_wald(df).collect()[0]
    assert round(r.lower, 6) == 0.060224 and round(r.upper, 6) == 0.439776


def test_stacked_bar_tops_out_at_arm_total(spark):
    rows = safety.stacked_bar_data(_adae(spark, WORKED)).collect()
    a = sorted((r.ymin, r.ymax, r.AESEV) for r in rows if r.TRT01A == "A")
    assert a == [(0, 1, None), (1, 2, "SEVERE"), (2, 4, "MILD")]


def test_exact_interval_contains_estimate(spark, sf01):
    rows = jobs.incidence_exact_ci(spark, sf01).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.lower <= r.proportion <= r.upper <= 1.0


def test_exact_interval_known_values():
    from clintab.functions.stats import clopper_pearson

    lo, hi = clopper_pearson(5, 20)
    assert abs(lo - 0.0865715) < 1e-6 and abs(hi - 0.4910459) < 1e-6
    assert clopper_pearson(0, 10)[0] == 0.0 and clopper_pearson(10, 10)[1] == 1.0


def test_approx_incidence_within_bounds(spark, sf01):
    exact = {(r.TRT01A, r.AEDECOD): r.n for r in jobs.subject_incidence(spark, sf01).collect()}
    approx = {(r.TRT01A, r.AEDECOD): r.n_approx for r in jobs.approx_subject_incidence(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
        if n <= 100:
            assert approx[k] == n


def test_summary_counts_recounted_not_summed(spark):
    adae = _adae(spark, [("s1", "A", "RASH", "MILD", "Y"), ("s1", "A", "ITCH", "MILD", "Y")])
    adsl = spark.createDataFrame([("T01", "s1", "X", "A", "A", "Y"), ("T01", "s2", "X", "A", "A", "Y")],
                                 "STUDYID string, USUBJID string, SITEID string, TRT01P string, TRT01A string, SAFFL string")
    rows = safety.teae_summary_table(adae, adsl).collect()
    soc = [r for r in rows if r.level == "SOC" and r.arm == "A"][0]
    assert soc.n == 1 and soc.N == 2 and soc.pct == 50.0
    assert sorted(r.row_order for r in rows if r.arm == "Total") == [1, 2, 3, 4]


def test_worst_severity_worked_example(spark):
    got = {(r.TRT01A, r.AEDECOD, r.AESEV): (r.n, round(r.Percent, 6)) for r in safety.worst_severity(_adae(spark, WORKED)).collect()}
    assert got == {("A", "RASH", "SEVERE"): (1, 0.5), ("A", "RASH", "MILD"): (1, 0.5),
                   ("A", "NAUSEA", None): (1, 1.0), ("B", "COUGH", "MODERATE"): (1, 1.0), ("B", "RASH", None): (1, 1.0)}


def test_forest_rows_start_with_arm_and_term(spark, sf001):
    from clintab.jobs import safety

    assert safety.forest_plot_data(spark, sf001).columns == [
        "TRT01A", "AEDECOD", "n", "total_n", "proportion", "se", "lower", "upper", "position", "pct_label", "overall_n",
    ]


@pytest.mark.parametrize("name", ["teae_summary_table", "teae_summary_table_by_study"])
def test_summary_can_be_written_with_its_own_names(spark, sf001, tmp_path, name):
    table = getattr(jobs, name)(spark, sf001)
    table.write.parquet(str(tmp_path / "out"))
    back = table.sparkSession.read.parquet(str(tmp_path / "out"))
    assert back.columns == table.columns and {"n", "N"} <= set(back.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
