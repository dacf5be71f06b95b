"""Properties of the jobs that hold whatever the data: brute-force agreement,
bounds, numbering, independence from partitioning, and plan shape."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clintab.jobs import disposition as ds_jobs
from clintab.jobs import safety as s_jobs
from clintab.jobs import subject_level as sl_jobs
from clintab.plans import safety

ADAE = ("STUDYID string, USUBJID string, AESEQ bigint, TRT01A string, AETERM string, AEDECOD string, "
        "AESOC string, AESEV string, AESER string, TRTEMFL string, ASTDT date")

# Made-up records: few subjects, arms and terms so ties and repeats are common.
record = st.tuples(
    st.sampled_from(["s1", "s2", "s3", "s4", "s5", None]),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["RASH", "COUGH", "NAUSEA", "rash", "HEADACHE", None]),
    st.sampled_from(["MILD", "MODERATE", "SEVERE", "Mild", None]),
    st.sampled_from(["Y", "N", None]),
)


def _brute_incidence(rows, k):
    subj = defaultdict(set)
    for u, arm, term, _, fl in rows:
        if fl == "Y" and u and arm and term:
            subj[(arm, term)].add(u)
    totals = defaultdict(int)
    for (arm, term), s in subj.items():
        totals[term] += len(s)
    top = sorted(totals, key=lambda t: (-totals[t], t))[:k]
    denom = defaultdict(set)
    for u, arm, *_ in rows:
        if arm is not None and u is not None:
            denom[arm].add(u)
    return {(a, t): (len(s), len(denom[a])) for (a, t), s in subj.items() if t in top}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=0, max_size=30), st.integers(min_value=1, max_value=4))
def test_top_incidence_matches_brute_force(spark, rows, k):
    df = spark.createDataFrame([("T", u, i, a, t, t, "SOC", sev, "N", fl, None)
                                for i, (u, a, t, sev, fl) in enumerate(rows)], ADAE)
    got = {(r.TRT01A, r.AEDECOD): (r.n, r.total_n) for r in safety.top_ae_incidence(df, k).collect()}
    assert got == _brute_incidence(rows, k)


def test_intervals_are_bounded(spark, sf01):
    for name in ["wald_interval", "top_ae_incidence", "top_ae_incidence_by_study", "incidence_exact_ci"]:
        for r in getattr(s_jobs, name)(spark, sf01).collect():
            assert 0.0 <= r.lower <= r.proportion <= r.upper <= 1.0, (name, r)


def test_shares_sum_to_one_whatever_the_partitioning(spark, sf01):
    from clintab.sources.tables import load_domain
    adae = load_domain(spark, sf01, "adae")
    a = safety.severity_distribution(adae)
    b = safety.severity_distribution(adae.repartition(5, "AESEQ"))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    sums = a.groupBy("TRT01A").agg(F.sum("Percent").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_sequence_numbers_are_one_to_n(spark, sf01):
    ds = ds_jobs.build_ds(spark, sf01)
    per = ds.groupBy("USUBJID").agg(F.count(F.lit(1)).alias("n"), F.min("DSSEQ").alias("lo"),
                                    F.max("DSSEQ").alias("hi"), F.count_distinct("DSSEQ").alias("d"))
    assert per.where("lo <> 1 OR hi <> n OR d <> n").count() == 0
    assert ds.where("DSSTDY = 0").count() == 0
    ae = sl_jobs.sequence_number(spark, sf01)
    per = ae.groupBy("STUDYID", "USUBJID").agg(F.count(F.lit(1)).alias("n"), F.max("NEWSEQ").alias("hi"),
                                               F.count_distinct("NEWSEQ").alias("d"))
    assert per.where("hi <> n OR d <> n").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
