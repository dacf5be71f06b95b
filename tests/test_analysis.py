"""Each analysis job against its SQL statement on two table sets."""

import pytest

from clintab.jobs import analysis
from tests.oracle import assert_same, duck

JOBS = [
    "time_to_first_ae", "study_conformance_report", "build_advs", "build_adae", "apply_data_cut", "adsl_compare",
    "vital_signs_change_table", "demographics_table", "ae_risk_vs_placebo",
    "ae_episodes", "ae_last_dose", "deidentify_tables", "vs_ancova",
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_its_statement(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    got = getattr(analysis, name)(spark, data)
    assert got.count() > 0
    assert_same(got, duck(data), getattr(analysis, f"{name.upper()}_SQL"))
