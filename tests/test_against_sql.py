"""Every job with reference SQL, compared with DuckDB over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys, when present.
"""

import os

import pytest

from waterbalance.plans import catalog, expected_sql

from tests.compare import assert_matches_sql
from tests.conftest import data_root

# Job name -> catalog function name where they differ.
RENAMED = {
    "country_from_name": "name_countries", "half_month_start": "half_month_starts",
    "period_start_label": "period_start_labels", "absolute_gap": "requirement_gaps",
    "trend_label": "trend_labels",
}

JOBS = sorted(
    name.lower() for name in dir(expected_sql)
    if name.isupper() and not name.startswith("_")
    and callable(getattr(catalog, RENAMED.get(name.lower(), name.lower()), None)))

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, job, folder):
    data_dir = os.path.join(data_root(), folder)
    run = getattr(catalog, RENAMED.get(job, job))
    assert_matches_sql(run(spark, data_dir), data_dir, getattr(expected_sql, job.upper()))


def test_every_job_is_covered():
    assert len(JOBS) >= 60
