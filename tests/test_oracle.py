"""Each job with a SQL statement of its result equals that statement on DuckDB."""

import os

import pytest

from fleetpulse.plans import capture, detection, fleet, headers, series, telemetry
from fleetpulse.plans import sql as S
from fleetpulse.sources.bundles import InvalidBundle
from tests.compare import assert_same, duck

JOBS = {}
for module in (capture, detection, fleet, headers, series, telemetry):
    for name in S.available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

STORES = ["sf0.001", "odd"]


@pytest.mark.parametrize("store", STORES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, store, name):
    tables = os.path.join(data_root, store)
    if not os.path.isdir(tables):
        pytest.skip(f"no {store} store")
    try:
        got = JOBS[name](spark, tables)
    except InvalidBundle as exc:
        # A store may hold a damaged detector; scoring must refuse it, and the
        # bundle check must report that detector invalid.
        checks = {r.model_id: r.valid for r in detection.validate_detector_bundle(spark, tables).collect()}
        assert any(not ok and str(mid) in str(exc) for mid, ok in checks.items())
        return
    assert_same(got, duck(tables, S.statement(name)))


def test_every_statement_has_a_job():
    assert set(S.available()) <= set(JOBS)
