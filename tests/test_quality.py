"""Data-quality jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.plans import reference_sql as R

from .compare import assert_same, duck

CASES = [
    ("rejected_events", R.REJECTED_EVENTS),
    ("data_quality_report", R.DATA_QUALITY_REPORT),
    ("late_arrival_report", R.LATE_ARRIVAL_REPORT),
    ("enum_value_audit", R.ENUM_VALUE_AUDIT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_reference(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_kept_plus_rejected_equals_read(spark, request, which):
    tables = request.getfixturevalue(which)
    rejected = jobs.rejected_events(spark, tables).groupBy("source").count().collect()
    by_source = {r["source"]: r["count"] for r in rejected}
    con = duck(tables)
    for job, table in (("silver_orders", "order_events"), ("silver_payments", "payment_events"),
                       ("silver_cart", "cart_events")):
        kept = getattr(jobs, job)(spark, tables).count()
        read = con.execute(f"SELECT COUNT(*) FROM {table}").fetchone()[0]
        assert kept + by_source.get(job, 0) == read
