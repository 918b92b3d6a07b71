"""Reports published from gold tables equal those built from bronze, and their log adds up."""

from __future__ import annotations

from pathlib import Path

import pytest

from shoplake import jobs
from shoplake.plans import pipeline, publishing
from tests.compare import normalise


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reports_from_stored_gold(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    pipeline.refresh_lake(spark, tables, f"{tmp_path}/lake")
    for _ in range(2):
        log = {r["report"]: r for r in publishing.publish_reports(spark, f"{tmp_path}/lake/gold", f"{tmp_path}/reports").collect()}
    assert len({log[r]["control_total"] for r in ("kpi_summary", "revenue_trend", "realtime_sales_analysis")}) == 1
    for name, (_, mart, measure) in publishing.REPORTS.items():
        stored = spark.read.parquet(f"{tmp_path}/reports/{name}").collect()
        assert normalise(stored) == normalise(getattr(jobs, name)(spark, tables).collect())
        values = [r[measure] for r in stored if r[measure] is not None]
        assert (log[name]["mart"], log[name]["rows"], log[name]["control_total"]) == (mart, len(stored), sum(values) if values else None)
    plan = publishing.REPORTS["kpi_summary"].build(spark.read.parquet(f"{tmp_path}/lake/gold/sales_summary")).inputFiles()
    assert {Path(f).parent.name for f in plan} == {"sales_summary"}
