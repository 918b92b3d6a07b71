"""Merged raw files and erased personal data, against plain Python over the input, also after a run that broke off."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from shoplake import jobs
from shoplake.functions.times import parse_event_time
from shoplake.plans import privacy, raw_files
from shoplake.schemas import BRONZE_TABLES, STREAMS
from shoplake.sources import editions
from shoplake.sources.lake import read_bronze, read_table
from tests.compare import normalise
from tests.test_bronze import _events, _latest_files, _stream


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merged_files_hold_every_event_once(spark, request, tmp_path, monkeypatch, which):
    tables = request.getfixturevalue(which)
    landed, target = read_table(spark, tables, "landed_files"), str(tmp_path)
    want, groups, unreadable = Counter(), defaultdict(lambda: [0, 0, 0]), set()
    for key, body in _latest_files(tables).items():
        events = _events(body)
        day = key.split("date=", 1)[1].split("/", 1)[0] if "date=" in key else None
        group = groups[_stream(key), day]
        group[0] += 1
        if events is None:
            group[2] += 1
            unreadable.add((key, body.removeprefix("﻿")))
        for _, event in events or []:
            want[json.dumps(event)] += 1
            group[1] += 1
    for _ in range(2):
        raw_files.merge_landed_files(spark, landed, target)
        lines, aside = raw_files.merged_files(spark, target)
        assert Counter(json.dumps(json.loads(r["value"])) for r in lines.collect()) == want
        assert {(r["object_key"], r["raw"]) for r in aside.collect()} == unreadable
    report = raw_files.merge_report(landed, lines, aside).collect()
    assert {(r["stream"], r["file_date"] and str(r["file_date"])): list(r)[2:] for r in report} == {
        group: [*counts, min(1, counts[1])] for group, counts in groups.items()}

    monkeypatch.setattr(raw_files, "name_current", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        raw_files.merge_landed_files(spark, landed.limit(3), target)
    assert raw_files.merged_files(spark, target)[0].count() == want.total()


def test_large_groups_are_split_by_size(spark, tmp_path):
    rows = [(f"raw/orders/date=2026-03-0{1 + (n > 1)}/{n}.json", json.dumps({"event_id": "x" * 90, "n": n}), datetime(2026, 3, 1)) for n in range(60)]
    landed = spark.createDataFrame(rows, "object_key string, body string, landed_time timestamp")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():  # so that the test's small parts aren't put together again
            spark.conf.set(name, value)
        raw_files.merge_landed_files(spark, landed, str(tmp_path), file_bytes=1000)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    report = raw_files.merge_report(landed, *raw_files.merged_files(spark, str(tmp_path))).collect()
    few, many = sorted(report, key=lambda r: r["file_date"])
    assert (few["events"], few["output_files"], many["events"]) == (2, 1, 58) and 2 <= many["output_files"] <= 7


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_only_inactive_customers_lose_their_data(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    before = {BRONZE_TABLES[s]: read_bronze(spark, tables, s) for s in STREAMS if s != "inventory"}
    rows = {name: df.withColumn("_at", parse_event_time("event_time")).collect() for name, df in before.items()}
    latest: dict = {}
    for r in (r for own in rows.values() for r in own if r["_at"]):
        latest[r["customer_id"]] = max(latest.get(r["customer_id"], r["_at"]), r["_at"])
    end = max(latest.values())
    gone = {c for c, at in latest.items() if c is not None and at < end - timedelta(days=90)}
    assert gone
    want, report = {}, set()
    for name, own in rows.items():
        columns = before[name].columns
        want[name] = [tuple(None if c in privacy.PERSONAL and r["customer_id"] in gone else r[c] for c in columns) for r in own]
        personal = [columns.index(c) for c in privacy.PERSONAL if c in columns]
        erased = [r["customer_id"] for r in own if r["customer_id"] in gone]
        report.add((name, len(own), len(erased), len(set(erased)), sum(any(r[i] is not None for i in personal) for r in want[name])))
    tables_now = before
    for _ in range(2):
        assert {tuple(r) for r in privacy.erase_inactive_customers(spark, tables_now, str(tmp_path)).collect()} == report
        folder = editions.current_edition(spark, str(tmp_path))
        tables_now = {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in before.items()}
        for name, df in tables_now.items():
            assert normalise(df.collect()) == normalise(want[name])


def test_jobs_return_their_reports(spark, sf001):
    assert jobs.compact_raw_files(spark, sf001).columns == ["stream", "file_date", "files", "events", "corrupt_files", "output_files"]
    assert jobs.erase_inactive_customers(spark, sf001).count() == 6
