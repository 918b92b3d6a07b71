"""Raw-to-bronze jobs against a brute-force Python reading of the landed files."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from collections import Counter
from pathlib import Path
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest

from shoplake import jobs
from shoplake.functions.times import parse_event_time
from shoplake.plans import bronze
from shoplake.schemas import BRONZE_TABLES, stream_field_names
from shoplake.sources.lake import read_bronze
from tests.compare import normalise


def _latest_files(tables: str) -> dict[str, str]:
    rows = pq.read_table(Path(tables) / "landed_files.parquet").to_pylist()
    best: dict[str, tuple] = {}
    for r in rows:
        key = unquote_plus(r["object_key"])
        cand = (r["landed_time"], r["body"])
        if key not in best or cand > best[key]:
            best[key] = cand
    return {k: v[1] for k, v in best.items()}


def _events(body: str):
    """The file's events as (element, dict) pairs, or None when corrupt."""
    text = body[1:] if body.startswith("﻿") else body
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if isinstance(doc, dict):
        return [(0, doc)]
    if isinstance(doc, list) and all(isinstance(e, dict) for e in doc):
        return list(enumerate(doc))
    return None


def _stream(key: str):
    parts = key.split("/")
    return parts[1] if len(parts) > 2 and parts[0] == "raw" and parts[1] else None


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_bronze_ingest_files(spark, request, which):
    tables = request.getfixturevalue(which)
    want = {}
    for key, body in _latest_files(tables).items():
        events = _events(body)
        if events is None:
            want[(key, 0)] = (None, None, None, "CORRUPT")
            continue
        for i, ev in events:
            pick = tuple(ev.get(f) if isinstance(ev.get(f), str) else None
                         for f in ("event_id", "event_type", "event_time"))
            want[(key, i)] = (*pick, "PROCESSED")
    got_df = jobs.bronze_ingest_files(spark, tables)
    assert got_df.select("bronze_processed_time").distinct().count() == 1
    got = {(r["object_key"], r["element"]): (r["event_id"], r["event_type"], r["event_time"], r["processing_status"])
           for r in got_df.collect()}
    assert got == want
    for r in got_df.filter("processing_status = 'PROCESSED'").collect():
        assert isinstance(json.loads(r["raw"]), dict)
        assert r["stream"] == _stream(r["object_key"])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_bronze_ingest_log(spark, request, which):
    tables = request.getfixturevalue(which)
    want = set()
    for key, body in _latest_files(tables).items():
        events = _events(body)
        if events is None:
            continue
        date = key.split("date=", 1)[1].split("/", 1)[0] if "date=" in key else None
        dest = f"bronze/{_stream(key)}/date={date}/{key.rsplit('/', 1)[-1]}"
        for i, ev in events:
            def text(name, placeholder):
                if name not in ev:
                    return placeholder
                v = ev[name]
                return None if v is None else (v if isinstance(v, str) else json.dumps(v))
            want.add((key, i, text("event_id", "NO_EVENT_ID"), text("event_type", "UNKNOWN"), dest))
    got = {tuple(r) for r in jobs.bronze_ingest_log(spark, tables).collect()}
    assert got == want


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "frac"
    if isinstance(v, str):
        return "str"
    return "other"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_discover_schema_and_drift(spark, request, which):
    tables = request.getfixturevalue(which)
    kinds: dict[tuple, set] = {}
    objects = Counter()
    holding = Counter()
    for key, body in _latest_files(tables).items():
        events = _events(body)
        if events is None:
            continue
        stream = _stream(key)
        for _, ev in events:
            objects[stream] += 1
            for k, v in ev.items():
                kinds.setdefault((stream, k), set()).add(_kind(v))
                holding[(stream, k)] += 1
    want = set()
    for stream in {s for s, _ in kinds}:
        names = sorted(k for s, k in kinds if s == stream)
        for pos, name in enumerate(names, 1):
            ks = kinds[(stream, name)] - {"null"}
            if ks and ks <= {"int", "frac"}:
                t = "double" if "frac" in ks else "bigint"
            elif ks == {"bool"}:
                t = "boolean"
            else:
                t = "string"
            want.add((stream, pos, name, t))
    got = {tuple(r) for r in jobs.discover_schema(spark, tables).collect()}
    assert got == want

    drift = set()
    for stream in BRONZE_TABLES:
        declared = stream_field_names(stream)
        for (s, k), n in holding.items():
            if s == stream and k not in declared:
                drift.add((stream, k, "extra", n))
        for f in declared:
            lacking = objects[stream] - holding[(stream, f)]
            if lacking > 0:
                drift.add((stream, f, "missing", lacking))
    got = {tuple(r) for r in jobs.schema_drift_report(spark, tables).collect()}
    assert got == drift


# Made-up bodies: what each one's file becomes.
BODIES = {
    '{"event_id": "a"}': ["PROCESSED"], '[{"event_id": "a"}, {"event_id": "b"}]': ["PROCESSED", "PROCESSED"],
    ' \n{"event_id": "a"}\n': ["PROCESSED"], '{"event_id": "x", "event_id": "a"}': ["PROCESSED"], "[]": [],
    '{"event_id": "a"}]': ["CORRUPT"], '{"event_id": "a"}] junk [': ["CORRUPT"], '[{"event_id": "a"}]]': ["CORRUPT"],
    '{"event_id": "a"}, {"event_id": "b"}': ["CORRUPT"], '{"event_id": "a"} 7': ["CORRUPT"], '{"event_id": "a"},': ["CORRUPT"],
    '[{"event_id": "a"}, 3]': ["CORRUPT"], '{"event_id": "a"': ["CORRUPT"], "": ["CORRUPT"], "  ": ["CORRUPT"], "null": ["CORRUPT"],
}


def test_only_whole_bodies_are_processed(spark):
    rows = [(f"raw/orders/date=2026-01-01/{i}.json", body, dt.datetime(2026, 1, 1)) for i, body in enumerate(BODIES)]
    landed = spark.createDataFrame(rows, "object_key string, body string, landed_time timestamp")
    events = bronze.bronze_events(landed, dt.datetime(2026, 1, 1)).collect()
    for i, (body, want) in enumerate(BODIES.items()):
        got = [e for e in events if e["object_key"].endswith(f"/{i}.json")]
        assert [e["processing_status"] for e in got] == want, body
        assert all(e["event_id"] in ("a", "b") for e in got if e["processing_status"] == "PROCESSED")


def test_types_come_from_the_top_level_alone(spark):
    bodies = ['{"a": 1, "n": {"a": 2.5}, "b": 250.0, "c": 1, "c": 2.0}', '[{"a": 3, "d": 1}, {"d": 1.0, "a": 4}]']
    rows = [(f"raw/orders/date=2026-01-01/{i}.json", body, dt.datetime(2026, 1, 1)) for i, body in enumerate(bodies)]
    found = bronze.discover_schema(spark.createDataFrame(rows, "object_key string, body string, landed_time timestamp"))
    assert {r["column_name"]: r["type"] for r in found.collect()} == {"a": "bigint", "n": "string", "b": "double", "c": "double", "d": "double"}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_exported_events_can_be_replayed(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    events = {s: read_bronze(spark, tables, s) for s in ("orders", "delivery")}
    counts = bronze.export_raw_json(spark, events, str(tmp_path)).collect()
    for stream, before in events.items():
        assert normalise(bronze.replay_raw_json(spark, str(tmp_path), stream).collect()) == normalise(before.collect())
        assert sum(r["events"] for r in counts if r["stream"] == stream) == before.count()
        days = before.groupBy(parse_event_time("event_time").cast("date").alias("day")).count().collect()
        assert {r["event_date"]: r["events"] for r in counts if r["stream"] == stream} == {r["day"]: r["count"] for r in days}


def test_exported_files_are_compressed_lines(spark, sf001, tmp_path):
    events = read_bronze(spark, sf001, "orders")
    bronze.export_raw_json(spark, {"orders": events}, str(tmp_path))
    files = [p for p in tmp_path.rglob("part-*") if p.is_file()]
    lines = [json.loads(line) for p in files for line in gzip.open(p, "rt", encoding="utf-8")]
    assert len(lines) == events.count() > 0
    assert all(set(line) == set(events.columns) for line in lines)  # nulls are written too


def test_files_of_one_document_each_can_be_replayed(spark, tmp_path):
    folder = tmp_path / "orders" / "date=2026-01-01"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text('{\n "event_id": "a",\n "quantity": 2\n}')
    (folder / "b.json").write_text('[{"event_id": "b"},\n {"event_id": "c"}]')
    found = bronze.replay_raw_json(spark, str(tmp_path), "orders", documents=True)
    assert {(r["event_id"], r["quantity"]) for r in found.collect()} == {("a", 2), ("b", None), ("c", None)}
