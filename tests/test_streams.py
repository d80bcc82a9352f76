"""Streams survive a stop and restart and end where a batch job ends."""

import datetime
import math

from pyspark.sql import functions as F

from blotter.operators import clean, corrections
from blotter.plans import stream_jobs
from blotter.plans.inputs import raw_reports
from blotter.schema import INCIDENT_REPORTS, REPORT_CORRECTIONS
from blotter.sources import tables
from blotter.streaming import jobs, sinks
from blotter.streaming.feed import read_feed, stage_feed


def _rows(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
        key=repr,
    )


def test_ingest_restart_equals_full_clean(spark, sf0001):
    got = stream_jobs.incremental_ingest_restart(spark, sf0001, stop_after_batches=1)
    want = clean.clean_incidents(raw_reports(spark, sf0001))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_hourly_counts_restart_and_totals(spark, sf0001):
    got = stream_jobs.stream_hourly_district_counts(spark, sf0001, stop_after_batches=1)
    n_clean = clean.clean_incidents(raw_reports(spark, sf0001)).count()
    totals = got.agg(F.sum("incident_count"), F.sum("late_count")).collect()[0]
    assert totals[0] + totals[1] == n_clean
    again = stream_jobs.stream_hourly_district_counts(spark, sf0001)
    assert _rows(got) == _rows(again)


def test_arrival_lateness_counts_every_row(spark, sf0001):
    got = stream_jobs.stream_arrival_lateness(spark, sf0001, stop_after_batches=2)
    totals = got.agg(F.sum("arrived"), F.sum("clean")).collect()[0]
    assert totals[0] == raw_reports(spark, sf0001).count()
    assert totals[1] == clean.clean_incidents(raw_reports(spark, sf0001)).count()


def test_corrections_stream_equals_batch(spark, sf0001):
    got = stream_jobs.stream_corrections_upsert(spark, sf0001, stop_after_batches=1, block_size=50)
    current = corrections.latest_reports(raw_reports(spark, sf0001))
    want = corrections.apply_corrections(current, tables.report_corrections(spark, sf0001))
    assert _rows(got) == _rows(want.select(*got.columns))


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_a_batch_stores_only_the_incidents_it_touches(spark, scratch):
    # Made up for the test: 40 incidents of one id block, an update and a delete.
    day = datetime.datetime(2024, 5, 1)
    reports = _table(spark, INCIDENT_REPORTS, [{"incident_id": i, "category": "THEFT", "ingested_at": day} for i in range(40)])
    changes = [{"correction_id": i, "incident_id": i, "op": op, "category": "ARSON", "changed_at": day, "received_at": day} for i, op in ((1, "update"), (2, "delete"))]
    feed = stage_feed(_table(spark, REPORT_CORRECTIONS, changes), "received_at", f"{scratch}/feed")
    base, changed = f"{scratch}/base", f"{scratch}/changes"
    jobs.store_incident_table(reports, base, 1000)
    jobs.corrections_upsert_stream(spark, feed, base, f"{scratch}/net", changed, f"{scratch}/checkpoint", 1000)
    assert spark.read.parquet(changed).count() == 2
    found = {r.incident_id: r.category for r in jobs.current_incidents(spark, base, changed).collect()}
    assert found == {i: "ARSON" if i == 1 else "THEFT" for i in range(40) if i != 2}


def test_latest_version_of_each_group_counts(spark, scratch):
    # Made up for the test: changed groups per batch, with a null key.
    schema = "k string, n bigint"
    assert sinks.latest_groups(spark, f"{scratch}/log", schema, ["k"]).collect() == []
    for i, rows in enumerate([[("a", 1), ("b", 2)], [("a", 4), (None, 1)], [("c", 5)], [(None, 3)], [(None, 3)]]):
        sinks.write_batch(spark.createDataFrame(rows, schema), f"{scratch}/log", min(i, 3))
    assert {r.k: r.n for r in sinks.latest_groups(spark, f"{scratch}/log", schema, ["k"]).collect()} == {"a": 4, "b": 2, "c": 5, None: 3}


def test_batches_follow_arrival_order(spark, sf0001, scratch):
    feed = stage_feed(raw_reports(spark, sf0001), "ingested_at", f"{scratch}/feed", files=6)
    spans = []

    def note(batch, _):
        spans.append(tuple(batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()))

    query = read_feed(spark, feed, INCIDENT_REPORTS, 60).writeStream.foreachBatch(note).trigger(availableNow=True).start()
    query.awaitTermination()
    assert len(spans) > 2 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_streams_over_empty_tables(spark, sf0001, tmp_path):
    for name in ("incident_reports", "report_corrections"):
        tables.read_table(spark, sf0001, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (
        stream_jobs.incremental_ingest_restart,
        stream_jobs.stream_hourly_district_counts,
        stream_jobs.stream_arrival_lateness,
        stream_jobs.stream_corrections_upsert,
    ):
        empty = job(spark, str(tmp_path))
        assert empty.count() == 0 and len(empty.columns) >= 4
