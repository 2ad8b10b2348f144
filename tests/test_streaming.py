"""Streams and incremental merges end where the batch corpus build ends, across restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import normalize_rows
from namefold.operators import survey
from namefold.plans import stream_jobs, survey_jobs
from namefold.sources.tables import SURVEY_RESPONSES
from namefold.streaming import incremental, survey_streams


def _rows(day: int, n: int):
    # Made-up survey rows for the test: repeats, quotes, blank and null names, odd area parts.
    base = datetime(2003, 3, 1, 8, 0, 0)
    names = ['ESC "SOL"', "ESC  SOL", None, "   ", "3 DE NOVIEMBRE", "#.-", "O'NEIL  ", "esc sol"]
    out = []
    for i in range(n):
        collected = base + timedelta(days=day, minutes=i)
        late = 45 if i % 7 == 0 else 0
        out.append((day * 1000 + i, ["17", " 1", "9A"][i % 3], "01", ["50", "117", None][i % 3], "5",
                    names[i % len(names)], None if i % 11 == 0 else collected,
                    collected + timedelta(hours=3, days=late), f"day-{day:03d}.tsv"))
    return out


def _write_day(spark, folder: str, day: int, n: int = 40):
    df = spark.createDataFrame(_rows(day, n), SURVEY_RESPONSES)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"day={day:03d}"))


def _all(spark, days, n=40):
    rows = [r for d in days for r in _rows(d, n)]
    return spark.createDataFrame(rows, SURVEY_RESPONSES)


def test_stream_corpus_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, store, ck = f"{root}/src", f"{root}/store", f"{root}/ck"
    for d in range(3):
        _write_day(spark, src, d)
    survey_streams.stream_corpus(spark, f"{src}/*", store, ck)
    for d in range(3, 6):
        _write_day(spark, src, d)
    got = survey_streams.stream_corpus(spark, f"{src}/*", store, ck)
    expected = survey.build_corpus(_all(spark, range(6)))
    assert normalize_rows(got.collect()) == normalize_rows(expected.collect())


def test_replayed_batch_counts_once(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    table = survey_streams.corpus_table(spark, f"{root}/t")
    batch = survey_streams.corpus_counts(_all(spark, [0]))
    table.upsert(batch, 0)
    table.upsert(batch, 0)
    table.upsert(survey_streams.corpus_counts(_all(spark, [1])), 1)
    table.upsert(survey_streams.corpus_counts(_all(spark, [1])), 1)
    expected = survey.build_corpus(_all(spark, [0, 1]))
    assert normalize_rows(table.read().collect()) == normalize_rows(expected.collect())


def test_new_spellings_and_daily_counts(spark):
    root = tempfile.mkdtemp(prefix="spell-")
    src = f"{root}/src"
    for d in range(4):
        _write_day(spark, src, d)
    raw = _all(spark, range(4))
    got = survey_streams.stream_new_spellings(spark, f"{src}/*", f"{root}/s", f"{root}/ck1")
    rows = survey_streams._keyed(raw).where(F.col("name").isNotNull()).collect()
    expected = {}
    for r in rows:
        k = (r.area, r.name)
        first, form, n = expected.get(k, (r.received_at, r.form_id, 0))
        if (r.received_at, r.form_id) < (first, form):
            first, form = r.received_at, r.form_id
        expected[k] = (first, form, n + 1)
    assert {(r.area, r.name): (r.first_received_at, r.first_form_id, r.responses) for r in got.collect()} == expected
    daily = survey_streams.stream_daily_counts(spark, f"{src}/*", f"{root}/d", f"{root}/ck2")
    exp_daily = {}
    for r in survey_streams._keyed(raw).where(F.col("collected_at").isNotNull()).collect():
        day = r.collected_at.date()
        deadline = datetime.combine(day, datetime.min.time()) + timedelta(days=31)
        f, dr = exp_daily.get((r.area, day), (0, 0))
        exp_daily[(r.area, day)] = (f + (r.received_at <= deadline), dr + (r.received_at > deadline))
    assert {(r.area, r.day): (r.forms, r.dropped) for r in daily.collect()} == exp_daily
    finished = spark.read.parquet(f"{root}/d/finished").collect()
    assert finished and set(finished[0].asDict()) == {"area", "day", "forms", "batch_id"}
    keys = [(r.area, r.day) for r in finished]
    assert len(keys) == len(set(keys)) and set(keys) <= set(exp_daily)
    newest = max(r.received_at for r in raw.collect())
    for r in finished:
        assert datetime.combine(r.day, datetime.min.time()) + timedelta(days=31) < newest


def test_incremental_merge_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    first = _all(spark, range(3))
    incremental.merge_new_files(first, f"{root}/store")
    again = incremental.merge_new_files(_all(spark, range(5)), f"{root}/store")
    twice = incremental.merge_new_files(_all(spark, range(5)), f"{root}/store")
    expected = survey.build_corpus(_all(spark, range(5)))
    assert normalize_rows(again.collect()) == normalize_rows(expected.collect())
    assert normalize_rows(twice.collect()) == normalize_rows(expected.collect())


def test_stopped_merge_loses_no_file(spark, monkeypatch):
    """A run stops after the corpus was compacted, before the file list is written; then a file arrives."""
    store = f"{tempfile.mkdtemp(prefix='merge-')}/store"
    monkeypatch.setattr(incremental.SnapshotTable.__init__, "__defaults__", (2,))
    incremental.merge_new_files(_all(spark, range(1)), store)
    files_table = incremental._files_table

    def stopping(*args):
        table = files_table(*args)
        table.upsert = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
        return table

    monkeypatch.setattr(incremental, "_files_table", stopping)
    with pytest.raises(RuntimeError):
        incremental.merge_new_files(_all(spark, range(2)), store)
    monkeypatch.setattr(incremental, "_files_table", files_table)
    for _ in range(2):
        got = incremental.merge_new_files(_all(spark, range(3)), store)
        assert normalize_rows(got.collect()) == normalize_rows(survey.build_corpus(_all(spark, range(3))).collect())


@pytest.mark.parametrize("job", [stream_jobs.survey_stream_corpus, stream_jobs.corpus_incremental_merge])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jobs_equal_batch_corpus(spark, request, which, job):
    base = request.getfixturevalue(which)
    got = job(spark, base)
    expected = survey_jobs.corpus(spark, base)
    assert normalize_rows(got.collect()) == normalize_rows(expected.collect())


def test_layers_compact_and_replay(spark):
    root = tempfile.mkdtemp(prefix="layers-")
    table = survey_streams.corpus_table(spark, f"{root}/t")
    table.compact_every = 3
    for day in range(7):
        batch = survey_streams.corpus_counts(_all(spark, [day]))
        table.upsert(batch, day)
        if day == 4:
            table.upsert(batch, day)
    expected = survey.build_corpus(_all(spark, range(7)))
    assert normalize_rows(table.read().collect()) == normalize_rows(expected.collect())
    as_of_two = survey.build_corpus(_all(spark, range(3)))
    assert normalize_rows(table.read(2).collect()) == normalize_rows(as_of_two.collect())


def test_empty_source_gives_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    os.makedirs(f"{root}/src")
    corpus = survey_streams.stream_corpus(spark, f"{root}/src", f"{root}/c", f"{root}/ck1")
    daily = survey_streams.stream_daily_counts(spark, f"{root}/src", f"{root}/d", f"{root}/ck2")
    assert corpus.count() == 0 and corpus.columns == ["area", "name", "occurrences"]
    assert daily.count() == 0 and daily.columns == ["area", "day", "forms", "dropped"]


@pytest.mark.parametrize("job, aggregate", [
    (survey_streams.stream_corpus, survey_streams.corpus_counts),
    (survey_streams.stream_new_spellings, survey_streams.spelling_firsts)])
def test_waiting_files_share_a_batch(spark, job, aggregate):
    root = tempfile.mkdtemp(prefix="batches-")
    for d in range(5):
        _write_day(spark, f"{root}/src", d)
    expected = normalize_rows(aggregate(_all(spark, range(5))).collect())
    for limit, batches in ((None, 1), (2, 3)):
        got = job(spark, f"{root}/src/*", f"{root}/store-{limit}", f"{root}/ck-{limit}", files_per_batch=limit)
        assert normalize_rows(got.collect()) == expected
        assert len(survey_streams.corpus_table(spark, f"{root}/store-{limit}").versions()) == batches
