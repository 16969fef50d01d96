"""Streaming jobs: micro-batches, a stop and a restart must end exactly where the batch jobs are."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from corpus_builder import T0, write_corpus
from oracle import spark_rows
from tallyloom.functions.keywords import InvalidKeywordList
from tallyloom.plans import corpus_jobs, reports, staged_jobs, streaming_jobs
from tallyloom.streaming.state import BucketedTable

# Made-up pages; Alpha is uploaded again later with other text.
DOCS = {
    "data/states/Alpha": "education education politics\nsports",
    "data/states/Bravo": "sports sports politics\neducation sports",
    "data/states_v2/Bravo": "politics politics\npolitics education",
    "data/states/Charlie": "agriculture Agriculture, agriculture\nsports",
    "data/states/_SUCCESS": "sports sports",
    "data/archive/2025/Delta": "education\n\nsports education",
}
STAGED = [(i, 1, "part-r-00000", i, line) for i, line in enumerate(
    ["a\tb", "", "no tab here", "key\tvalue\t7", " \t", "\tempty key", "x y z", "k\tv"])]


def _split(src: str, name: str, dst: str, cuts):
    t = pq.read_table(os.path.join(src, f"{name}.parquet"))
    os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
    parts = []
    for i, (lo, hi) in enumerate(cuts):
        p = os.path.join(dst, f"{name}.parquet", f"part-{i:05d}.parquet")
        parts.append((p, t.slice(lo, hi - lo)))
    return parts


@pytest.fixture(scope="module")
def phases(tmp_path_factory):
    """(stream folder, write phase 2, full batch folder)."""
    root = tmp_path_factory.mktemp("stream")
    full = str(root / "full")
    # Alpha's second upload (id 200) is listed last; its lines come before the listing.
    alpha2 = ["politics politics sports", "politics agriculture"]
    write_corpus(full, {**DOCS}, copies=(1, 5), runs=[(1, "dominant", "/out", T0, T0, True)], staged=STAGED)
    t_lines = pq.read_table(os.path.join(full, "page_lines.parquet")).to_pylist()
    t_ups = pq.read_table(os.path.join(full, "uploads.parquet")).to_pylist()
    late = T0 + dt.timedelta(days=30)
    for k, text in enumerate(alpha2):
        t_lines.append({"line_id": 1000 + k, "upload_id": 200, "path": t_ups[0]["path"], "byte_offset": 40 * k,
                        "text": text, "read_at": late + dt.timedelta(days=40)})
    t_lines.append(dict(t_lines[0]))
    t_ups.append({**t_ups[0], "upload_id": 200, "uploaded_at": late})
    # A late listing with an earlier time than Bravo's current upload: it must not replace it.
    t_ups.append({**t_ups[1], "upload_id": 201, "uploaded_at": T0 - dt.timedelta(days=5)})
    import pyarrow as pa
    lines_schema = pq.read_schema(os.path.join(full, "page_lines.parquet"))
    ups_schema = pq.read_schema(os.path.join(full, "uploads.parquet"))
    pq.write_table(pa.Table.from_pylist(t_lines, lines_schema), os.path.join(full, "page_lines.parquet"))
    pq.write_table(pa.Table.from_pylist(t_ups, ups_schema), os.path.join(full, "uploads.parquet"))

    stream = str(root / "stream")
    os.makedirs(stream)
    for name in ("keyword_lists", "staged_runs", "page_topics"):
        shutil.copy(os.path.join(full, f"{name}.parquet"), os.path.join(stream, f"{name}.parquet"))
    n_lines, n_ups, n_staged = len(t_lines), len(t_ups), len(STAGED)
    line_parts = _split(full, "page_lines", stream, [(0, 6), (6, 12), (12, n_lines - 3), (n_lines - 3, n_lines)])
    up_parts = _split(full, "uploads", stream, [(0, 3), (3, n_ups - 2), (n_ups - 2, n_ups)])
    staged_parts = _split(full, "staged_output", stream, [(0, 3), (3, n_staged)])
    first = line_parts[:2] + up_parts[:1] + staged_parts[:1]
    second = line_parts[2:] + up_parts[1:] + staged_parts[1:]
    for p, t in first:
        pq.write_table(t, p)

    def later():
        for p, t in second:
            pq.write_table(t, p)

    return stream, later, full


JOBS = [
    (streaming_jobs.streaming_word_count, reports.word_count),
    (streaming_jobs.streaming_dominance_report, reports.dominance_report),
    (streaming_jobs.streaming_same_ranking_report, reports.same_ranking_report),
    (streaming_jobs.incremental_snapshot_refresh, corpus_jobs.corpus_snapshot),
    (streaming_jobs.streaming_staged_ingest, staged_jobs.read_key_value),
    (streaming_jobs.windowed_keyword_counts, None),
]


def test_restart_ends_at_batch_result(spark, phases, scratch_dir):
    stream, later, full = phases
    outs = {s.__name__: os.path.join(scratch_dir, s.__name__) for s, _ in JOBS}
    for s, _ in JOBS:
        s(spark, stream, out=outs[s.__name__], max_files=1)
    later()
    for s, batch in JOBS:
        got = spark_rows(s(spark, stream, out=outs[s.__name__], max_files=1))
        # a third run with nothing new changes nothing
        again = spark_rows(s(spark, stream, out=outs[s.__name__], max_files=1))
        assert again == got, s.__name__
        if batch is not None:
            assert got == spark_rows(batch(spark, full)), s.__name__


def test_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    schema = "upload_id bigint, word string, n bigint"
    table = BucketedTable(spark, str(tmp_path / "state"), schema, ["upload_id", "word"], bucket_by="upload_id", buckets=8)

    def upsert(version, *rows):
        return sorted(tuple(r) for r in table.upsert(spark.createDataFrame(rows, schema), version).collect())

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "state").rglob("part-*")}

    first = [(i, "a", i) for i in range(40)]
    assert upsert(0, *first) == first
    before = files()
    expected = sorted([*first[:3], (3, "a", 9), (3, "b", 1), *first[4:]])
    assert upsert(1, (3, "a", 9), (3, "b", 1)) == expected
    assert before.items() <= files().items() and len({p.parent for p in files().keys() - before.keys()}) == 1
    assert upsert(1, (3, "a", 9), (3, "b", 1)) == expected  # replayed after a failure
    assert upsert(2) == expected  # nothing new; the outdated bucket of version 0 goes
    assert len({p.parent for p in files()}) == 8
    again = BucketedTable(spark, table.root, schema, table.key, bucket_by="upload_id", buckets=8)
    assert sorted(tuple(r) for r in again.latest().collect()) == expected


def test_alerts_are_written_once(spark, tmp_path):
    # Made-up lines of one upload, delivered in three parts; line 2 comes twice.
    folder = write_corpus(str(tmp_path / "full"), {"data/states/Alpha": "sports\nsports politics\nsports\nsports politics\nsports"})
    lines = pq.read_table(os.path.join(folder, "page_lines.parquet"))
    os.remove(os.path.join(folder, "page_lines.parquet"))
    os.makedirs(os.path.join(folder, "page_lines.parquet"))
    seen = []
    for i, (low, high) in enumerate([(0, 2), (1, 4), (4, 5)]):
        pq.write_table(lines.slice(low, high - low), os.path.join(folder, "page_lines.parquet", f"part-{i}.parquet"))
        got = streaming_jobs.keyword_alerts(spark, folder, str(tmp_path / "out"), threshold=3)
        seen.append([r.word for r in got.collect()])
    assert seen == [[], ["sports"], ["sports"]]


def test_windowed_counts_by_hand(spark, phases, scratch_dir):
    _, _, full = phases
    got = spark_rows(streaming_jobs.windowed_keyword_counts(spark, full, out=os.path.join(scratch_dir, "w")))
    day = dt.datetime(2026, 1, 1)
    # Upload 200 (Alpha again) is read 70 days in; the superseded first Alpha upload still counts.
    assert (day + dt.timedelta(days=70), "politics", 3) in got
    assert (day + dt.timedelta(days=70), "agriculture", 1) in got
    assert (day, "education", 2) in got and (day, "politics", 1) in got and (day, "sports", 1) in got
    assert not any(w == "sports" and n >= 2 and d == day + dt.timedelta(days=4) for d, w, n in got)


def test_quarantine_holds_lines_without_tab(spark, phases, scratch_dir):
    _, _, full = phases
    out = os.path.join(scratch_dir, "ingest")
    streaming_jobs.streaming_staged_ingest(spark, full, out=out)
    q = sorted(tuple(r) for r in streaming_jobs.staged_ingest_quarantine(spark, out).collect())
    assert q == [(2, "no tab here"), (6, "x y z")]


def test_invalid_keyword_list_is_refused(spark, tmp_path):
    folder = write_corpus(str(tmp_path / "bad"), DOCS, keyword_lists={1: ["sports", "sports"]})
    with pytest.raises(InvalidKeywordList):
        streaming_jobs.streaming_dominance_report(spark, folder, out=str(tmp_path / "o"))
