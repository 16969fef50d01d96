"""Write small corpus tables (the same six tables the jobs read) from Python values."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
BASE = "hdfs://master.corpus.test:9000"
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def write_corpus(folder: str, docs: dict[str, str | list], keyword_lists=None, extra_uploads=(), copies=(),
                 runs=(), staged=(), topics=()):
    """``docs`` maps a path (relative to the file system root) to its text or its list of lines.

    A text is split at LF, CR LF or CR like a line reader does.  ``copies``
    lists line_ids delivered twice.  ``extra_uploads`` adds listing rows
    (path, upload_id, uploaded_at) with no lines.
    """
    os.makedirs(folder, exist_ok=True)
    uploads, lines = [], []
    line_id = 0
    for k, (path, body) in enumerate(docs.items()):
        upload_id = 100 + k
        full = f"{BASE}/{path}"
        uploads.append((upload_id, full, T0 + dt.timedelta(days=k), 3, "test"))
        rows = body if isinstance(body, list) else _split(body)
        off = 0
        for text in rows:
            lines.append((line_id, upload_id, full, off, text, T0 + dt.timedelta(days=k, minutes=line_id)))
            off += len((text or "").encode()) + 1
            line_id += 1
    for path, upload_id, when in extra_uploads:
        uploads.append((upload_id, f"{BASE}/{path}", when, 3, "test"))
    for lid in copies:
        lines.append(next(r for r in lines if r[0] == lid))
    ts = pa.timestamp("us", tz="UTC")
    pq.write_table(pa.table({
        "upload_id": pa.array([u[0] for u in uploads], pa.int64()),
        "path": pa.array([u[1] for u in uploads]),
        "uploaded_at": pa.array([u[2] for u in uploads], ts),
        "replication": pa.array([u[3] for u in uploads], pa.int32()),
        "uploader": pa.array([u[4] for u in uploads]),
    }), os.path.join(folder, "uploads.parquet"))
    pq.write_table(pa.table({
        "line_id": pa.array([r[0] for r in lines], pa.int64()),
        "upload_id": pa.array([r[1] for r in lines], pa.int64()),
        "path": pa.array([r[2] for r in lines]),
        "byte_offset": pa.array([r[3] for r in lines], pa.int64()),
        "text": pa.array([r[4] for r in lines], pa.string()),
        "read_at": pa.array([r[5] for r in lines], ts),
    }), os.path.join(folder, "page_lines.parquet"))
    kl = keyword_lists or {1: ["agriculture", "politics", "education", "sports"]}
    pq.write_table(pa.table({
        "list_id": pa.array(list(kl), pa.int64()),
        "name": pa.array([f"list {i}" for i in kl]),
        "keywords": pa.array(list(kl.values()), pa.list_(pa.string())),
        "created_at": pa.array([T0] * len(kl), ts),
    }), os.path.join(folder, "keyword_lists.parquet"))
    pq.write_table(pa.table({
        "run_id": pa.array([r[0] for r in runs], pa.int64()),
        "job": pa.array([r[1] for r in runs], pa.string()),
        "output_path": pa.array([r[2] for r in runs], pa.string()),
        "started_at": pa.array([r[3] for r in runs], ts),
        "finished_at": pa.array([r[4] for r in runs], ts),
        "succeeded": pa.array([r[5] for r in runs], pa.bool_()),
    }), os.path.join(folder, "staged_runs.parquet"))
    pq.write_table(pa.table({
        "staged_line_id": pa.array([s[0] for s in staged], pa.int64()),
        "run_id": pa.array([s[1] for s in staged], pa.int64()),
        "part_file": pa.array([s[2] for s in staged], pa.string()),
        "line_no": pa.array([s[3] for s in staged], pa.int64()),
        "line": pa.array([s[4] for s in staged], pa.string()),
    }), os.path.join(folder, "staged_output.parquet"))
    pq.write_table(pa.table({
        "label_id": pa.array([t[0] for t in topics], pa.int64()),
        "path": pa.array([t[1] for t in topics], pa.string()),
        "topic": pa.array([t[2] for t in topics], pa.string()),
        "labeler": pa.array([t[3] for t in topics], pa.string()),
        "labeled_at": pa.array([t[4] for t in topics], ts),
    }), os.path.join(folder, "page_topics.parquet"))
    return folder


def _split(text: str) -> list[str]:
    if text == "":
        return []
    parts = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts
