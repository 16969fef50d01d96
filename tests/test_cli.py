"""The command-line jobs over a folder of text files and over corpus tables."""

import glob
import os

import pytest

from corpus_builder import write_corpus
from test_golden import GOLDEN
from tallyloom import cli
from tallyloom.plans import reports


def _write_files(folder, docs):
    for rel, text in docs.items():
        p = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8", newline="") as f:
            f.write(text)


@pytest.fixture(scope="module")
def text_dir(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("textfiles"))
    # made-up pages, one file each in one folder; names with + and % must survive decoding
    docs = {os.path.basename(p): t for p, t in GOLDEN.items()}
    docs["a+b (100%)"] = "sports politics sports\n"
    _write_files(root, docs)
    return root, {f"data/states/{k}": v for k, v in docs.items()}


def _lines(out):
    files = sorted(f for f in glob.glob(os.path.join(out, "part-*")))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as f:
        return f.read().split("\n")[:-1]


@pytest.mark.parametrize("job,report", [
    ("word_count", reports.word_count),
    ("dominance_report", reports.dominance_report),
    ("same_ranking_report", reports.same_ranking_report),
    ("dominance_report_strict", reports.dominance_report_strict),
    ("dominance_report_normalized", reports.dominance_report_normalized),
    ("same_ranking_report_full", reports.same_ranking_report_full),
    ("same_ranking_report_normalized", reports.same_ranking_report_normalized),
])
def test_text_files_match_tables(spark, text_dir, tmp_path, job, report):
    folder, docs = text_dir
    out = str(tmp_path / "out")
    assert cli.main([job, folder, out]) == 0
    got = _lines(out)
    assert got == sorted(got, key=lambda s: s.split("\t")[0].encode())
    tables = write_corpus(str(tmp_path / "tables"), docs)
    want = sorted("\t".join(str(v) for v in r) for r in report(spark, tables).collect())
    assert sorted(got) == want
    # the same job from the tables folder writes the same lines
    out2 = str(tmp_path / "out2")
    assert cli.main([job, tables, out2]) == 0
    assert _lines(out2) == got


def test_rerun_replaces_output_and_stage_is_readable(spark, text_dir, tmp_path):
    folder, _ = text_dir
    out = str(tmp_path / "o")
    assert cli.main(["dominance_report", folder, out, "--keywords", "sports,politics"]) == 0
    first = _lines(out)
    assert cli.main(["dominance_report", folder, out, "--keywords", "sports,politics"]) == 0
    assert _lines(out) == first
    stage = spark.read.parquet(out + ".stage")
    assert stage.columns == ["doc_id", "word"] and stage.count() == sum(int(l.split("\t")[1]) for l in first)


def test_exit_status(spark, text_dir, tmp_path):
    folder, _ = text_dir
    assert cli.main(["dominance_report", folder, str(tmp_path / "x"), "--keywords", "sports,sports"]) == 1
    assert cli.main(["no_such_job", folder, str(tmp_path / "y")]) == 2
    assert cli.main(["word_count", str(tmp_path / "missing"), str(tmp_path / "z")]) == 3


def test_text_file_names_are_decoded(spark, tmp_path):
    # made-up files whose names need percent-decoding, plus hidden files the reader must skip
    names = ["New Tessary", "a+b (100%)", "Ρόδος & Κως.html", "_SUCCESS", ".x.crc"]
    _write_files(str(tmp_path), {n: f"line of {i}\nsecond\r\n" for i, n in enumerate(names)})
    from tallyloom.sources.textfiles import read_text_files
    got = read_text_files(spark, str(tmp_path)).collect()
    base = sorted({r.path.rsplit("/", 1)[1] for r in got})
    assert base == sorted(names[:3])
    assert len(got) == 6 and {r.text for r in got} >= {"second", "line of 0"}
