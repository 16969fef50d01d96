"""Results don't depend on size, on how the input is cut, or on the order in which it arrives."""

from pyspark.sql import functions as F

from corpus_builder import BASE, T0, write_corpus
from oracle import assert_same
from tallyloom.functions.text import BLANK
from tallyloom.operators.positions import content_fingerprints, positions
from tallyloom.plans import history_jobs, io_jobs, list_jobs


def test_positions_of_many_rows(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 3).alias("page"), F.col("id").alias("at"), F.lit("x").alias("more"))
    wrong = positions(rows, "page", "at").where(F.col("pos") != F.floor(F.col("at") / 3) + 1)
    assert positions(rows, "page", "at").count() == 2_000_000
    assert wrong.count() == 0


def test_equal_large_pages_have_equal_fingerprints(spark):
    lines = spark.range(1_400_000).select(
        (F.col("id") % 2).alias("path"), F.floor(F.col("id") / 2).alias("byte_offset"))
    prints = content_fingerprints(lines.withColumn("text", F.col("byte_offset").cast("string"))).collect()
    assert len(prints) == 2
    assert len({(r.n_lines, r.fp1, r.fp2) for r in prints}) == 1


def test_upserts_keep_earlier_batches(spark, scratch_dir):
    """A first page, then another, a new version that loses a keyword, and the last batch once more."""
    first = write_corpus(f"{scratch_dir}/a", {"d/one": "sports sports politics"})
    second = write_corpus(f"{scratch_dir}/b", {"d/_skipped": "", "d/two": "politics", "d/one": "sports"})
    for job, want in ((history_jobs.upsert_keyword_counts, {("one", "sports", 1), ("two", "politics", 1)}),
                      (history_jobs.upsert_dominant_labels, {("one", "sports"), ("two", "politics")})):
        state = f"{scratch_dir}/{job.__name__}"
        assert job(spark, first, state).count() == len(want) - (job is history_jobs.upsert_dominant_labels)
        for folder in (second, second, first):
            got = job(spark, folder, state).collect()
        assert {(r.doc_id.removeprefix(f"{BASE}/d/"), *r[1:-1]) for r in got} == want


def test_upsert_counts_lines_that_arrive_late(spark, scratch_dir):
    listed = write_corpus(f"{scratch_dir}/a", {}, extra_uploads=[("d/one", 100, T0)])
    filled = write_corpus(f"{scratch_dir}/b", {"d/one": "sports"})
    assert history_jobs.upsert_keyword_counts(spark, listed, f"{scratch_dir}/s").count() == 0
    assert history_jobs.upsert_keyword_counts(spark, filled, f"{scratch_dir}/s").count() == 1


def test_output_can_be_written_twice(spark, scratch_dir):
    folder = write_corpus(f"{scratch_dir}/in", {"d/one": "sports", "d/two": "sports politics"})
    once = io_jobs.overwrite_output(spark, folder, f"{scratch_dir}/out").collect()
    assert io_jobs.overwrite_output(spark, folder, f"{scratch_dir}/out").collect() == once


def test_reports_for_a_very_long_keyword_list(spark, scratch_dir):
    words = [f"word{i}" for i in range(5000)]
    folder = write_corpus(f"{scratch_dir}/in", {"d/one": "word7 word7 word8", "d/two": "word4999"}, {1: words})
    assert_same(list_jobs.dominance_all_lists(spark, folder), folder, list_jobs.DOMINANCE_ALL_LISTS_SQL)


def test_a_next_line_character_is_not_blank(spark):
    row = spark.createDataFrame([("  \x85", " \t\f", "")], "a string, b string, c string")
    assert row.select(*[F.col(c).rlike(BLANK) for c in "abc"]).first()[:] == (False, True, True)
