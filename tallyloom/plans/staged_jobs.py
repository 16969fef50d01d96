"""Second-stage jobs over the key/value files earlier first-stage runs wrote.

A run replaces the files of its output folder only when it succeeded; the
*visible* run of a folder is its succeeded run that finished last (ties: the
larger run_id), whichever job wrote it.  Lines are parsed at the first TAB;
lines a second stage must not count are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.strings import join_sorted
from tallyloom.sources.keyvalue import parse_key_value, write_key_value_folders
from tallyloom.sources.storage import fresh_path, materialize
from tallyloom.sources.tables import Tables

# Java regex for a blank line: empty or only white space (space, TAB, LF, VT, FF, CR).
BLANK_LINE = r"\A[ \t\n\u000B\f\r]*\z"


def visible_runs(runs: DataFrame) -> DataFrame:
    """(output_path, run_id, job, finished_at): the run whose files a reader of each folder sees."""
    ok = runs.where(F.col("succeeded") == F.lit(True))
    best = F.max_by(F.struct("run_id", "job", "finished_at"), F.struct("finished_at", "run_id"))
    return ok.groupBy("output_path").agg(best.alias("_r")).select(
        "output_path", F.col("_r.run_id").alias("run_id"), F.col("_r.job").alias("job"),
        F.col("_r.finished_at").alias("finished_at"))


def classify_lines(out: DataFrame) -> DataFrame:
    """Add key, value (split at the first TAB, as stored) and ``reason``.

    reason: ``blank``, ``no_tab``, ``empty_key`` (key empty or only spaces),
    ``extra_tab`` (a second TAB in the value) or NULL for a good pair.
    """
    p = parse_key_value(out, "line")
    blank = F.col("line").rlike(BLANK_LINE)
    reason = (
        F.when(blank, F.lit("blank"))
        .when(F.col("kv_status") == "no_tab", F.lit("no_tab"))
        .when(F.trim(F.col("key")) == "", F.lit("empty_key"))
        .when(F.col("value").contains("\t"), F.lit("extra_tab"))
    )
    return p.withColumn("reason", reason).drop("kv_status")


def read_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(staged_line_id, run_id, part_file, line_no, key, value) for every line that is a pair.

    Blank lines are skipped; a non-blank line without a TAB is not a row (see
    :func:`key_value_quarantine`).  Empty keys and further TABs are kept.
    """
    c = classify_lines(Tables(spark, tables_dir).staged_output)
    return c.where(~F.col("reason").isin("blank", "no_tab") | F.col("reason").isNull()).select(
        "staged_line_id", "run_id", "part_file", "line_no", "key", "value")


def key_value_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(staged_line_id, line): non-blank lines without a TAB, kept aside by :func:`read_key_value`."""
    c = classify_lines(Tables(spark, tables_dir).staged_output)
    return c.where(F.col("reason") == "no_tab").select("staged_line_id", "line")


_BLANK_SQL = r"regexp_full_match(line, '[ \t\n\x0B\f\r]*')"

READ_KEY_VALUE_SQL = r"""
SELECT staged_line_id, run_id, part_file, line_no, split_part(line, chr(9), 1) AS key,
       substr(line, strpos(line, chr(9)) + 1) AS value
FROM staged_output WHERE NOT """ + _BLANK_SQL + r""" AND strpos(line, chr(9)) > 0"""


def staged_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(staged_line_id, run_id, line, reason) for every non-blank line a second stage must not count."""
    c = classify_lines(Tables(spark, tables_dir).staged_output)
    return c.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(
        "staged_line_id", "run_id", "line", "reason")


_REASON_SQL = r"""
CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
     WHEN trim(split_part(line, chr(9), 1)) = '' THEN 'empty_key'
     WHEN strpos(substr(line, strpos(line, chr(9)) + 1), chr(9)) > 0 THEN 'extra_tab' END"""

STAGED_LINE_QUARANTINE_SQL = r"""
SELECT staged_line_id, run_id, line, reason FROM (
  SELECT *, """ + _REASON_SQL + r""" AS reason FROM staged_output WHERE NOT """ + _BLANK_SQL + r""")
WHERE reason IS NOT NULL"""


def current_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(output_path, run_id, job, finished_at) of the visible run of each output folder."""
    return visible_runs(Tables(spark, tables_dir).staged_runs)


_VISIBLE_SQL = r"""
vis AS (SELECT output_path, arg_max(run_id, (finished_at, run_id)) AS run_id,
               arg_max(job, (finished_at, run_id)) AS job, max(finished_at) AS finished_at
        FROM staged_runs WHERE succeeded GROUP BY output_path)"""

CURRENT_OUTPUTS_SQL = "WITH " + _VISIBLE_SQL.strip() + "\nSELECT output_path, run_id, job, finished_at FROM vis"


def staged_lines(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Classified lines, with their output_path, of the visible ``job`` run of each folder."""
    t = Tables(spark, tables_dir)
    vis = visible_runs(t.staged_runs).where(F.col("job") == F.lit(job)).select("output_path", "run_id")
    return classify_lines(t.staged_output.join(vis, "run_id"))


def staged_pairs(lines: DataFrame) -> DataFrame:
    """(output_path, key, value): the good pairs of :func:`staged_lines`, trimmed.

    A key written twice in a run keeps its last line by (part_file, line_no).
    """
    good = lines.where(F.col("reason").isNull()).select(
        "output_path", F.trim("key").alias("key"), F.trim("value").alias("value"), "part_file", "line_no")
    return good.groupBy("output_path", "key").agg(F.max_by("value", F.struct("part_file", "line_no")).alias("value"))


def _write_staged_report(report: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Save ``report`` as text below ``out`` and the lines it leaves out below ``out.quarantine``."""
    report = materialize(report)
    write_key_value_folders(report, *report.columns, out)
    bad = lines.where("reason is not null and reason != 'blank'").select(
        "staged_line_id", "run_id", "output_path", "line", "reason")
    bad.write.mode("overwrite").parquet(out.rstrip("/") + ".quarantine")
    return report


_PAIRS_SQL = _VISIBLE_SQL + r""",
good AS (SELECT v.output_path, o.run_id, trim(split_part(o.line, chr(9), 1)) AS key,
                trim(substr(o.line, strpos(o.line, chr(9)) + 1)) AS value, o.part_file, o.line_no
         FROM staged_output o JOIN vis v ON o.run_id = v.run_id AND v.job = '{job}'
         WHERE NOT """ + _BLANK_SQL.replace("line", "o.line") + r""" AND (""" + _REASON_SQL.replace(
    "line", "o.line") + r""") IS NULL),
last AS (SELECT output_path, key, arg_max(value, (part_file, line_no)) AS value FROM good GROUP BY output_path, key)"""


def staged_dominance_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(output_path, word, n_docs) from the staged winners of each folder's visible dominant run.

    ``out`` gets one folder of ``word TAB n_docs`` text per output_path, and
    ``out.quarantine`` the bad lines; both replace those of an earlier run.
    """
    lines = staged_lines(spark, tables_dir, "dominant")
    report = staged_pairs(lines).groupBy("output_path", F.col("value").alias("word")).agg(
        F.count(F.lit(1)).alias("n_docs"))
    return _write_staged_report(report, lines, out or fresh_path(spark, "staged_dominance_report"))


STAGED_DOMINANCE_REPORT_SQL = "WITH " + _PAIRS_SQL.format(job="dominant").strip() + (
    "\nSELECT output_path, value AS word, count(*) AS n_docs FROM last GROUP BY ALL")


def staged_ranking_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(output_path, ranking, docs) from the staged rankings of each folder's visible ranking run.

    Writes ``ranking TAB docs`` text and bad lines as :func:`staged_dominance_report` does.
    """
    lines = staged_lines(spark, tables_dir, "ranking")
    pairs = staged_pairs(lines).withColumnRenamed("value", "ranking")
    report = join_sorted(pairs, ["output_path", "ranking"], "key", ", ", "docs")
    return _write_staged_report(report, lines, out or fresh_path(spark, "staged_ranking_report"))


STAGED_RANKING_REPORT_SQL = "WITH " + _PAIRS_SQL.format(job="ranking").strip() + (
    "\nSELECT output_path, value AS ranking, string_agg(key, ', ' ORDER BY key) AS docs FROM last GROUP BY ALL")


def stale_staged_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(output_path, doc_id, staged_word, word) where a staged winner differs from the current corpus."""
    from tallyloom.plans.keyword_tables import dominant_keyword

    staged = staged_pairs(staged_lines(spark, tables_dir, "dominant")).select(
        "output_path", F.col("key").alias("doc_id"), F.col("value").alias("staged_word"))
    now = dominant_keyword(spark, tables_dir, 1)
    j = staged.join(now, "doc_id", "left")
    return j.where(~F.col("staged_word").eqNullSafe(F.col("word"))).select(
        "output_path", "doc_id", "staged_word", "word")


def _stale_sql() -> str:
    from tallyloom.plans.common import CORPUS_SQL, KEYWORDS_SQL, RANKS_SQL, TOKENS_SQL, with_sql

    return with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL, _PAIRS_SQL.format(job="dominant")) + r"""
SELECT l.output_path, l.key AS doc_id, l.value AS staged_word, r.word
FROM last l LEFT JOIN (SELECT doc_id, word FROM rnk WHERE pos = 1) r ON r.doc_id = l.key
WHERE r.word IS DISTINCT FROM l.value"""


STALE_STAGED_LABELS_SQL = _stale_sql()


# Java regex: nothing but token separators; a vertical tab is content here.
_ONLY_SEPARATORS = r"\A[ \t\n\r\f]*\z"


def _differences(spark: SparkSession, tables_dir: str, steps: DataFrame) -> DataFrame:
    """Key/value pairs whose number of lines differs between the two runs of each row of ``steps``.

    Each run's distinct pairs are counted once and enter one sum as the later
    run and once more as the earlier one, so no two sets of pairs are joined.
    """
    out = parse_key_value(Tables(spark, tables_dir).staged_output, "line")
    good = out.where(F.col("key").isNotNull() & ~F.col("line").rlike(_ONLY_SEPARATORS))
    counts = good.groupBy(F.col("run_id").alias("_run"), "key", "value").agg(F.count(F.lit(1)).alias("_n"))
    sides = steps.withColumn("_side", F.explode(F.array(
        F.struct(F.col("prev_run_id").alias("run"), F.lit(1).alias("prev")),
        F.struct(F.col("run_id").alias("run"), F.lit(0).alias("prev")))))
    both = sides.join(counts, F.col("_side.run") == F.col("_run"))
    key = ["output_path", "job", "prev_run_id", "run_id", "key", "value"]
    return both.groupBy(*key).agg(
        F.sum(F.col("_n") * F.col("_side.prev")).alias("n_prev"),
        F.sum(F.col("_n") * (1 - F.col("_side.prev"))).alias("n")).where("n_prev != n")


def report_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(output_path, job, prev_run_id, run_id, key, value, n_prev, n): what each succeeded run changed.

    A run is compared with the one of the same job and folder that finished
    before it.  Lines without a TAB are left to :func:`key_value_quarantine`.
    """
    runs = Tables(spark, tables_dir).staged_runs.where("succeeded and finished_at is not null")
    before = F.lag("run_id").over(Window.partitionBy("job", "output_path").orderBy("finished_at", "run_id"))
    steps = runs.select("output_path", "job", before.alias("prev_run_id"), "run_id").where("prev_run_id is not null")
    return _differences(spark, tables_dir, steps)


def compare_runs(spark: SparkSession, tables_dir: str, prev_run_id: int, run_id: int) -> DataFrame:
    """The columns of :func:`report_diff` for any two runs; output_path and job are those of ``run_id``."""
    run = Tables(spark, tables_dir).staged_runs.where(F.col("run_id") == run_id)
    steps = run.select("output_path", "job", F.lit(prev_run_id).cast("bigint").alias("prev_run_id"), "run_id")
    return _differences(spark, tables_dir, steps)


REPORT_DIFF_SQL = r"""
WITH r AS (SELECT output_path, job, run_id,
                  lag(run_id) OVER (PARTITION BY job, output_path ORDER BY finished_at, run_id) AS prev_run_id
           FROM staged_runs WHERE succeeded AND finished_at IS NOT NULL),
c AS (SELECT run_id, split_part(line, chr(9), 1) AS key, substr(line, strpos(line, chr(9)) + 1) AS value, count(*) AS n
      FROM staged_output WHERE strpos(line, chr(9)) > 0 AND NOT regexp_full_match(line, '[ \t\n\r\f]*') GROUP BY ALL),
x AS (SELECT r.*, c.key, c.value, 0 AS n_prev, c.n FROM r JOIN c USING (run_id) WHERE prev_run_id IS NOT NULL
      UNION ALL SELECT r.*, c.key, c.value, c.n, 0 FROM r JOIN c ON c.run_id = r.prev_run_id)
SELECT output_path, job, prev_run_id, run_id, key, value, sum(n_prev)::BIGINT AS n_prev, sum(n)::BIGINT AS n
FROM x GROUP BY ALL HAVING sum(n_prev) <> sum(n)"""
