"""Run the corpus reports from the command line, as two-stage batch jobs.

    python -m tallyloom word_count INPUT OUTPUT
    python -m tallyloom dominance_report INPUT OUTPUT [--keywords a,b,c | --list-id N] [--stage PATH]
    python -m tallyloom same_ranking_report INPUT OUTPUT [--keywords a,b,c | --list-id N] [--stage PATH]

The keyword jobs have variants: ``dominance_report_strict`` counts no shared
first places, ``same_ranking_report_full`` ranks absent keywords too, and
``dominance_report_normalized`` and ``same_ranking_report_normalized`` ignore
case and punctuation.

INPUT is a folder of corpus tables (it holds ``page_lines.parquet``) or a
folder or glob of plain text files, one page per file.  OUTPUT receives one
text file of ``key TAB value`` lines ordered by the UTF-8 bytes of the key;
anything there before is replaced, so a rerun after a stop gives the same
output.  The keyword jobs first write their per-document stage (winner or
ranking per page) as a Parquet table at ``--stage`` (default ``OUTPUT.stage``),
which stays readable, and build the report from that saved copy; if the
stage fails, nothing is reported.

Exit status: 0 on success, 1 if the keyword list is refused, 2 on a usage
error, 3 if the job fails.
"""

from __future__ import annotations

import argparse
import sys
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keywords import REFERENCE_KEYWORDS, InvalidKeywordList, validated
from tallyloom.functions.text import normalize
from tallyloom.operators.counts import count_by_label, count_tokens, keyword_profile, tokenize
from tallyloom.operators.ranking import dominant_keyword, dominant_keyword_strict, ranking_signature
from tallyloom.plans.common import current_corpus, keywords, lines_of_current_uploads
from tallyloom.plans.reports import _ranking_groups
from tallyloom.sources.corpus import docs_by_name, docs_by_path
from tallyloom.sources.keyvalue import write_key_value
from tallyloom.sources.tables import table_path
from tallyloom.sources.textfiles import read_text_files



class KeywordReport(NamedTuple):
    """A report over per-page keyword counts: how pages are known and counted, and what is staged for each."""

    ranking: bool = False
    normalized: bool = False
    strict: bool = False
    full: bool = False


KEYWORD_REPORTS = {
    "dominance_report": KeywordReport(),
    "dominance_report_strict": KeywordReport(strict=True),
    "dominance_report_normalized": KeywordReport(normalized=True),
    "same_ranking_report": KeywordReport(ranking=True),
    "same_ranking_report_full": KeywordReport(ranking=True, full=True),
    "same_ranking_report_normalized": KeywordReport(ranking=True, normalized=True),
}
JOBS = ("word_count", *KEYWORD_REPORTS)


class Input:
    """Lines of the corpus from either kind of input, with the line key for de-duplication if any."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.tables = _is_tables(spark, location)

    def lines(self) -> tuple[DataFrame, str | None]:
        if self.tables:
            return lines_of_current_uploads(self.spark, self.location), "line_id"
        return read_text_files(self.spark, self.location), None

    def corpus_text(self) -> DataFrame:
        if self.tables:
            return current_corpus(self.spark, self.location).select("text")
        return read_text_files(self.spark, self.location).select("text")

    def keywords(self, given: str | None, list_id: int, normalized: bool) -> list[str]:
        if given is not None:
            return validated(given.split(","), "--keywords", normalized)
        if self.tables:
            return keywords(self.spark, self.location, list_id, normalized)
        return list(REFERENCE_KEYWORDS)


def _is_tables(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_path(location, "page_lines"))
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def word_count_job(src: Input, output: str) -> DataFrame:
    text = src.corpus_text().select(normalize("text").alias("text"))
    counts = count_tokens(tokenize(text, keep=()))
    write_key_value(counts, "word", "n", output, mode="overwrite", single_file=True, sort=True)
    return counts


def keyword_job(src: Input, output: str, stage: str, words: list[str], kind: KeywordReport) -> DataFrame:
    lines, key = src.lines()
    docs = docs_by_name(lines) if kind.ranking else docs_by_path(lines)
    prof = keyword_profile(docs, words, line_key=key, all_docs=kind.full, normalized=kind.normalized)
    if kind.ranking:
        staged = ranking_signature(prof, words, full=kind.full, as_array=True)
    else:
        staged = (dominant_keyword_strict if kind.strict else dominant_keyword)(prof, words)
    staged.write.mode("overwrite").parquet(stage)
    saved = src.spark.read.parquet(stage)
    report = _ranking_groups(saved) if kind.ranking else count_by_label(saved, "word")
    write_key_value(report, *report.columns, output, mode="overwrite", single_file=True, sort=True)
    return report


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m tallyloom", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=JOBS)
    p.add_argument("input", help="folder of corpus tables, or folder or glob of text files")
    p.add_argument("output", help="folder for the key TAB value text output (replaced)")
    p.add_argument("--keywords", help="comma-separated keyword list, earlier entries win ties")
    p.add_argument("--list-id", type=int, default=1, help="keyword_lists row to use with table input")
    p.add_argument("--stage", help="where the per-document stage is written (default OUTPUT.stage)")
    return p.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    src = Input(spark, args.input)
    if args.job == "word_count":
        return word_count_job(src, args.output)
    kind = KEYWORD_REPORTS[args.job]
    words = src.keywords(args.keywords, args.list_id, kind.normalized)
    return keyword_job(src, args.output, args.stage or args.output.rstrip("/") + ".stage", words, kind)


def main(argv: list[str] | None = None) -> int:
    try:
        args = parse_args(sys.argv[1:] if argv is None else argv)
    except SystemExit as e:
        return 0 if e.code == 0 else 2
    spark = SparkSession.builder.appName(f"tallyloom {args.job}").getOrCreate()
    try:
        run(spark, args)
    except InvalidKeywordList as e:
        print(f"refused keyword list: {e}", file=sys.stderr)
        return 1
    except Exception as e:  # any failure of the job itself
        print(f"{args.job} failed: {e}", file=sys.stderr)
        return 3
    return 0


if __name__ == "__main__":
    sys.exit(main())
