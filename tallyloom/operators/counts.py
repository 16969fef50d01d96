"""Token and keyword counting.

Keyword jobs never shuffle raw text.  Each line is reduced, where it is read,
to the array of its keyword tokens; only lines with a hit keep a row, and it
is those compact rows that are de-duplicated by ``line_id``.  Per-document
counts are then one hash aggregate with a map-side partial step, so a page
spread over every partition still costs one small row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.keywords import keyword_table
from tallyloom.functions.text import (
    FEW_WORDS, as_col, keyword_hits, keyword_mention, normalize, tokens, whole_token_pattern,
)
from tallyloom.operators.strings import join_sorted
from tallyloom.sources.corpus import lines_by_stretch


def tokenize(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",),
             out: str = "word") -> DataFrame:
    """One row per token occurrence; NULL or empty text gives no rows."""
    return docs.select(*keep, F.explode(tokens(text)).alias(out))


def normalize_text(docs: DataFrame, text: str = "text") -> DataFrame:
    return docs.withColumn(text, normalize(text))


def filter_keywords(tok: DataFrame, words: Sequence[str], word: str = "word") -> DataFrame:
    """Occurrences equal to a keyword: whole token, same case, duplicates kept."""
    return tok.where(F.col(word).isin(list(words)))


def count_tokens(tok: DataFrame, word: str = "word") -> DataFrame:
    """(word, n): a partial and a final sum, exact however the input is split."""
    return tok.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def count_page_words(lines: DataFrame) -> DataFrame:
    """(upload_id, word, n, first_offset): how often each page holds a normalized word, and from which offset on.

    ``lines`` may still hold repeated deliveries of a line.  Grouping by the
    number of an upload takes a fraction of the memory that its path would.
    """
    words = lines_by_stretch(lines, "byte_offset", "text").select(
        "upload_id", "byte_offset", F.explode(tokens(normalize("text"))).alias("word"))
    return words.groupBy("upload_id", "word").agg(F.count(F.lit(1)).alias("n"), F.min("byte_offset").alias("first_offset"))


def line_keyword_counts(text, words: Sequence[str], normalized: bool = False) -> list:
    """Per-line count of each keyword as a whole token, of normalized text if asked.

    Each count is guarded by a substring test, so a line that does not mention
    a keyword never runs that keyword's regex; all of it stays in generated code.
    A keyword is left as it is by normalization, so lower case is enough for the
    test, and only lines that mention a keyword are normalized.
    """
    t = as_col(text)
    guard, t = (F.lower(t), normalize(t)) if normalized else (t, t)
    out = []
    for w in words:
        n = F.size(F.regexp_extract_all(t, F.lit(whole_token_pattern([w])), 0))
        out.append(F.when(guard.contains(w), n).otherwise(F.lit(0)))
    return out


def keyword_profile(lines: DataFrame, words: Sequence[str], *, doc: str = "doc_id", text: str = "text",
                    line_key: str | None = "line_id", all_docs: bool = False,
                    normalized: bool = False) -> DataFrame:
    """One row per document with how often it holds each keyword.

    Lists of up to ``FEW_WORDS`` give ``doc_id`` and ``counts``, an array of
    bigint aligned with ``words``.  Longer ones give ``doc_id`` and ``found``,
    the keywords present, best ranked first (see :mod:`tallyloom.operators.ranking`,
    whose functions take either).

    ``lines`` may still hold repeated deliveries of a line.  Each line is first
    reduced, where it is read, to one int per keyword; copies are then merged
    by grouping on (line_key, doc) with ``max`` - copies agree, and the
    fixed-width buffers keep both steps in hash aggregation.  With
    ``all_docs`` every document with at least one line gets a row, zeros
    included (lines without a hit collapse to one row per document in each
    task); otherwise only documents with a keyword do.  ``normalized``
    matches on normalized text (the keywords must already be normalized).
    """
    words = list(words)
    if len(words) > FEW_WORDS:
        return _long_profile(lines, words, doc, text, line_key, all_docs, normalized)
    cs = [f"_c{i}" for i in range(len(words))]
    # Only the cheap substring test filters rows here: a filter on the counts
    # themselves would be pushed below the projection and run every regex twice.
    mentions = keyword_mention(F.lower(text) if normalized else text, words)
    x = lines if all_docs else lines.where(mentions)
    x = x.select(*([line_key] if line_key else []), doc, mentions.alias("_m"),
                 *[c.alias(n) for c, n in zip(line_keyword_counts(text, words, normalized), cs)])
    if line_key:
        key = F.col(line_key) if not all_docs else F.when(F.col("_m"), F.col(line_key))
        x = x.groupBy(key.alias("_line"), doc).agg(*[F.max(c).alias(c) for c in cs])
    prof = x.groupBy(doc).agg(F.array(*[F.sum(c).cast("bigint") for c in cs]).alias("counts"))
    if not all_docs:
        c = F.col("counts")
        prof = prof.where((F.greatest(*[c[i] for i in range(len(words))]) if len(words) > 1 else c[0]) > 0)
    return prof


def _long_profile(lines: DataFrame, words: list[str], doc: str, text: str, line_key: str | None,
                  all_docs: bool, normalized: bool) -> DataFrame:
    """The profile for a long list: tokens looked up in a hash set, and only those present counted."""
    hits = keyword_hits(normalize(text) if normalized else text, words)
    x = lines.select(*([line_key] if line_key else []), doc, hits.alias("_hits")).where(F.size("_hits") > 0)
    if line_key:
        x = x.dropDuplicates([line_key, doc])
    counts = x.select(doc, F.explode("_hits").alias("word")).groupBy(doc, "word").agg(F.count(F.lit(1)).alias("n"))
    entry = F.struct((-F.col("n")).alias("neg"), "prio", "word", "n")
    table = F.broadcast(keyword_table(lines.sparkSession, words))  # one list
    found = counts.join(table, "word").groupBy(doc).agg(F.sort_array(F.collect_list(entry)).alias("found"))
    if not all_docs:
        return found
    return lines.select(doc).distinct().join(found, doc, "left").withColumn(
        "found", F.coalesce("found", F.array().cast(found.schema["found"].dataType)))


def with_counts(profile: DataFrame, words: Sequence[str]) -> DataFrame:
    """The profile with the array ``counts``, whatever the length of the list."""
    if "counts" in profile.columns:
        return profile
    n = F.map_from_arrays("found.word", "found.n")
    every = F.transform(F.array(*[F.lit(w) for w in words]), lambda w: F.coalesce(n[w], F.lit(0)).cast("bigint"))
    return profile.withColumn("counts", every).drop("found")


def sparse_counts(profile: DataFrame, words: Sequence[str], doc: str = "doc_id") -> DataFrame:
    """(doc_id, word, n) for keywords present in a document."""
    if "found" in profile.columns:
        return profile.select(doc, F.explode("found").alias("_e")).select(doc, "_e.word", "_e.n")
    return dense_counts(profile, words, doc).where(F.col("n") > 0)


def dense_counts(profile: DataFrame, words: Sequence[str], doc: str = "doc_id") -> DataFrame:
    """(doc_id, word, n) for every keyword of every profiled document, zeros included."""
    kw = F.array(*[F.lit(w) for w in words])
    return with_counts(profile, words).select(
        doc, F.explode(F.arrays_zip(kw.alias("word"), F.col("counts").alias("n"))).alias("_z")
    ).select(doc, F.col("_z.word").alias("word"), F.col("_z.n").alias("n"))


def count_by_label(df: DataFrame, label: str, out: str = "n_docs") -> DataFrame:
    """Re-key one-row-per-document input by its label and count documents."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(out))


def collect_by_label(df: DataFrame, label: str, member: str = "doc_id", out: str = "docs",
                     sep: str = ", ") -> DataFrame:
    """Invert document -> label into label -> members sorted by UTF-8 bytes, joined by ``sep``."""
    return join_sorted(df, [label], member, sep, out)
