"""Per-document keyword tables: counts, rankings, ties, precedence, shares and weights.

Documents are full paths of the current corpus.  Every table starts from the
same keyword profile (one row per document with exact keyword totals), so a
page that spans all partitions is still counted with map-side partial
aggregation and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keywords import REFERENCE_KEYWORDS, validated
from tallyloom.functions.text import keyword_hits, keyword_mention, normalize, tokens
from tallyloom.operators.counts import dense_counts, keyword_profile, line_keyword_counts, sparse_counts
from tallyloom.operators.ranking import (
    dominant_keyword as _dominant, dominant_keyword_strict as _strict, keyword_precedence as _precedence,
    rank_keywords as _rank, ranking_signature as _signature, tied_documents as _tied,
)
from tallyloom.plans.common import (
    CORPUS_SQL, KEYWORDS_SQL, NORMALIZE_SQL, RANKS_SQL, TOKENS_SQL, keywords, lines_of_current_uploads, with_sql,
)
from tallyloom.sources.corpus import current_uploads, docs_by_path, once_per_line
from tallyloom.sources.tables import Tables


def _lines(spark, tables_dir):
    return docs_by_path(lines_of_current_uploads(spark, tables_dir))


def _profile(spark, tables_dir, list_id=1, all_docs=False, normalized=False):
    words = keywords(spark, tables_dir, list_id, normalized)
    return words, keyword_profile(_lines(spark, tables_dir), words, all_docs=all_docs, normalized=normalized)


_DENSE_SQL = r"""
docs AS (SELECT DISTINCT path AS doc_id FROM kept),
dense AS (SELECT d.doc_id, k.word, k.prio, coalesce(c.n, 0) AS n
          FROM docs d CROSS JOIN kw k LEFT JOIN cnt c ON c.doc_id = d.doc_id AND c.word = k.word)"""

_BASE = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL)
_BASE_DENSE = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL, _DENSE_SQL)


def filter_keywords(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, word): every token equal to a keyword, repeated occurrences repeated."""
    words = keywords(spark, tables_dir, list_id)
    hits = _lines(spark, tables_dir).select("line_id", "doc_id", keyword_hits("text", words).alias("_h"))
    hits = once_per_line(hits.where(F.size("_h") > 0))
    return hits.select("doc_id", F.explode("_h").alias("word"))


FILTER_KEYWORDS_SQL = _BASE + "SELECT doc_id, word FROM tok JOIN kw USING (word)"


def keyword_counts(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, word, n) for each keyword occurring in a document; zeros give no row."""
    words, prof = _profile(spark, tables_dir, list_id)
    return sparse_counts(prof, words)


KEYWORD_COUNTS_SQL = _BASE + "SELECT doc_id, word, n FROM cnt"


def keyword_counts_dense(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, word, n) for every keyword and every document with a line, zeros included."""
    words, prof = _profile(spark, tables_dir, list_id, all_docs=True)
    return dense_counts(prof, words)


KEYWORD_COUNTS_DENSE_SQL = _BASE_DENSE + "SELECT doc_id, word, n FROM dense"


def keyword_counts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document with a bigint column per reference keyword."""
    words = list(REFERENCE_KEYWORDS)
    prof = keyword_profile(_lines(spark, tables_dir), words, all_docs=True)
    return prof.select("doc_id", *[F.col("counts")[i].alias(w) for i, w in enumerate(words)])


KEYWORD_COUNTS_WIDE_SQL = _BASE_DENSE + (
    "SELECT doc_id, " + ", ".join(f"sum(n) FILTER (WHERE word = '{w}') AS {w}" for w in REFERENCE_KEYWORDS)
    + " FROM dense GROUP BY doc_id"
)


def dominant_keyword(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, word): each document's most frequent keyword, ties to the earliest listed."""
    words, prof = _profile(spark, tables_dir, list_id)
    return _dominant(prof, words)


DOMINANT_KEYWORD_SQL = _BASE + "SELECT doc_id, word FROM rnk WHERE pos = 1"


def dominant_keyword_strict(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, word) only where that keyword occurs more often than each other keyword."""
    words, prof = _profile(spark, tables_dir, list_id)
    return _strict(prof, words)


DOMINANT_KEYWORD_STRICT_SQL = _BASE + "SELECT doc_id, word FROM rnk WHERE pos = 1 AND n > next_n"


def rank_keywords(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, word, n, pos): present keywords by count descending, ties in list order."""
    words, prof = _profile(spark, tables_dir, list_id)
    return _rank(prof, words)


RANK_KEYWORDS_SQL = _BASE + "SELECT doc_id, word, n, pos FROM rnk"


def ranking_signature(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, ranking): present keywords in rank order joined by ``-``."""
    words, prof = _profile(spark, tables_dir, list_id)
    return _signature(prof, words)


RANKING_SIGNATURE_SQL = _BASE + "SELECT doc_id, string_agg(word, '-' ORDER BY pos) AS ranking FROM rnk GROUP BY doc_id"


def ranking_signature_full(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, ranking) over every keyword, absent ones last in list order."""
    words, prof = _profile(spark, tables_dir, list_id, all_docs=True)
    return _signature(prof, words, full=True)


RANKING_SIGNATURE_FULL_SQL = _BASE_DENSE + (
    "SELECT doc_id, string_agg(word, '-' ORDER BY n DESC, prio) AS ranking FROM dense GROUP BY doc_id"
)


def tied_documents(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, n, tied, winner) where the top count is shared by two or more keywords."""
    words, prof = _profile(spark, tables_dir, list_id)
    return _tied(prof, words)


TIED_DOCUMENTS_SQL = _BASE + r""",
top AS (SELECT doc_id, max(n) AS n FROM cnt GROUP BY doc_id),
t AS (SELECT c.doc_id, c.n, string_agg(c.word, '-' ORDER BY c.prio) AS tied, arg_min(c.word, c.prio) AS winner,
             count(*) AS k FROM cnt c JOIN top USING (doc_id, n) GROUP BY c.doc_id, c.n)
SELECT doc_id, n, tied, winner FROM t WHERE k > 1"""


def keyword_precedence(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(a, b, n_docs, n_ties) for every ordered pair of distinct keywords."""
    words, prof = _profile(spark, tables_dir, list_id, all_docs=True)
    return _precedence(prof, words)


KEYWORD_PRECEDENCE_SQL = _BASE_DENSE + r"""
SELECT x.word AS a, y.word AS b, count(*) FILTER (WHERE x.n > y.n) AS n_docs,
       count(*) FILTER (WHERE x.n = y.n AND x.n >= 1) AS n_ties
FROM dense x JOIN dense y ON x.doc_id = y.doc_id AND x.word <> y.word GROUP BY x.word, y.word"""


def normalization_changes(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, raw_word, norm_word) where raw and normalized dominant keywords differ."""
    raw_words = keywords(spark, tables_dir, list_id)
    norm_words = validated(raw_words, list_id, normalized=True)
    lines = _lines(spark, tables_dir)
    raw = _dominant(keyword_profile(lines, raw_words), raw_words).withColumnRenamed("word", "raw_word")
    norm = _dominant(keyword_profile(lines, norm_words, normalized=True), norm_words).withColumnRenamed(
        "word", "norm_word")
    both = raw.join(norm, "doc_id", "full_outer")
    return both.where(~F.col("raw_word").eqNullSafe(F.col("norm_word"))).select("doc_id", "raw_word", "norm_word")


NORMALIZATION_CHANGES_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL) + r""",
nkw AS (SELECT """ + NORMALIZE_SQL.format("word") + r""" AS word, prio FROM kw),
ncnt AS (SELECT doc_id, word, prio, count(*) AS n FROM ntok JOIN nkw USING (word) GROUP BY ALL),
nrnk AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, prio) AS pos FROM ncnt),
r AS (SELECT doc_id, word FROM rnk WHERE pos = 1),
n AS (SELECT doc_id, word FROM nrnk WHERE pos = 1)
SELECT coalesce(r.doc_id, n.doc_id) AS doc_id, r.word AS raw_word, n.word AS norm_word
FROM r FULL OUTER JOIN n ON r.doc_id = n.doc_id WHERE r.word IS DISTINCT FROM n.word"""


def surface_forms(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(word, form, n): raw token forms that normalize to exactly one keyword token."""
    words = keywords(spark, tables_dir, list_id)
    kw = F.array(*[F.lit(w) for w in words])
    low = F.lower("text")
    maybe = F.lit(False)
    for w in words:
        maybe = maybe | low.contains(w)
    forms = F.filter(
        F.transform(tokens("text"), lambda t: F.struct(t.alias("form"), tokens(normalize(t)).alias("nt"))),
        lambda s: (F.size(s["nt"]) == 1) & F.array_contains(kw, s["nt"][0]),
    )
    x = _lines(spark, tables_dir).where(F.coalesce(maybe, F.lit(False))).select("line_id", forms.alias("_f"))
    x = once_per_line(x.where(F.size("_f") > 0))
    e = x.select(F.explode("_f").alias("_s"))
    return e.groupBy(F.col("_s.nt")[0].alias("word"), F.col("_s.form").alias("form")).agg(
        F.count(F.lit(1)).alias("n"))


SURFACE_FORMS_SQL = _BASE + r""",
forms AS (SELECT word AS form, regexp_extract_all(""" + NORMALIZE_SQL.format("word") + r""", '[^ \t\n\r\f]+') AS nt
          FROM tok)
SELECT nt[1] AS word, form, count(*) AS n FROM forms
WHERE len(nt) = 1 AND nt[1] IN (SELECT word FROM kw) GROUP BY ALL"""


def _line_stats(spark, tables_dir, words):
    """Per line (once each): upload_id, token count and keyword hits; no text is shuffled."""
    lines = lines_of_current_uploads(spark, tables_dir)
    x = lines.select("line_id", "upload_id", F.size(tokens("text")).alias("n_tok"),
                     keyword_hits("text", words).alias("_h"))
    return once_per_line(x)


def _doc_paths(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return current_uploads(t.uploads).select("upload_id", F.col("path").alias("doc_id"))


def _equals(word):
    return lambda x: x == F.lit(word)


def _doc_token_profile(spark, tables_dir, words):
    """(doc_id, n_tokens, counts) per document with a line, from the deduplicated line stats."""
    st = _line_stats(spark, tables_dir, words)
    per_kw = [F.size(F.filter("_h", _equals(w))) for w in words]
    prof = st.groupBy("upload_id").agg(
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.array(*[F.sum(c).cast("bigint") for c in per_kw]).alias("counts"))
    return prof.join(_doc_paths(spark, tables_dir), "upload_id").drop("upload_id")


def keyword_share(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, n_tokens, n_keyword, share) for documents with at least one token."""
    words = keywords(spark, tables_dir, list_id)
    prof = _doc_token_profile(spark, tables_dir, words)
    nk = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x)
    return prof.where(F.col("n_tokens") > 0).select(
        "doc_id", "n_tokens", nk.alias("n_keyword"), (nk / F.col("n_tokens")).cast("double").alias("share"))


_DOC_TOKENS_SQL = r"""
ntoks AS (SELECT path AS doc_id, sum(len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+'))) AS n_tokens
          FROM kept GROUP BY path)"""

KEYWORD_SHARE_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL, _DOC_TOKENS_SQL) + r"""
SELECT t.doc_id, t.n_tokens, coalesce(sum(c.n), 0)::BIGINT AS n_keyword,
       coalesce(sum(c.n), 0) / t.n_tokens AS share
FROM ntoks t LEFT JOIN cnt c USING (doc_id) WHERE t.n_tokens > 0 GROUP BY t.doc_id, t.n_tokens"""


def keyword_tfidf(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, word, n, tf, idf, tfidf) with tf = n / tokens, idf = ln(N / df)."""
    words = keywords(spark, tables_dir, list_id)
    prof = _doc_token_profile(spark, tables_dir, words)
    c = F.col("counts")
    # One global row: N documents and the document frequency of each keyword,
    # exploded to one row per keyword (a table of exactly len(words) rows).
    stats = prof.agg(F.count(F.lit(1)).alias("n_all"), *[F.count_if(c[i] > 0).alias(f"df{i}") for i in range(len(words))])
    per_kw = stats.select("n_all", F.explode(F.array(*[
        F.struct(F.lit(w).alias("word"), F.col(f"df{i}").alias("df")) for i, w in enumerate(words)])).alias("_s")
    ).select("_s.word", "_s.df", "n_all")
    sparse = prof.select("doc_id", "n_tokens", F.explode(F.arrays_zip(
        F.array(*[F.lit(w) for w in words]).alias("word"), c.alias("n"))).alias("_z")).select(
        "doc_id", "n_tokens", F.col("_z.word").alias("word"), F.col("_z.n").alias("n")).where(F.col("n") > 0)
    j = sparse.join(F.broadcast(per_kw), "word")
    tf = (F.col("n") / F.col("n_tokens")).cast("double")
    idf = F.log(F.col("n_all") / F.col("df")).cast("double")
    return j.select("doc_id", "word", "n", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))


KEYWORD_TFIDF_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL, _DOC_TOKENS_SQL) + r""",
nd AS (SELECT count(DISTINCT path) AS N FROM kept),
df AS (SELECT word, count(*) AS df FROM cnt GROUP BY word)
SELECT c.doc_id, c.word, c.n, c.n / t.n_tokens AS tf, ln(nd.N / df.df) AS idf,
       (c.n / t.n_tokens) * ln(nd.N / df.df) AS tfidf
FROM cnt c JOIN ntoks t USING (doc_id) JOIN df USING (word) CROSS JOIN nd"""


def keyword_line_coverage(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(word, n, n_lines, n_docs) per keyword, keywords that never occur included."""
    words = keywords(spark, tables_dir, list_id)
    hits = _lines(spark, tables_dir).select("line_id", "doc_id", keyword_hits("text", words).alias("_h"))
    hits = once_per_line(hits.where(F.size("_h") > 0))
    per_line = hits.select("line_id", "doc_id", F.explode("_h").alias("word")).groupBy(
        "line_id", "doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    per_doc = per_line.groupBy("doc_id", "word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_lines"))
    per_kw = per_doc.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_docs"))
    all_kw = spark.createDataFrame([(w,) for w in words], "word string")
    return all_kw.join(F.broadcast(per_kw), "word", "left").select(
        "word", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n", "n_lines", "n_docs")])


KEYWORD_LINE_COVERAGE_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL) + r"""
SELECT k.word, count(t.word)::BIGINT AS n, count(DISTINCT t.line_id)::BIGINT AS n_lines,
       count(DISTINCT t.doc_id)::BIGINT AS n_docs
FROM kw k LEFT JOIN tok t ON t.word = k.word GROUP BY k.word"""


def hot_document_counts(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(doc_id, word, n) for the document with the most kept lines (ties: smallest path)."""
    words = keywords(spark, tables_dir, list_id)
    lines = lines_of_current_uploads(spark, tables_dir)
    per_line = once_per_line(lines.select("line_id", "upload_id"))
    n_lines = per_line.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_lines")).join(
        _doc_paths(spark, tables_dir), "upload_id")
    hot = n_lines.orderBy(F.desc("n_lines"), F.asc("doc_id")).limit(1).select("upload_id", "doc_id")
    hot_lines = lines.join(F.broadcast(hot.select("upload_id")), "upload_id", "left_semi")
    prof = keyword_profile(docs_by_path(hot_lines), words, all_docs=True)
    return dense_counts(prof, words)


HOT_DOCUMENT_COUNTS_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL, _DENSE_SQL) + r""",
hot AS (SELECT path FROM kept GROUP BY path ORDER BY count(*) DESC, path LIMIT 1)
SELECT doc_id, word, n FROM dense WHERE doc_id IN (SELECT path FROM hot)"""


def _utc_month(ts):
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def monthly_keyword_counts(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(month, word, n, n_docs): keyword matches per UTC calendar month of reading."""
    words = keywords(spark, tables_dir, list_id)
    hits = _lines(spark, tables_dir).select("line_id", "doc_id", _utc_month(F.col("read_at")).alias("month"),
                                            keyword_hits("text", words).alias("_h"))
    hits = once_per_line(hits.where(F.size("_h") > 0))
    per_doc = hits.select("month", "doc_id", F.explode("_h").alias("word")).groupBy("month", "word", "doc_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("month", "word").agg(F.sum("n").cast("bigint").alias("n"),
                                               F.count(F.lit(1)).alias("n_docs"))


MONTHLY_KEYWORD_COUNTS_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL) + r""",
t AS (SELECT path, CAST(date_trunc('month', read_at AT TIME ZONE 'UTC') AS DATE) AS month,
             unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM kept)
SELECT month, word, count(*) AS n, count(DISTINCT path) AS n_docs FROM t JOIN kw USING (word) GROUP BY ALL"""


def topic_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, word, n_docs): editors' latest valid topic per path against its dominant keyword (list 1)."""
    t = Tables(spark, tables_dir)
    topic = F.lower(F.trim(F.col("topic")))
    labels = t.page_topics.select("label_id", "path", "labeled_at", topic.alias("topic")).where(
        F.col("topic").isin(list(REFERENCE_KEYWORDS)))
    latest = labels.groupBy("path").agg(
        F.max_by("topic", F.struct("labeled_at", "label_id")).alias("topic"))
    dom = dominant_keyword(spark, tables_dir, 1).withColumnRenamed("doc_id", "path")
    return latest.join(dom, "path", "left").groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n_docs"))


TOPIC_AGREEMENT_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL, RANKS_SQL) + r""",
lab AS (SELECT path, lower(trim(topic)) AS topic, labeled_at, label_id FROM page_topics
        WHERE lower(trim(topic)) IN ('agriculture', 'politics', 'education', 'sports')),
latest AS (SELECT path, arg_max(topic, (labeled_at, label_id)) AS topic FROM lab GROUP BY path),
dom AS (SELECT doc_id AS path, word FROM rnk WHERE pos = 1)
SELECT l.topic, d.word, count(*) AS n_docs FROM latest l LEFT JOIN dom d USING (path) GROUP BY ALL"""


def keyword_cooccurrence(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """(a, b, n_docs, n_lines) for every pair of listed keywords, a listed before b, zeros included.

    n_docs counts pages where both occur, n_lines lines (once per line_id)
    where both occur, as whole tokens.  Both come from rows already reduced to
    one count per keyword: the page profile, and per-line counts de-duplicated
    by line_id; each pair is then one conditional sum in a single aggregate.
    """
    words = keywords(spark, tables_dir, list_id)
    pairs = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words))]
    prof = keyword_profile(_lines(spark, tables_dir), words)
    lines = _lines(spark, tables_dir)
    per_line = once_per_line(lines.where(keyword_mention("text", words)).select(
        "line_id", F.array(*line_keyword_counts("text", words)).alias("counts")))

    def both(i, j):
        c = F.col("counts")
        return F.sum(F.when((c[i] > 0) & (c[j] > 0), 1).otherwise(0)).cast("bigint")

    names = [F.struct(F.lit(words[i]).alias("a"), F.lit(words[j]).alias("b")) for i, j in pairs]

    def per_pair(df, out):
        # one row per pair from a one-row aggregate, with the other count zero
        sums = df.agg(*[both(i, j).alias(f"_n{k}") for k, (i, j) in enumerate(pairs)])
        rows = sums.select(F.explode(F.array(*[F.struct(names[k].alias("p"), F.col(f"_n{k}").alias("n"))
                                                 for k in range(len(pairs))])).alias("_z"))
        other = "n_lines" if out == "n_docs" else "n_docs"
        return rows.select(F.col("_z.p.a").alias("a"), F.col("_z.p.b").alias("b"),
                           F.coalesce("_z.n", F.lit(0)).cast("bigint").alias(out),
                           F.lit(0).cast("bigint").alias(other))

    if not pairs:
        return spark.createDataFrame([], "a string, b string, n_docs bigint, n_lines bigint")
    both_counts = per_pair(prof, "n_docs").unionByName(per_pair(per_line, "n_lines"))
    return both_counts.groupBy("a", "b").agg(F.sum("n_docs").cast("bigint").alias("n_docs"),
                                             F.sum("n_lines").cast("bigint").alias("n_lines"))


KEYWORD_COOCCURRENCE_SQL = with_sql(CORPUS_SQL, KEYWORDS_SQL, TOKENS_SQL) + r""",
lk AS (SELECT DISTINCT line_id, doc_id, word FROM tok JOIN kw USING (word)),
dk AS (SELECT DISTINCT doc_id, word FROM lk),
pairs AS (SELECT x.word AS a, y.word AS b FROM kw x JOIN kw y ON x.prio < y.prio),
d AS (SELECT p.a, p.b, count(*) AS n FROM pairs p JOIN dk x ON x.word = p.a
      JOIN dk y ON y.word = p.b AND y.doc_id = x.doc_id GROUP BY ALL),
l AS (SELECT p.a, p.b, count(*) AS n FROM pairs p JOIN lk x ON x.word = p.a
      JOIN lk y ON y.word = p.b AND y.line_id = x.line_id GROUP BY ALL)
SELECT p.a, p.b, coalesce(d.n, 0) AS n_docs, coalesce(l.n, 0) AS n_lines
FROM pairs p LEFT JOIN d USING (a, b) LEFT JOIN l USING (a, b)"""
