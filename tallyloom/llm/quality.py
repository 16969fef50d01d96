"""Quality rules whose thresholds follow each language and source.

Every measure of a text is summarized in one mergeable quantile sketch per
language and source.  A document is judged by how far it lies from the median
of its group, in units of the group's own spread, instead of by fixed cutoffs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.storage import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A document fails if ``count`` over ``per`` is further from the median than ``spreads`` times the distance
    from the median to the quartile on that side, and than ``least``."""

    count: str
    per: str
    spreads: float
    least: float
    low: bool = False


RULES = (
    Rule("word_chars", "n_words", 12.0, 2.0, low=True),
    Rule("n_symbols", "n_words", 12.0, 0.15),
    Rule("n_dup_lines", "n_lines", 12.0, 0.5),
    Rule("n_repeat_words", "n_words", 12.0, 0.35),
)


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts of each whole text in a struct ``measures``; null counts as empty.

    Words are runs without ASCII white space.  ``n_dup_lines`` are lines with
    a word that equal an earlier one; ``n_repeat_words`` are words inside a
    three-word window that the text holds twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = _let(F.filter(F.split(text, SPACE), lambda w: w != ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words")))
    found = _let(lines, lambda held: F.struct(
        F.size(held).cast("long").alias("n_lines"), (F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines")))
    return docs.withColumns({"_words": counted, "_lines": found}).withColumn("measures", F.struct(
        "_words.n_words",
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        "_lines.n_dup_lines", "_words.n_repeat_words", "_lines.n_lines")).drop("_words", "_lines")


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES, least_docs: int = 100) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of :func:`measure`; they must come from a saved table.

    The base rule rejects texts under 50 words and those that mostly repeat
    themselves; only texts that pass it shape the thresholds.  A source with
    fewer than ``least_docs`` of them in a language uses the merged sketches
    of that language, and no source's limits are wider than those, so a bad
    source can't excuse itself.  Null languages and sources are groups of
    their own.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    shares = [F.try_divide(m[r.count].cast("double"), m[r.per]) for r in rules]
    passed = measured.where(~failed)
    by_source = passed.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"), *[F.kll_sketch_agg_double(x).alias(f"s{i}") for i, x in enumerate(shares)])
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(f"s{i}").alias(f"l{i}") for i in range(len(rules))])
    groups = by_source.withColumnsRenamed({"lang": "_lang", "source": "_source"}).join(
        by_lang, F.col("_lang").eqNullSafe(F.col("lang"))).drop("lang")

    def bounds(sketch: str, r: Rule) -> tuple[Column, Column]:
        q1, mid, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        low = mid - F.greatest(r.spreads * (mid - q1), F.lit(r.least)) if r.low else F.lit(0.0)
        return low, mid + F.greatest(r.spreads * (q3 - mid), F.lit(r.least))

    limits = []
    for i, r in enumerate(rules):
        (low, high), (lang_low, lang_high) = bounds(f"s{i}", r), bounds(f"l{i}", r)
        many = F.col("docs") >= least_docs
        limits.append(F.when(many, F.greatest(low, lang_low)).otherwise(lang_low).alias(f"low{i}"))
        limits.append(F.when(many, F.least(high, lang_high)).otherwise(lang_high).alias(f"high{i}"))
    # Saved, so that Spark knows how small they are and leaves the texts where they lie.
    limits = materialize(groups.select("_lang", "_source", *limits))
    within = F.lit(True)
    for i, x in enumerate(shares):
        within = within & F.coalesce(x.between(F.col(f"low{i}"), F.col(f"high{i}")), F.lit(True))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return measured.join(limits, same, "left").withColumns({"base_failed": failed, "kept": ~failed & within}).select(
        *measured.columns, "base_failed", "kept")


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def count(hashes):
        ordered = F.sort_array(hashes)
        some = _let(ordered, lambda s: F.exists(F.sequence(F.lit(1), F.size(s) - 1), lambda i: F.get(s, i) == F.get(s, i - 1)))
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = _let(placed, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        covered = _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b))
        return F.when(some, covered).otherwise(0)

    return F.when(F.size(words) >= 4, _let(F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), count)).otherwise(0)
