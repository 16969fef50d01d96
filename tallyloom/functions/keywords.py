"""Keyword lists: loading, validation and the per-keyword tie order.

A keyword list is configuration, not data: one row of the ``keyword_lists``
table.  It is read once on the driver (a single bounded row) so that matching
can use literal expressions that Catalyst turns into hash-set lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import normalize_py, split_py

# The reference keyword list, in tie order: the word listed first wins a tie.
REFERENCE_KEYWORDS = ("agriculture", "politics", "education", "sports")

# Reasons a list is refused, in the order they are checked.
REASONS = ("null_list", "empty_list", "null_entry", "repeated_entry", "not_one_token")


class InvalidKeywordList(ValueError):
    """Raised when a keyword list cannot be used."""

    def __init__(self, list_id, reason: str):
        super().__init__(f"keyword list {list_id} is invalid: {reason}")
        self.list_id = list_id
        self.reason = reason


def check_keywords(words: Sequence[str | None] | None, normalized: bool = False) -> str | None:
    """Return ``None`` for a usable list, else the first failing reason.

    With ``normalized=True`` each entry is normalized (lower-case, punctuation
    to spaces) before the checks.
    """
    if words is None:
        return "null_list"
    words = list(words)
    if not words:
        return "empty_list"
    if any(w is None for w in words):
        return "null_entry"
    if normalized:
        words = [normalize_py(w) for w in words]
    if len(set(words)) != len(words):
        return "repeated_entry"
    if any(split_py(w) != [w] for w in words):
        return "not_one_token"
    return None


def validated(words: Sequence[str | None] | None, list_id=None, normalized: bool = False) -> list[str]:
    """The list itself (normalized if asked) or :class:`InvalidKeywordList`."""
    reason = check_keywords(words, normalized)
    if reason is not None:
        raise InvalidKeywordList(list_id, reason)
    return [normalize_py(w) for w in words] if normalized else list(words)


def read_keyword_list(spark: SparkSession, lists: DataFrame, list_id: int = 1,
                      normalized: bool = False) -> list[str]:
    """Fetch one list by id and validate it; raises for a missing or invalid list."""
    rows = lists.where(F.col("list_id") == F.lit(list_id)).select("keywords").limit(2).collect()
    if len(rows) != 1:
        raise InvalidKeywordList(list_id, "missing" if not rows else "duplicate_list_id")
    return validated(rows[0]["keywords"], list_id, normalized)


def keyword_table(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    """(word, prio) rows, prio 1 for the first keyword; a tiny constant table."""
    return spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, prio int")


def prio(word: str | Column, words: Sequence[str]) -> Column:
    """1-based position of ``word`` in the list (0 if absent)."""
    w = F.col(word) if isinstance(word, str) else word
    return F.array_position(F.array(*[F.lit(x) for x in words]), w).cast("int")


def list_validation(lists: DataFrame) -> DataFrame:
    """One row per list: list_id, valid, reason, normalized_valid; computed with column expressions."""
    return lists.select(
        "list_id",
        _reason_expr(F.col("keywords"), False).alias("reason"),
        _reason_expr(F.col("keywords"), True).alias("_nreason"),
    ).select(
        "list_id",
        F.col("reason").isNull().alias("valid"),
        "reason",
        F.col("_nreason").isNull().alias("normalized_valid"),
    )


def _reason_expr(kw: Column, normalized: bool) -> Column:
    from tallyloom.functions.text import PUNCT, TOKEN

    entries = F.transform(kw, lambda x: F.regexp_replace(F.lower(x), F.lit(PUNCT), F.lit(" "))) if normalized else kw
    n = F.size(kw)
    has_null = F.exists(kw, lambda x: x.isNull())
    repeated = F.size(F.array_distinct(entries)) != F.size(entries)
    not_one = F.exists(
        entries,
        lambda x: (F.size(F.regexp_extract_all(x, F.lit(TOKEN), 0)) != 1)
        | (F.regexp_extract(x, TOKEN, 0) != x),
    )
    return (
        F.when(kw.isNull(), F.lit("null_list"))
        .when(n == 0, F.lit("empty_list"))
        .when(has_null, F.lit("null_entry"))
        .when(repeated, F.lit("repeated_entry"))
        .when(not_one, F.lit("not_one_token"))
    )
