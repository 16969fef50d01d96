"""Column expressions for cleaning and splitting text.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation on the executors and never crosses into
Python.

Two tokenizations exist on purpose.  The word count lower-cases text and turns
a fixed set of punctuation characters into spaces before splitting; the
keyword jobs split raw text, so ``Sports`` and ``sports,`` are not ``sports``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, TAB, LF, CR and form feed.  Vertical tab, no-break
# space and other white space are ordinary token characters.
SEPARATORS = " \t\n\r\f"

# A token is a maximal run of non-separator characters (Java regex).
TOKEN = r"[^ \t\n\r\f]+"

# The 24 punctuation characters the word count turns into spaces:
# _ | $ # < > ^ = [ ] * / \ , ; . - : ( ) ? ! " '
# The other ASCII punctuation (% & + @ ` { } ~) is kept inside tokens.
PUNCT_CHARS = "_|$#<>^=[]*/\\,;.-:()?!\"'"
PUNCT = r"[_|$#<>^=\[\]*/\\,;.\-:()?!\"']"

# Up to this many keywords, a substring test and a regex for each are faster than taking all tokens apart.
FEW_WORDS = 24

# Lines made only of these characters are blank.
BLANK = r"\A[ \t\f]*\z"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: str | Column) -> Column:
    """Lower-case (full Unicode mapping) and replace each punctuation character by one space.

    NULL stays NULL.  Applying it twice changes nothing.
    """
    return F.regexp_replace(F.lower(as_col(text)), F.lit(PUNCT), F.lit(" "))


def normalize_py(s: str | None) -> str | None:
    """The same normalization for a Python string, used on keyword lists."""
    if s is None:
        return None
    low = s.lower()
    return "".join(" " if ch in PUNCT_CHARS else ch for ch in low)


def tokens(text: str | Column) -> Column:
    """Array of the tokens of a line, in order; NULL text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(as_col(text), F.lit(TOKEN), 0),
        F.array().cast("array<string>"),
    )


def split_py(s: str | None) -> list[str]:
    """Python twin of :func:`tokens`, used on keyword lists."""
    if s is None:
        return []
    out, cur = [], []
    for ch in s:
        if ch in SEPARATORS:
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def _regex_literal(word: str) -> str:
    # A backslash before a non-alphabetic character is always a literal in
    # Java regex; letters and digits are literal as they are.
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in word)


def whole_token_pattern(words: Sequence[str]) -> str:
    """Java regex matching any of ``words`` as a whole token."""
    alts = "|".join(_regex_literal(w) for w in words)
    return rf"(?<![^ \t\n\r\f])(?:{alts})(?![^ \t\n\r\f])"


def keyword_hits(text: str | Column, words: Sequence[str]) -> Column:
    """Array of the tokens of a line that equal one of ``words`` exactly, in line order.

    A few words are found by one regex, guarded by a cheap substring test, so
    lines mentioning no keyword never run it.  The tokens of a line are looked
    up in a hash set when there are more than ``FEW_WORDS``.
    """
    t = as_col(text)
    if len(words) > FEW_WORDS:
        return F.filter(tokens(t), lambda token: token.isin(list(words)))
    hits = F.regexp_extract_all(t, F.lit(whole_token_pattern(words)), 0)
    return F.when(keyword_mention(t, words), hits).otherwise(F.array().cast("array<string>"))


def keyword_mention(text: str | Column, words: Sequence[str]) -> Column:
    """Predicate: the line may hold one of ``words`` (no false negatives)."""
    t = as_col(text)
    if len(words) > FEW_WORDS:
        return F.size(keyword_hits(t, words)) > 0
    maybe = F.lit(False)
    for w in words:
        maybe = maybe | t.contains(w)
    return F.coalesce(maybe, F.lit(False))


def base_name(path: str | Column) -> Column:
    """Text after the last ``/`` (the whole path if there is none)."""
    return F.substring_index(as_col(path), "/", -1)


def decode_uri(uri: str | Column) -> Column:
    """A file's path from its URI: ``%XX`` escapes decoded once as UTF-8; ``+`` and invalid escapes stay as written."""
    kept = F.regexp_replace(as_col(uri), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.replace(kept, F.lit("+"), F.lit("%2B")))


def directory(path: str | Column) -> Column:
    """Text up to, not including, the last ``/``."""
    return F.regexp_extract(as_col(path), r"(?s)^(.*)/[^/]*$", 1)


def is_hidden(path: str | Column) -> Column:
    """A base name starting with ``_`` or ``.`` marks a file a directory scan skips."""
    b = base_name(path)
    return b.startswith("_") | b.startswith(".")


def is_blank(text: str | Column) -> Column:
    return as_col(text).rlike(BLANK)
