"""Word extraction rules.

Two rules are supported:

* **ASCII prefix** (the classic word-count rule): a line is cut at every single
  space U+0020, each token is lower-cased with full Unicode case mapping and
  its word is the token's longest leading run of ``a``-``z``. Tabs, no-break
  spaces, form feeds and carriage returns do not cut, and a token whose run is
  empty gives no word (``Don't`` -> ``don``, ``café`` -> ``caf``, ``42nd`` and
  ``„tak`` -> nothing).
* **Unicode**: the lower-cased text is cut into maximal runs that start with a
  Unicode letter and continue with letters or combining marks. No
  normalisation is applied, so composed and decomposed spellings differ.

Lower-casing the whole line before cutting is equivalent to lower-casing each
token, because case mapping never creates or removes a U+0020 space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of a-z that starts a space-separated token: it is preceded by the start
# of the line or by a space. Matching is greedy, so the run is the longest one.
ASCII_PREFIX_WORD = "(?<![^ ])[a-z]+"
# A Unicode word: a letter followed by letters or combining marks.
UNICODE_WORD = r"\p{L}[\p{L}\p{M}]*"
ASCII_RUN = "^[a-z]*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_prefix_words(text: str | Column) -> Column:
    """Array of the ASCII-prefix words of ``text``, in line order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(ASCII_PREFIX_WORD), 0)


def unicode_words(text: str | Column) -> Column:
    """Array of the Unicode words of ``text``, in line order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(UNICODE_WORD), 0)


def space_tokens(text: str | Column) -> Column:
    """Array of the tokens of ``text`` cut at every single space, empty ones kept."""
    return F.split(_col(text), " ", -1)


def ascii_prefix(token: str | Column) -> Column:
    """The longest leading a-z run of ``token`` after lower-casing ('' if none)."""
    return F.regexp_extract(F.lower(_col(token)), ASCII_RUN, 0)


def ascii_run(word: str | Column) -> Column:
    """The longest leading a-z run of an already lower-cased word ('' if none)."""
    return F.regexp_extract(_col(word), ASCII_RUN, 0)


def tokenize(df, text_col: str = "value", mode: str = "ascii_prefix", keep=(), word_col: str = "word"):
    """One row per word occurrence of ``df[text_col]``, carrying the ``keep`` columns."""
    extract = {"ascii_prefix": ascii_prefix_words, "unicode": unicode_words}[mode]
    return df.select(*keep, F.explode(extract(text_col)).alias(word_col))
