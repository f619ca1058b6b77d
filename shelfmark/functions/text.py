"""Text normalisation: white space, edge punctuation, case folding, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (29 of them): ASCII controls
# TAB..CR, the file/group/record/unit separators U+001C..U+001F, space, NEL,
# NBSP, OGHAM SPACE MARK, U+2000..U+200A, LINE and PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.  Java's \s
# misses most of them, so the class is spelled out.
WHITESPACE = (
    "[\\x{9}-\\x{D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Punctuation the lookup step strips from both ends of a title or author.
EDGE_PUNCTUATION = "[.,/:;]"

# Curly quotes removed by the match key: U+2018, U+2019, U+201C, U+201D.
CURLY_QUOTES = "[\\x{2018}\\x{2019}\\x{201C}\\x{201D}]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    collapsed = F.regexp_replace(_col(c), WHITESPACE + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def clean_text(c: Column | str) -> Column:
    """Lookup form of a title or author.

    Null becomes ''; white space runs collapse to one space and the ends are
    trimmed; then '.', ',', '/', ':' and ';' are stripped from both ends.  No
    trim follows, so 'Algorithms /' gives 'Algorithms '.
    """
    collapsed = collapse_whitespace(F.coalesce(_col(c), F.lit("")))
    return F.regexp_replace(collapsed, f"^{EDGE_PUNCTUATION}+|{EDGE_PUNCTUATION}+$", "")


def match_key(c: Column | str) -> Column:
    """Case- and spacing-insensitive key: lower case, no curly quotes, one space."""
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    return collapse_whitespace(F.regexp_replace(lowered, CURLY_QUOTES, ""))


def fold_ascii(c: Column | str) -> Column:
    """Lower-case A-Z only; every other character, accented letters too, is kept."""
    return F.translate(_col(c), _UPPER, _LOWER)


def like_contains(text: Column | str, q: Column | str) -> Column:
    """``text LIKE '%' || q || '%'`` with ASCII-only case folding.

    '%' and '_' in ``q`` are wildcards; a backslash is an ordinary character,
    so it is doubled before Spark's default escape character sees it.
    """
    pattern = F.concat(F.lit("%"), F.replace(fold_ascii(q), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return F.like(fold_ascii(text), pattern)


def word_tokens(c: Column | str) -> Column:
    """Distinct lower-cased runs of Unicode letters or digits, as an array."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit("[\\p{L}\\p{Nd}]+"), 0))
