"""Display values for list and detail views of a book."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.functions.books import absent

# Shown when a book has no cover image.
PLACEHOLDER_THUMBNAIL = "https://via.placeholder.com/120x180?text=No+Cover"

# Replacements of HTML escaping, applied in this order ('&' first).
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))

SNIPPET_LENGTH = 250


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_html(c: Column | str) -> Column:
    """Escape &, <, >, " and ' for HTML; null stays null, entities are not decoded."""
    out = _col(c)
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def snippet(c: Column | str, length: int = SNIPPET_LENGTH) -> Column:
    """First ``length`` characters plus '...' when the text is longer; else unchanged."""
    c = _col(c)
    return F.when(F.char_length(c) > length,
                  F.concat(F.substring(c, 1, length), F.lit("..."))).otherwise(c)


def primary_category(c: Column | str) -> Column:
    """Text before the first ',' (untrimmed), or 'General' when null or ''."""
    c = _col(c)
    return F.when(absent(c), F.lit("General")).otherwise(F.substring_index(c, ",", 1))


def with_default(value: Column, original: Column | str, default: str) -> Column:
    """``value`` unless ``original`` is null or '', in which case ``default``."""
    return F.when(absent(original), F.lit(default)).otherwise(value)
