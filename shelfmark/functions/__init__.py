"""Column expressions used across the catalogue jobs.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python worker.
"""

from shelfmark.functions.text import (
    WHITESPACE, clean_text, collapse_whitespace, fold_ascii, like_contains,
    match_key, strip_whitespace, word_tokens,
)
from shelfmark.functions.books import (
    absent, document_id, document_text, extract_isbn, join_list, lookup_request,
)
from shelfmark.functions.display import (
    PLACEHOLDER_THUMBNAIL, escape_html, primary_category, snippet, with_default,
)
from shelfmark.functions.links import shelf_parameter

__all__ = [
    "WHITESPACE", "clean_text", "collapse_whitespace", "fold_ascii", "like_contains",
    "match_key", "strip_whitespace", "word_tokens", "absent", "document_id",
    "document_text", "extract_isbn", "join_list", "lookup_request",
    "PLACEHOLDER_THUMBNAIL", "escape_html", "primary_category", "snippet",
    "with_default", "shelf_parameter",
]
