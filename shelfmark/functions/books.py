"""Expressions over book records: identifiers, list columns, index text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def absent(c: Column | str) -> Column:
    """True when a value is null or '' (how the catalogue tests presence)."""
    c = _col(c)
    return c.isNull() | (c == "")


def present(c: Column | str) -> Column:
    """The value itself, or null when it is null or ''."""
    return F.nullif(_col(c), F.lit(""))


def extract_isbn(identifiers: Column | str, kind: str) -> Column:
    """Identifier of the last list element whose type is exactly ``kind``.

    Null when the list is null or has no such element; the value is not
    validated or reformatted.
    """
    matching = F.filter(_col(identifiers), lambda x: x["type"] == F.lit(kind))
    return F.try_element_at(matching, F.lit(-1))["identifier"]


def join_list(c: Column | str) -> Column:
    """List elements joined by ', '; [] gives '', null stays null, null elements skipped."""
    return F.array_join(_col(c), ", ")


# Labels of the parts of an indexed document, in the order they are joined.
DOCUMENT_PARTS = (
    ("Title: ", "title"),
    ("Subtitle: ", "subtitle"),
    ("Authors: ", "authors"),
    ("Categories: ", "categories"),
    ("Description: ", "description"),
)


def document_text(prefix: str = "") -> Column:
    """'Label: value' parts joined by ' | ', skipping null or '' values; '' if none."""
    parts = [F.concat(F.lit(label), present(prefix + name)) for label, name in DOCUMENT_PARTS]
    return F.concat_ws(" | ", *parts)


def document_id(isbn_13: Column | str = "isbn_13", google_id: Column | str = "google_id",
                book_id: Column | str = "id") -> Column:
    """Index key of a book: ISBN-13, else provider volume id, else the book id as text."""
    return F.coalesce(present(isbn_13), present(google_id), _col(book_id).cast("string"))


def lookup_request(title: Column | str, author: Column | str) -> Column:
    """Provider search string: 'intitle:T', plus '+inauthor:A' when A is not ''."""
    author = _col(author)
    return F.concat(
        F.lit("intitle:"), _col(title),
        F.when(author != "", F.concat(F.lit("+inauthor:"), author)).otherwise(F.lit("")))
