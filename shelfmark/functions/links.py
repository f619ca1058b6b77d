"""Expressions over links found in catalogue listing pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shelf_parameter(href: Column | str, name: str = "shelfnumber") -> Column:
    """Text after the first ``name=`` up to the next '&' or the end ('' if empty).

    Nothing else is parsed, so a '#fragment' stays part of the value.  Null when
    the href does not contain ``name=``.
    """
    href = F.col(href) if isinstance(href, str) else href
    marker = f"{name}="
    pos = F.locate(marker, href)
    value = F.split_part(F.substr(href, pos + F.lit(len(marker))), F.lit("&"), F.lit(1))
    return F.when(pos > 0, value)
