"""Parsing of the raw listing fields that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_value(price: Column | str) -> Column:
    """Nightly price as ``decimal(12,2)``.

    Every ``$`` and ``,`` is removed and the rest read as a number, so
    ``$1,200.00`` is 1200.00. Null, empty or non-numeric text (``n/a``,
    ``TBD``, a lone ``$``) gives null rather than an error. A column that is
    already numeric is only cast.
    """
    return F.translate(_col(price).cast("string"), "$,", "").try_cast(PRICE_TYPE)


def amenity_set(amenities: Column | str) -> Column:
    """Amenity text such as ``{TV,"Cable TV",Wifi}`` as a sorted set of items.

    Braces and double quotes are removed and the rest split on every comma,
    so a quoted item holding a comma splits too. Empty items are dropped and
    duplicates removed; case and spaces are kept (``TV``, `` TV`` and ``tv``
    are three items). Null gives the empty array. Items sort by code point.
    """
    items = F.array_remove(F.split(F.translate(_col(amenities), '{}"', ""), ","), "")
    return F.coalesce(F.array_sort(F.array_distinct(items)), F.array().cast("array<string>"))
