"""Field profiles of listings: phone digits, website hosts, postal-code shapes, name endings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import norm_text, unicode_trim


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def phone_digits(phone: Column | str) -> Column:
    return F.regexp_replace(_c(phone), r"[^0-9]", "")


def phone_is_valid(digits: Column) -> Column:
    """Ten digits, not starting with 0 or 1."""
    return (F.length(digits) == 10) & ~F.substring(digits, 1, 1).isin("0", "1")


def website_host(url: Column | str) -> Column:
    """Host of a website URL: after the first ``://``, up to '/', '?', '#' or ':', trimmed,
    lower-cased, one leading ``www.`` removed; '' becomes null."""
    u = _c(url)
    pos = F.instr(u, "://")
    rest = F.when(pos > 0, F.substring(u, pos + 3, F.length(u))).otherwise(u)
    host = F.lower(unicode_trim(F.regexp_extract(rest, r"^[^/?#:]*", 0)))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != "", host)


def postal_shape(code: Column | str) -> Column:
    """Each ASCII digit becomes '9' and each ASCII letter 'A'; other characters stay."""
    return F.regexp_replace(F.regexp_replace(_c(code), "[0-9]", "9"), "[A-Za-z]", "A")


def name_suffix(name: Column | str, words: int = 2) -> Column:
    """The last ``words`` space-separated words of the normalised name, or all of it."""
    n = norm_text(name)
    parts = F.split(n, " ")
    return F.when(F.size(parts) >= words, F.array_join(F.slice(parts, -words, words), " ")).otherwise(n)


__all__ = ["phone_digits", "phone_is_valid", "website_host", "postal_shape", "name_suffix"]
