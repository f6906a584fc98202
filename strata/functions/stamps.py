"""Batch stamps and snapshot names.

The lake uses two text forms of an instant, both in UTC and both sortable as text:
``yyyyMMdd_HHmmss`` in snapshot names and ``yyyy-MM-dd HH:mm:ss`` as the batch stamp.
Rendering goes through a zone-less timestamp built from epoch seconds, so the session
time zone never changes the text and fractions of seconds are dropped, not rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_STYLE = "yyyyMMdd_HHmmss"
BATCH_STYLE = "yyyy-MM-dd HH:mm:ss"
_EPOCH = "1970-01-01 00:00:00"


def utc_wallclock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, whole seconds, as TIMESTAMP_NTZ."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(c)
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)")
    )


def format_stamp(ts: Column | str, style: str = BATCH_STYLE) -> Column:
    """Render an instant in UTC as text, in ``NAME_STYLE`` or ``BATCH_STYLE``."""
    return F.date_format(utc_wallclock(ts), style)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def stamp_from_name(key: Column | str) -> Column:
    """``.../listing_20250131_061014.json`` -> ``2025-01-31 06:10:14``; null if absent."""
    c = F.col(key) if isinstance(key, str) else key
    m = F.regexp_extract(c, r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\D*$", 0)
    return F.when(
        m != "",
        F.concat_ws(
            "",
            F.substring(m, 1, 4), F.lit("-"), F.substring(m, 5, 2), F.lit("-"), F.substring(m, 7, 2),
            F.lit(" "), F.substring(m, 10, 2), F.lit(":"), F.substring(m, 12, 2), F.lit(":"),
            F.substring(m, 14, 2),
        ),
    )


def compact_stamp(stamp: Column | str) -> Column:
    """``2025-01-31 06:10:14`` -> ``20250131_061014`` (the partition value of a batch)."""
    c = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.translate(F.regexp_replace(c, " ", "_"), "-:", "")


def stamp_text_from_name(name: str) -> str | None:
    """Driver-side twin of :func:`stamp_from_name` for a handful of snapshot names."""
    import re

    m = re.search(r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\D*$", name)
    return f"{m[1]}-{m[2]}-{m[3]} {m[4]}:{m[5]}:{m[6]}" if m else None


def compact_text(stamp: str) -> str:
    """Driver-side twin of :func:`compact_stamp` for folder names."""
    return stamp.replace(" ", "_").replace("-", "").replace(":", "")
