"""String normalisation.

Two trims exist on purpose. ``trim_strings`` removes only U+0020, which is what the silver
job has always done, so tabs, newlines and no-break spaces survive into silver.
``unicode_trim`` removes any Unicode ``White_Space`` and is used where keys are compared
for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"\p{IsWhite_Space}"


def unicode_trim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tab, newline, no-break space, ...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+\z", "")


def norm_key(col: Column | str) -> Column:
    """Unicode-trimmed and lower-cased; null stays null."""
    return F.lower(unicode_trim(col))


def norm_text(col: Column | str) -> Column:
    """Unicode-trimmed, lower-cased, every run of white space made one space."""
    return F.regexp_replace(norm_key(col), rf"{_WS}+", " ")


def has_odd_padding(col: Column | str) -> Column:
    """First or last character is white space other than U+0020."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(rf"^[{_WS}&&[^ ]]|[{_WS}&&[^ ]]\z")


def null_if_empty(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(""), c)


def trim_strings(df):
    """Trim U+0020 from every top-level string column; names, order and other columns unchanged.

    Strings nested in structs or arrays are left as they are. Column names are quoted, so
    names containing dots work.
    """
    from pyspark.sql import types as T

    return df.withColumns({
        f.name: F.trim(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    })
