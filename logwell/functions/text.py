"""Text column functions.

Splitting follows ``java.lang.String.split(sep)`` on a single character, the
tokenizer the log and word-count jobs are defined by:

* empty tokens before or between separators are kept;
* trailing empty tokens are dropped;
* ``""`` gives ``[""]`` and a string made only of separators gives ``[]``.

Spark's own ``split`` keeps trailing empty tokens, so the separator run at the
end is trimmed first and the two empty cases are handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that have a meaning in a Java regular expression.
_REGEX_META = set(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode a binary column as UTF-8; each invalid byte sequence becomes U+FFFD.

    A null stays null.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def strip_cr(c: Column | str) -> Column:
    """Remove every carriage return from a string column."""
    return F.translate(_col(c), "\r", "")


def split_tokens(c: Column | str, sep: str) -> Column:
    """Split a string column at every single ``sep`` character, Java style.

    Returns ``array<string>``; a null input gives null (and so no rows when
    exploded).
    """
    if len(sep) != 1:
        raise ValueError("split_tokens splits on exactly one character")
    s = _col(c)
    pattern = "\\" + sep if sep in _REGEX_META else sep
    trimmed = F.rtrim(s, F.lit(sep))
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )
