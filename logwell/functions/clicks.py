"""Column functions for one access-log line.

A line is ``ip TAB time TAB request TAB status TAB referer [TAB ...]``. Each
function takes already split fields and returns null where the field does not
meet its rule, so validity is a null check and no row ever raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwell.functions.text import split_tokens

# Exactly ``yyyy-MM-dd HH:mm:ss`` with ASCII digits.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# An optional sign and digits; the 32-bit range is checked by the cast.
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+\z"
# Third '/'-piece of a course path: signed digits, a dot, then dot-free text.
COURSE_PIECE_PATTERN = r"^([+-]?[0-9]+)[.][^.]*\z"
# Course pages are the paths that start with this prefix (case matters).
COURSE_PATH_PREFIX = "/class"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_time(field: Column | str) -> Column:
    """Timestamp of a ``yyyy-MM-dd HH:mm:ss`` field read as UTC; null unless the
    field has exactly that shape and names a real time (no 30 February, no hour 25)."""
    f = _col(field)
    parsed = F.try_to_timestamp(F.concat(f, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(f.rlike(LOG_TIME_PATTERN), parsed)


def compact_time(field: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` rewritten as ``yyyyMMddHHmmss`` (apply to valid times)."""
    return F.translate(_col(field), "- :", "")


def strict_int(field: Column | str) -> Column:
    """Strict 32-bit integer: optional sign and ASCII digits only, no spaces; else null."""
    f = _col(field)
    return F.when(f.rlike(SIGNED_DIGITS_PATTERN), f.try_cast("int"))


def request_path(request: Column | str) -> Column:
    """Second piece of the request split at single spaces; null when there is none."""
    return F.get(split_tokens(request, " "), 1)


def course_id(path: Column | str) -> Column:
    """Course id of a request path.

    0 for paths outside ``/class``; for course paths the third '/'-piece must be
    signed digits within 32 bits, a dot and dot-free text, else null (invalid).
    """
    p = _col(path)
    piece = F.get(F.split(p, "/", -1), 2)
    # One regex pass: the group is empty exactly when the piece does not match.
    digits = F.regexp_extract(piece, COURSE_PIECE_PATTERN, 1)
    parsed = F.when(digits != "", digits.try_cast("int"))
    return F.when(p.startswith(COURSE_PATH_PREFIX), parsed).otherwise(F.lit(0))


def day_course_key(log_day: Column | str, course: Column | str) -> Column:
    """Counter row key ``yyyyMMdd_<course id>``; the id in plain decimal."""
    return F.concat(_col(log_day), F.lit("_"), _col(course).cast("string"))


def referer_host(referer: Column | str) -> Column:
    """Lower-cased host of an ``http://`` or ``https://`` referer (any case), up to
    the first '/', '?', '#', ':' or the end; null for anything else such as '-'."""
    r = _col(referer)
    host = F.regexp_extract(r, r"^(?i)https?://([^/?#:]*)", 1)
    return F.when(r.rlike(r"^(?i)https?://"), F.lower(host))
