"""Row predicates shared by the reports, as Column expressions.

``startswith``, ``endswith``, ``contains`` and equality reach the Parquet scan
as pushed filters; regular expressions run in the scan stage right after.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def suffix_filter(course_id: Column, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> Column:
    """Ids ending with one of ``include`` (if any given) and with none of ``exclude``; case-sensitive."""
    keep = F.lit(True)
    if include:
        any_of = F.lit(False)
        for suffix in include:
            any_of = any_of | course_id.endswith(suffix)
        keep = keep & any_of
    for suffix in exclude:
        keep = keep & ~course_id.endswith(suffix)
    return keep


def content_type_filter(handler: Column, handler_like: str, available: Column | None = None) -> Column:
    """Items whose handler matches ``handler_like`` (SQL ``LIKE``: exact, or with ``%``),
    optionally only available ones (``available_ind = 'Y'``)."""
    match = handler.like(handler_like) if "%" in handler_like else handler == handler_like
    return match if available is None else match & (available == "Y")


def body_search(body: Column, needle: str) -> Column:
    """Case-sensitive substring test on a large text column."""
    return body.contains(needle)


def filename_match(file_name: Column, pattern: str, negate: bool = False) -> Column:
    """Regular-expression test on file names (Java syntax, ``(?i)`` for any case)."""
    hit = file_name.rlike(pattern)
    return ~hit if negate else hit


def media_name(file_name: Column, extensions: Sequence[str]) -> Column:
    """At least one character, a dot and one of the extensions at the very end, any case.

    ``\\z`` is the true end: a name ending in a newline does not match.
    """
    alternatives = "|".join(extensions)
    return file_name.rlike(rf"(?i)\A.+\.({alternatives})\z")


def is_live(mime_type: Column) -> Column:
    """A stored object that is typed and not in the trash."""
    return mime_type.isNotNull() & (mime_type != "trash")


def large_or_media(
    file_name: Column, file_size: Column, mime_type: Column, extensions: Sequence[str], mb_threshold: int
) -> Column:
    """Live files that are media over 1 MB, or any file over ``mb_threshold`` MB (strict, decimal MB)."""
    return is_live(mime_type) & (
        ((file_size > F.lit(1_000_000)) & media_name(file_name, extensions))
        | (file_size > F.lit(mb_threshold * 1_000_000))
    )


def inactive_since(last_access: Column, created: Column, as_of: dt.date, days: int) -> Column:
    """Last access at or before midnight ``days`` before ``as_of``, and after creation."""
    cutoff = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(days=days)
    # From text, so no session or process time zone can shift the cutoff.
    at = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (last_access <= at) & (last_access > created)
