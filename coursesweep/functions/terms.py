"""Column functions over course ids: term prefix, course kind and report scope."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, TERM_PATTERN, SiteProfile


def id_prefix(course_id: Column) -> Column:
    """Text before the first ``-`` of a course id (the whole id if it has none)."""
    return F.substring_index(course_id, "-", 1)


def is_valid_term(text: Column) -> Column:
    """True when the text is exactly a term code such as ``1157``."""
    return text.rlike(rf"\A{TERM_PATTERN}\z")


def term_of(course_id: Column) -> Column:
    """The course's term code, or null when the id has no valid term prefix."""
    prefix = id_prefix(course_id)
    return F.when(is_valid_term(prefix), prefix)


def course_kind(course_id: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """Course kind from the id suffix: ``sis``, ``content``, ``zero_credit`` or ``plain``."""
    return (
        F.when(course_id.endswith(site.sis_suffix), "sis")
        .when(course_id.endswith(site.content_suffix), "content")
        .when(course_id.endswith(site.zero_credit_suffix), "zero_credit")
        .otherwise("plain")
    )


def in_term(course_id: Column, term: str | None, site: SiteProfile = DEFAULT_SITE) -> Column:
    """Ids of one term (``<term>-INST00-...``); with no term, every non-null id.

    ``startswith`` is used rather than a regex so the predicate reaches the
    Parquet scan as a pushed filter.
    """
    if term is None:
        return course_id.isNotNull()
    return course_id.startswith(site.term_prefix(term))


def initial_in_range(text: Column, prefix_len: int, lo: str, hi: str) -> Column:
    """True when the character right after a fixed-length prefix lies in ``[lo, hi]``.

    The per-initial scoping of the instructor and hard-link reports: ids whose
    next character falls outside the range are not reported.
    """
    first = F.substring(text, prefix_len + 1, 1)
    return (F.length(text) > prefix_len) & (first >= F.lit(lo)) & (first <= F.lit(hi))


def in_scanned_scope(course_id: Column, term: str, site: SiteProfile = DEFAULT_SITE) -> Column:
    """Course ids of a term whose first character after the prefix is ``A``-``Z``."""
    prefix = site.term_prefix(term)
    return course_id.startswith(prefix) & initial_in_range(course_id, len(prefix), "A", "Z")


def has_valid_term_scope(course_id: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """Ids that read ``<valid term>-INST00-`` at the start, any term."""
    return course_id.rlike(rf"\A{TERM_PATTERN}-{site.institution}-")


def in_any_scanned_scope(course_id: Column, site: SiteProfile = DEFAULT_SITE) -> Column:
    """``in_scanned_scope`` of any valid term."""
    return course_id.rlike(rf"\A{TERM_PATTERN}-{site.institution}-[A-Z]")
