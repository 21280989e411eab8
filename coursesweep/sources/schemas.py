"""Declared schemas of the LMS extract tables.

Each table is read with these column names and types rather than trusting the
files, so a renamed or retyped column fails at load time instead of producing a
wrong report. ``FILLED`` lists the columns that must never be null; the extract
loader quarantines rows that break it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


L, S, TS = LongType(), StringType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "course_main": _schema(
        ("pk1", L), ("course_id", S), ("course_name", S), ("available_ind", S),
        ("dtcreated", TS), ("dtmodified", TS),
    ),
    "users": _schema(
        ("pk1", L), ("user_id", S), ("firstname", S), ("lastname", S), ("email", S),
    ),
    "course_users": _schema(
        ("pk1", L), ("crsmain_pk1", L), ("users_pk1", L), ("role", S),
        ("available_ind", S), ("enrollment_date", TS), ("last_access_date", TS),
    ),
    "course_contents": _schema(
        ("pk1", L), ("parent_pk1", L), ("crsmain_pk1", L), ("title", S),
        ("cnthndlr_handle", S), ("available_ind", S), ("main_data", S),
        ("dtcreated", TS), ("dtmodified", TS),
    ),
    "course_assessment": _schema(
        ("pk1", L), ("crsmain_pk1", L), ("title", S), ("force_completion_ind", S),
    ),
    "link": _schema(
        ("pk1", L), ("course_contents_pk1", L), ("link_source_table", S),
        ("link_source_pk1", L),
    ),
    "files": _schema(("pk1", L), ("link_name", S), ("file_size", L)),
    "course_contents_files": _schema(
        ("pk1", L), ("course_contents_pk1", L), ("files_pk1", L),
    ),
    "xyf_urls": _schema(
        ("file_id", L), ("parent_id", L), ("file_name", S), ("full_path", S),
    ),
    "xyf_files": _schema(("file_id", L), ("file_size", L), ("mime_type", S)),
    "domain_course_coll": _schema(("course_main_pk1", L), ("domain_pk1", L)),
    "domain_admin": _schema(
        ("pk1", L), ("domain_pk1", L), ("users_pk1", L), ("system_role", S),
    ),
    "domain": _schema(("pk1", L), ("parent_pk1", L), ("name", S)),
    "file_bodies": _schema(("files_pk1", L), ("body", S)),
}

# Columns that a valid row always carries.
FILLED: dict[str, tuple[str, ...]] = {
    "course_main": ("available_ind", "course_id", "course_name", "dtcreated", "dtmodified", "pk1"),
    "users": ("firstname", "lastname", "pk1", "user_id"),
    "course_users": ("available_ind", "crsmain_pk1", "enrollment_date", "pk1", "role", "users_pk1"),
    "course_contents": ("available_ind", "cnthndlr_handle", "crsmain_pk1", "dtcreated", "dtmodified", "pk1"),
    "course_assessment": ("crsmain_pk1", "force_completion_ind", "pk1", "title"),
    "link": ("course_contents_pk1", "link_source_pk1", "link_source_table", "pk1"),
    "files": ("file_size", "link_name", "pk1"),
    "course_contents_files": ("course_contents_pk1", "files_pk1", "pk1"),
    "xyf_urls": ("file_id", "file_name", "full_path"),
    "xyf_files": ("file_id",),
    "domain_course_coll": ("course_main_pk1", "domain_pk1"),
    "domain_admin": ("domain_pk1", "pk1", "system_role", "users_pk1"),
    "domain": ("pk1",),
    "file_bodies": ("files_pk1",),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
# What the ten reports read, and so what the loader publishes unless told otherwise.
REPORT_TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in ("domain", "file_bodies"))
