"""Keeping each course's first hard link current while content changes stream in.

Change rows of ``course_contents`` arrive as files, in any order. Each is reduced,
inside the scan, to the item's first bad link, and a table of the items' newest versions takes that in.
A late older version or a repeated row never replaces a newer one, and only the parts of
the table in which something changes are written. A course's finding is read off that table.

The streaming checkpoint records which files were read. A batch replayed after a
failure changes nothing a second time, so a restart neither loses nor repeats changes.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile
from coursesweep.functions.terms import has_valid_term_scope
from coursesweep.plans.links import body_finding, first_findings, with_course_ids
from coursesweep.session import lasting_path
from coursesweep.sources.keyed import KeyedTable
from coursesweep.sources.tables import files_digest, read_table, table_path
from coursesweep.streaming.changes import state_folder, take_in_changes

ITEMS = "pk1 bigint, dtmodified timestamp_ntz, crsmain_pk1 bigint, finding string"


def run_hardlinks_stream(
    spark: SparkSession,
    changes_path: str,
    courses_root: str,
    state_dir: str,
    files_per_batch: int = 1_000,
    site: SiteProfile = DEFAULT_SITE,
    whole: bool = False,
) -> DataFrame:
    """Process every change file now available under ``changes_path``; return the findings.

    Findings are course_id and link_found of each course in a valid term scope that has one.
    ``state_dir`` holds the streaming checkpoint and the table of items; run
    again with the same folder to pick up new change files incrementally. A
    backfill takes ``files_per_batch`` files at a time. If a file that was read has
    changed since, all files are read anew; with ``whole``, for a path that holds
    all content and not only changes, also if one is gone.
    """
    state_dir = state_folder(spark, state_dir.rstrip("/"), whole)
    items = KeyedTable(spark, f"{state_dir}/items", ITEMS, "pk1", "dtmodified")

    def take(batch: DataFrame) -> int:
        return items.upsert(batch.select("pk1", "dtmodified", "crsmain_pk1", body_finding(site).alias("finding")))

    take_in_changes(spark, changes_path, state_dir, files_per_batch, take)
    courses = read_table(spark, courses_root, "course_main", check=False).where(has_valid_term_scope(F.col("course_id"), site))
    return with_course_ids(first_findings(items.read()), courses)


def hardlinks_stream(spark: SparkSession, root: str, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Stream the extract's content changes through the incremental hard-link job.

    The state folder is derived from the extract location under the shared
    checkpoint folder, so a repeated call resumes from its checkpoint. Findings name
    courses, so a changed course table starts anew.
    """
    tag = f"{zlib.crc32(root.rstrip('/').encode())}-{files_digest(spark, [table_path(root, 'course_main')])}"
    state_dir = lasting_path(spark, f"hardlinks-stream-{tag}")
    return run_hardlinks_stream(spark, table_path(root, "course_contents"), root, state_dir, site=site, whole=True)
