"""An archive of everything that stale courses hold, taken before the courses are removed."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursesweep.config import DEFAULT_SITE, SiteProfile
from coursesweep.functions.paths import folder_prefixes
from coursesweep.plans.roster import DEFAULT_AS_OF, stale_course_rows
from coursesweep.session import lasting_path
from coursesweep.sources.releases import Releases
from coursesweep.sources.tables import LmsTables

# Names the course that an archived row belongs to; the tables have columns of their own like course_id.
COURSE = "archived_course"


def _stored_paths(t: LmsTables, courses: DataFrame, site: SiteProfile) -> DataFrame:
    """Content-store paths that are a course's folder or lie below one, with their course."""
    roots = [f"{root}/" for root in (site.courses_root, site.internal_root)]
    folders = courses.select(COURSE, F.explode(F.array(*[F.concat(F.lit(root), COURSE) for root in roots])).alias("folder"))
    above = F.array_append(folder_prefixes(F.col("full_path")), F.col("full_path"))
    in_roots = F.filter(above, lambda p: p.startswith(roots[0]) | p.startswith(roots[1]))
    return t["xyf_urls"].withColumn("folder", F.explode(in_roots)).join(folders, "folder").drop("folder")


def stale_course_archive(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, path: str | None = None, site: SiteProfile = DEFAULT_SITE
) -> DataFrame:
    """Archive the stale non-credit courses with all that belongs to them, and count the rows by course and table.

    Courses are those of ``stale_courses_report``. Archived are their enrolments, content in every version,
    assessments, links, attached files with their texts, placements and stored files. What several
    courses use is archived for each of them. Every table keeps all its columns and gets ``archived_course``.

    The archive is a release in the folder ``path`` (by default one for this extract on the shared storage): a rerun
    replaces it as a whole, and until that is complete the earlier one stays valid. ``read_archive`` reads it.
    """
    t = LmsTables(spark, root)
    if path is None:
        path = lasting_path(spark, f"stale-courses-{zlib.crc32(str(root).rstrip('/').encode()):08x}")
    releases = Releases(spark, path)
    release = releases.last() + 1
    counts = []

    def archive(name: str, rows: DataFrame) -> DataFrame:
        """Writes ``rows`` of a table with their course, and reads them back."""
        columns = [COURSE, *t[name].columns]
        rows.select(*columns).write.mode("overwrite").parquet(f"{releases.folder(release)}/{name}")
        written = spark.read.parquet(f"{releases.folder(release)}/{name}")
        counts.append(written.groupBy(F.col(COURSE).alias("course_id")).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")))
        return written

    def held(name: str, key: str, owners: DataFrame) -> DataFrame:
        """Rows of a table by the ``owner`` that their ``key`` names, with the owner's course."""
        return t[name].join(owners.select(COURSE, F.col("owner").alias(key)).distinct(), key)

    stale = stale_course_rows(t, as_of, 365, site).select(F.col("course_pk1").alias("owner"), F.col("course_id").alias(COURSE)).distinct()
    archive("course_main", held("course_main", "pk1", stale).distinct())
    for name, key in (("course_users", "crsmain_pk1"), ("course_assessment", "crsmain_pk1"), ("domain_course_coll", "course_main_pk1")):
        archive(name, held(name, key, stale).distinct())
    # Versions equal in these columns are copies; comparing whole bodies would shuffle them once more.
    contents = archive("course_contents", held("course_contents", "crsmain_pk1", stale).dropDuplicates([COURSE, "pk1", "dtmodified"]))
    items = contents.select(COURSE, F.col("pk1").alias("owner"))
    archive("link", held("link", "course_contents_pk1", items).distinct())
    attached = archive("course_contents_files", held("course_contents_files", "course_contents_pk1", items).distinct())
    files = attached.select(COURSE, F.col("files_pk1").alias("owner"))
    archive("files", held("files", "pk1", files).distinct())
    archive("file_bodies", held("file_bodies", "files_pk1", files).dropDuplicates([COURSE, "files_pk1"]))
    paths = archive("xyf_urls", _stored_paths(t, stale, site).distinct())
    archive("xyf_files", held("xyf_files", "file_id", paths.select(COURSE, F.col("file_id").alias("owner"))).distinct())
    releases.publish(release, {"as_of": str(as_of)})

    total = counts[0]
    for more in counts[1:]:
        total = total.unionByName(more)
    return total


def read_archive(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table of the valid archive in ``path``, with the column ``archived_course``."""
    releases = Releases(spark, path)
    return spark.read.parquet(f"{releases.folder(releases.last())}/{table}")
