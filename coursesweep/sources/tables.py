"""Reading the LMS extract and the deduplicated views every report starts from.

The extract arrives as one Parquet dataset per table under a root folder
(``<root>/<table>.parquet``). Each table is read with its declared schema, which
is checked against the files first. Nothing is cached or collected: every view
is a lazy plan, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from coursesweep.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table's files lack a declared column or store it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


_CHECKED: set[tuple[str, str, int, int]] = set()


def _path_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Modification time and length of a path, read from the file system (no job)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return status.getModificationTime(), status.getLen()


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of all files at or below ``paths``."""
    jvm, found = spark.sparkContext._jvm, []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files and files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:16]


def check_schema(spark: SparkSession, name: str, path: str) -> None:
    """Compare the files' own schema (read from one footer) with the declared one.

    Reading a footer is a small Spark job, so a path that was already checked
    and has not changed since (same modification time and length) is not
    checked again within the process.
    """
    key = (name, path, *_path_state(spark, path))
    if key in _CHECKED:
        return
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing from {path}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    _CHECKED.add(key)


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """One extract table with its declared column names and types."""
    path = table_path(root, name)
    if check:
        check_schema(spark, name, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_tables(
    spark: SparkSession, location: str, fmt: str = "parquet", options: dict[str, str] | None = None,
    names=None,
) -> dict[str, DataFrame]:
    """Every extract table under ``location`` (``<location>/<table>.<fmt>``) with its declared schema.

    Any file format Spark reads works (``parquet``, ``orc``, ``json``, ``csv``
    with ``options={"header": "true"}``); Parquet files are also checked
    against the declared schema before use. For the live database see
    ``sources.jdbc.read_jdbc_table``.
    """
    from coursesweep.sources.schemas import TABLE_NAMES

    out = {}
    for name in names or TABLE_NAMES:
        if fmt == "parquet":
            out[name] = read_table(spark, location, name)
        else:
            out[name] = (
                spark.read.format(fmt).options(**(options or {})).schema(SCHEMAS[name])
                .load(f"{location.rstrip('/')}/{name}.{fmt}")
            )
    return out


class LmsTables:
    """Lazy access to the extract tables of one root folder, plus shared views.

    Instead of a folder, ``root`` may be the tables themselves by name, as
    ``load_tables`` returns them or read from the database by ``sources.jdbc``.
    """

    def __init__(self, spark: SparkSession, root: str | dict[str, DataFrame], check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._frames: dict[str, DataFrame] = {} if isinstance(root, str) else dict(root)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name, self.check)
        return self._frames[name]

    # Deduplicated views. Repeated extract batches produce whole-row copies, so a
    # distinct over the needed columns plus the key removes them; the aggregation
    # runs map-side first, so copies are dropped before any shuffle.

    def enrolments(self, *cols: str) -> DataFrame:
        """``course_users`` with each enrolment ``pk1`` once."""
        return self["course_users"].select("pk1", *cols).distinct()

    def links(self, *cols: str) -> DataFrame:
        """``link`` with each link ``pk1`` once."""
        return self["link"].select("pk1", *cols).distinct()

    def courses(self, *cols: str) -> DataFrame:
        """``course_main`` (one row per course)."""
        return self["course_main"].select("pk1", *cols)

    def current_contents(self, *cols: str, where=None) -> DataFrame:
        """Current content items: the latest ``dtmodified`` version of each ``pk1``.

        ``where`` is a predicate on the item's own columns. It is applied to the
        versions before they meet the latest-version keys, which is equivalent
        (a current row satisfying it is exactly a satisfying row that is the
        latest) and means only matching rows, with their large bodies, cross the
        shuffle; the keys side carries just ``pk1`` and a timestamp.
        """
        from coursesweep.operators.current import latest_versions

        return latest_versions(self["course_contents"], "pk1", "dtmodified", cols, where)
