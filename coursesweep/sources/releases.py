"""Numbered releases of stored data, each valid as a whole or not at all.

A release is written to a folder of its own and then declared valid by a small file.
Readers take the last valid release, so they never see one half written. What a job that was
cut off has left is written over by the next. Earlier releases stay until somebody removes them.

    <path>/data/release=<n>/...
    <path>/valid/<n>              JSON: what the writer has to say about the release
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from coursesweep.session import file_system


class Releases:
    """The releases in the folder ``path`` on shared storage, numbered from 1. One job may write at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def folder(self, release: int) -> str:
        return f"{self.path}/data/release={release}"

    def last(self) -> int:
        """The last valid release, 0 if there is none."""
        fs, place = file_system(self.spark, f"{self.path}/valid")
        names = [file.getPath().getName() for file in fs.listStatus(place)] if fs.exists(place) else []
        return max((int(name) for name in names if name.isdigit()), default=0)

    def about(self, release: int) -> dict:
        return json.loads(self.spark.read.text(f"{self.path}/valid/{release}", wholetext=True).first()[0])

    def publish(self, release: int, about: dict) -> None:
        """Declares valid what lies in the release's folder."""
        fs, place = file_system(self.spark, f"{self.path}/valid/{release}")
        unfinished = place.suffix(".new")
        out = fs.create(unfinished, True)
        out.write(bytearray(json.dumps(about).encode()))
        out.close()
        if not fs.rename(unfinished, place):
            raise OSError(f"{place} exists already; does another job write there?")
