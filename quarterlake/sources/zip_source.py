"""Release zip archives as a source for ``spark.read`` and ``spark.readStream``.

    spark.dataSource.register(ReleaseZips)
    lines = spark.read.format("release_zips").load("/data/zips")

gives the lines table, ``(archive, member, line_no, line)``, one task a member.

A batch reader with the option ``pushdown`` set to true opens only the archives and
members that filters on their names leave (equal to, in, starts with, ends with,
contains). Spark wants ``spark.sql.python.filterPushdown.enabled`` set for that.

A stream remembers each archive with its size and time. It reads an archive as a whole
once it is there, and again when it was replaced; move only finished files into the folder.
"""

from __future__ import annotations

import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, In,
                                    InputPartition, StringContains, StringEndsWith, StringStartsWith)

from quarterlake.sources.archives import LINES_SCHEMA, member_lines, open_archive

NAMES = ("archive", "member")
_TESTS = {EqualTo: lambda name, value: name == value, In: lambda name, value: name in value,
          StringStartsWith: str.startswith, StringEndsWith: str.endswith, StringContains: str.__contains__}


@dataclass
class Member(InputPartition):
    path: str
    member: str


def _archives(options: dict) -> dict[str, str]:
    """Path of each archive in the folder, with what changes when it is replaced."""
    fs, folder = pafs.FileSystem.from_uri(options["path"])
    start = options["path"].rstrip("/")
    return {f"{start}/{f.base_name}": f"{f.size} {f.mtime_ns}"
            for f in fs.get_file_info(pafs.FileSelector(folder))
            if f.type == pafs.FileType.File and fnmatch(f.base_name, options.get("pattern", "ris*.zip"))}


def _members(path: str) -> list[Member]:
    with open_archive(path) as file, zipfile.ZipFile(file) as archive:
        return [Member(path, name) for name in archive.namelist() if not name.endswith("/")]


def _lines(part: Member) -> Iterator[pa.RecordBatch]:
    return member_lines([pa.RecordBatch.from_pylist(
        [{"archive": posixpath.basename(part.path), "member": part.member, "path": part.path}])])


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options, self.kept = options, []

    def _keeps(self, column: str, name: str) -> bool:
        return all(_TESTS[type(f)](name, f.value) for f in self.kept if f.attribute == (column,))

    def partitions(self) -> list[Member]:
        found = [m for path in sorted(_archives(self.options)) if self._keeps("archive", posixpath.basename(path))
                 for m in _members(path) if self._keeps("member", m.member)]
        return found or [Member("", "")]  # Spark wants at least one

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        return _lines(partition) if partition.path else iter(())


class _PruningReader(_Reader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if type(f) in _TESTS and f.attribute in [(n,) for n in NAMES]:
                self.kept.append(f)
            else:
                yield f


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return dict(sorted(_archives(self.options).items()))

    def partitions(self, start: dict, end: dict) -> list[Member]:
        return [m for path, state in end.items() if start.get(path) != state for m in _members(path)]

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        return _lines(partition)


class ReleaseZips(DataSource):
    @classmethod
    def name(cls) -> str:
        return "release_zips"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        pushdown = self.options.get("pushdown", "false").lower() == "true"
        return (_PruningReader if pushdown else _Reader)(dict(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(dict(self.options))
