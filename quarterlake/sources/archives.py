"""Read release zip archives into the listing and lines tables.

The listing (``archive, member_order, member, modified``) comes from each
archive's central directory, one task per archive, which reads only the
directory at the end of the file. The lines (``archive, member, line_no,
line``) are then read one member per task: the listing is repartitioned by
member, and each task opens its archive, seeks to the member and streams it
line by line, so a large archive is spread over many tasks and no archive
ever passes through Spark as one binary value (``binaryFile`` content is
limited to 2 GiB and is never selected here). Executors must be able to open
the archive paths (a shared file system, or any URI ``pyarrow.fs`` reads).

Lines are kept as raw bytes, without the line break; decoding is left to the
release operators, which settle each member's encoding over all its lines.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import zipfile

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "archive string, member_order int, member string, modified timestamp_ntz, path string"
LINES_SCHEMA = "archive string, member string, line_no bigint, line binary"
BATCH_LINES = 8192


def open_archive(path: str):
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _list_members(batches):
    for batch in batches:
        for path in batch.column("path").to_pylist():
            name = posixpath.basename(path)
            with open_archive(path) as fh, zipfile.ZipFile(fh) as zf:
                infos = zf.infolist()
                yield pa.RecordBatch.from_pydict({
                    "archive": [name] * len(infos),
                    "member_order": list(range(1, len(infos) + 1)),
                    "member": [i.filename for i in infos],
                    "modified": [dt.datetime(*i.date_time) for i in infos],
                    "path": [path] * len(infos),
                }, schema=pa.schema([("archive", pa.string()), ("member_order", pa.int32()),
                                     ("member", pa.string()), ("modified", pa.timestamp("us")),
                                     ("path", pa.string())]))


def member_lines(batches):
    schema = pa.schema([("archive", pa.string()), ("member", pa.string()),
                        ("line_no", pa.int64()), ("line", pa.binary())])
    for batch in batches:
        rows = batch.select(["archive", "member", "path"]).to_pylist()
        for r in rows:
            if r["member"].endswith("/"):
                continue
            with open_archive(r["path"]) as fh, zipfile.ZipFile(fh) as zf, zf.open(r["member"]) as m:
                buf, n, pending = [], 0, b""
                for chunk in iter(lambda: m.read(1 << 20), b""):
                    parts = (pending + chunk).split(b"\n")
                    pending = parts.pop()
                    for line in parts:
                        n += 1
                        buf.append(line)
                        if len(buf) >= BATCH_LINES:
                            yield _lines_batch(schema, r, n - len(buf) + 1, buf)
                            buf = []
                if pending:
                    n += 1
                    buf.append(pending)
                if buf:
                    yield _lines_batch(schema, r, n - len(buf) + 1, buf)


def _lines_batch(schema, r, first_no, lines):
    k = len(lines)
    return pa.RecordBatch.from_pydict({
        "archive": [r["archive"]] * k, "member": [r["member"]] * k,
        "line_no": list(range(first_no, first_no + k)), "line": lines}, schema=schema)


def read_listing(spark: SparkSession, folder: str, pattern: str = "ris*.zip") -> DataFrame:
    """One row per entry of every archive matching ``pattern`` in ``folder``,
    plus the archive's ``path``."""
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .load(folder).select("path"))
    n = max(1, paths.count())
    return paths.repartition(n, "path").mapInArrow(_list_members, LISTING_SCHEMA)


def read_lines(listing: DataFrame, members: DataFrame | None = None,
               n_tasks: int | None = None) -> DataFrame:
    """The lines of listed members, or of ``members`` (archive, member) alone;
    others are not opened. ``n_tasks`` (default: one per member) tasks share them."""
    if members is not None:
        listing = listing.join(members.select("archive", "member"), ["archive", "member"],
                               "left_semi")
    listing = listing.where(~F.col("member").endswith("/"))
    return (listing.select("archive", "member", "path")
                   .repartition(n_tasks or max(1, listing.count()), "archive", "member")
                   .mapInArrow(member_lines, LINES_SCHEMA))


def read_release(spark: SparkSession, folder: str, pattern: str = "ris*.zip",
                 n_tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(listing, lines)`` tables of the release archives in ``folder``."""
    listing = read_listing(spark, folder, pattern)
    return listing.drop("path"), read_lines(listing, n_tasks=n_tasks)
