"""Landed zip, gzip and plain files unpacked on the executors.

Archives arrive as rows with their bytes. The task that holds one reads each member as a stream and
returns its lines in pieces, so a member never has to fit memory as text. Members may be gzipped or be
archives themselves. The result has the form of the landing tables: listing columns and numbered lines.
Members whose path would leave the archive's folder are rejected, and an unreadable archive fails the job.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = ["file_path", "file_name", "archive_name", "size_bytes", "landed_ts"]
UNPACKED_SCHEMA = ("file_path string, file_name string, archive_name string, size_bytes bigint, "
                   "landed_ts timestamp, line_no bigint, line string")
#: Lines that a task returns at a time.
PIECE_LINES = 20_000


class UnsafeMemberError(ValueError):
    """An archive member path is absolute or climbs out of the archive's folder."""


def member_path(root: str, archive_name: str, member: str) -> str:
    """Landing path of a member: ``<root>/<archive stem>/<member>``, with the member's name as it is; names
    that lead out of the archive's folder raise."""
    if member.startswith(("/", "\\")) or ".." in member.replace("\\", "/").split("/"):
        raise UnsafeMemberError(f"unsafe member {member!r} in {archive_name}")
    stem = archive_name.rsplit(".", 1)[0]
    return f"{root.rstrip('/')}/{stem}/{member}" if root else f"{stem}/{member}"


class UnreadableFileError(ValueError):
    """A landed archive or compressed file is damaged."""


def _pieces(stream: BinaryIO, encoding: str) -> Iterator[tuple[int, list[str]]]:
    """Numbers of first lines and lines; only LF and CR LF end a line."""
    number = 1
    while lines := list(islice(stream, PIECE_LINES)):
        yield number, [x[:-2 if x.endswith(b"\r\n") else -1 if x.endswith(b"\n") else None].decode(encoding)
                       for x in lines]
        number += len(lines)


def _file_rows(listing: dict, stream: BinaryIO | None, encoding: str) -> Iterator[pd.DataFrame]:
    """A file's lines with its listing; a file without lines has one row with no line."""
    found = False
    for number, lines in _pieces(stream, encoding) if stream else ():
        found = True
        yield pd.DataFrame({**listing, "line_no": range(number, number + len(lines)), "line": lines})
    if not found:
        yield pd.DataFrame({**{k: [v] for k, v in listing.items()}, "line_no": pd.array([None], "Int64"), "line": [None]})


def _members(path: str, listing: dict, stream: BinaryIO, encoding: str) -> Iterator[pd.DataFrame]:
    """A file's rows, and those of its members if it is an archive, at any depth.

    ``path`` is the file's landing path; a gzipped file keeps its name and gives its plain lines.
    """
    own = {"file_path": path, **listing}
    if not path.lower().endswith(".zip"):
        yield from _file_rows(own, gzip.open(stream) if path.endswith(".gz") else stream, encoding)
        return
    yield from _file_rows(own, None, encoding)
    root, name = posixpath.split(path)
    with zipfile.ZipFile(stream) as archive:
        for info in archive.infolist():
            if info.is_dir():
                continue
            inner = member_path(root, name, info.filename)
            member = {"file_name": posixpath.basename(inner), "archive_name": name, "size_bytes": info.file_size,
                      "landed_ts": listing["landed_ts"]}
            with archive.open(info) as held:
                yield from _members(inner, member, held, encoding)


def _unpack(batches: Iterable[pd.DataFrame], root: str, encoding: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content, landed in zip(batch["file_name"], batch["content"], batch["landed_ts"]):
            listing = {"file_name": posixpath.basename(name), "archive_name": None, "size_bytes": len(content),
                       "landed_ts": landed}
            try:
                yield from _members(f"{root}/{name}" if root else name, listing, io.BytesIO(content), encoding)
            except (zipfile.BadZipFile, EOFError, zlib.error, gzip.BadGzipFile) as error:
                raise UnreadableFileError(f"cannot unpack {name}: {error}") from error


def unpack_files(files: DataFrame, root: str = "WORK", encoding: str = "utf-8") -> DataFrame:
    """Unpack ``files`` (``file_name``, ``content``, ``landed_ts``): a row per file and line.

    Archives and empty files have one row without a line. Members lie under ``<root>/<archive stem>/``, those
    of an archive within an archive one folder deeper.
    """
    return files.select("file_name", "content", "landed_ts").mapInPandas(
        lambda it: _unpack(it, root, encoding), UNPACKED_SCHEMA)


def listing_rows(unpacked: DataFrame) -> DataFrame:
    """Unpacked files as rows of ``delivery_file``."""
    return unpacked.where(F.coalesce("line_no", F.lit(1)) == 1).select(LISTING_COLUMNS)


def line_rows(unpacked: DataFrame) -> DataFrame:
    """Unpacked files as rows of ``delivery_line``."""
    return unpacked.where("line_no is not null").select("file_path", "line_no", "line")


def write_unpacked(unpacked: DataFrame, landing_root: str) -> None:
    """Append unpacked files to the landing tables under ``landing_root``, lines first, so that a
    listed file always has its lines. ``unpacked`` is read twice; pass a stored table."""
    line_rows(unpacked).write.mode("append").parquet(f"{landing_root.rstrip('/')}/delivery_line.parquet")
    listing_rows(unpacked).write.mode("append").parquet(f"{landing_root.rstrip('/')}/delivery_file.parquet")


def read_archive_lines(spark: SparkSession, pattern: str, root: str = "WORK",
                       encoding: str = "utf-8") -> DataFrame:
    """Lines of every member of the zip archives matching ``pattern`` (any letter case of
    ``.zip``). A pattern that matches no archive raises."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]")
                .load(pattern))
    if archives.isEmpty():
        raise FileNotFoundError(f"no archive matches {pattern}")
    named = archives.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "content",
                            F.col("modificationTime").alias("landed_ts"))
    return unpack_files(named, root, encoding).where("line_no is not null").select(
        "archive_name", "file_path", "file_name", "line_no", "line")
