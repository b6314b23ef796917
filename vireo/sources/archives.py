"""ZIP archives of pictures, read on the executors.

Archives come either as rows of a binary-file table (``scan_archives``) or as
files in a folder (``scan_archive_folder``). A table row arrives whole in one
task. A file is read in ranges: each task opens the archive, takes its member
directory, and unpacks the members that start within its own byte range. So
several tasks share a large archive, and none holds all of it.

Only entries whose names carry a picture extension are decompressed (their CRC
is verified while reading), so text files, resource forks and directories cost
nothing beyond the listing. Jobs that need only the size or digest of a picture
leave its bytes in the task that read them.

One row per entry is emitted, plus one marker row per archive (``member``
null) that carries the archive's size and whether it could be opened, so an
archive that cannot be read, or that has no entries, still appears in reports.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vireo.functions.labels import IMAGE_EXTENSIONS
from vireo.session import local_path

OUTPUT_BATCH_BYTES = 4 * 1024 * 1024
OUTPUT_BATCH_ROWS = 10_000
#: Archive bytes that one task unpacks when archives are read from a folder.
RANGE_BYTES = 128 * 1024 * 1024
READ_BUFFER_BYTES = 1024 * 1024

ENTRY_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("readable", T.BooleanType(), False),
    T.StructField("archive_error", T.StringType(), True),
    T.StructField("member", T.StringType(), True),
    T.StructField("is_dir", T.BooleanType(), True),
    T.StructField("size", T.LongType(), True),
    T.StructField("compressed_size", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
    T.StructField("content_bytes", T.LongType(), True),
    T.StructField("content_sha256", T.BinaryType(), True),
    T.StructField("member_error", T.StringType(), True),
])

_ARROW_TYPES = {T.StringType: pa.string(), T.LongType: pa.int64(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary()}
_ARROW_SCHEMA = pa.schema([pa.field(f.name, _ARROW_TYPES[type(f.dataType)], f.nullable) for f in ENTRY_SCHEMA])


@dataclass(frozen=True)
class Wanted:
    """What to take of each picture: nothing but its listing, its size and digest, or its bytes too."""

    data: bool = True
    content: bool = True


def _is_picture(name: str) -> bool:
    return not name.endswith("/") and name.lower().endswith(IMAGE_EXTENSIONS)


def _facts(zf: zipfile.ZipFile, info: zipfile.ZipInfo, wanted: Wanted) -> dict:
    try:
        with zf.open(info) as handle:
            data = handle.read()
    except Exception as exc:
        return {"member_error": f"{type(exc).__name__}: {exc}"}
    return {"content": data if wanted.content else None, "content_bytes": len(data),
            "content_sha256": hashlib.sha256(data).digest()}


def _entries(path: str, size: int, file: IO[bytes], wanted: Wanted, start: int = 0, end: int | None = None) -> Iterator[dict]:
    """Rows of the members that start from byte ``start`` up to ``end``; the marker row belongs to the first byte."""
    archive = {"archive": path, "size_bytes": size, "readable": True}
    try:
        zf = zipfile.ZipFile(file)
        infos = zf.infolist()
    except Exception as exc:
        if start == 0:
            yield archive | {"readable": False, "archive_error": f"{type(exc).__name__}: {exc}"}
        return
    if start == 0:
        yield archive
    with zf:
        for info in infos:
            if info.header_offset < start or end is not None and info.header_offset >= end:
                continue
            name = info.filename
            yield archive | {"member": name, "is_dir": name.endswith("/"), "size": info.file_size,
                             "compressed_size": info.compress_size,
                             **(_facts(zf, info, wanted) if wanted.data and _is_picture(name) else {})}


def _batched(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row.get("content") or b"")
        if weight >= OUTPUT_BATCH_BYTES or len(held) == OUTPUT_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema=_ARROW_SCHEMA)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=_ARROW_SCHEMA)


def scan_archives(archives: DataFrame, extract: bool = True, keep_content: bool = True) -> DataFrame:
    """Entry rows (and one marker row per archive) of every archive in ``archives``.

    ``archives`` needs ``path`` and ``content``. With ``extract`` false only
    the member directories are read. Without ``keep_content``, pictures are
    unpacked and checked, but only their size and digest are returned.
    """
    wanted = Wanted(extract, keep_content)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data = content.as_py() or b""
                yield from _entries(path.as_py(), len(data), io.BytesIO(data), wanted)

    return archives.select("path", "content").mapInArrow(lambda batches: _batched(rows(batches)), ENTRY_SCHEMA)


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style address and the path within it."""
    plain = local_path(uri)
    if plain is not None:
        return fs.LocalFileSystem(), plain
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass
class MemberRanges(InputPartition):
    """Byte ranges ``(path, file size, start, end)`` that one task unpacks."""

    ranges: list[tuple[str, int, int, int]]


class ArchiveFolderReader(DataSourceReader):
    def __init__(self, folder: str, range_bytes: int, wanted: Wanted):
        self.folder, self.range_bytes, self.wanted = folder, range_bytes, wanted

    def partitions(self) -> list[MemberRanges]:
        """Large archives are cut into ranges, small ones share a task. Only names and sizes are looked up."""
        system, root = _file_system(self.folder)
        files = [f for f in system.get_file_info(fs.FileSelector(root, recursive=True)) if f.type == fs.FileType.File]
        tasks, room = [], 0
        for file in sorted(files, key=lambda f: f.path):
            for start in range(0, max(file.size, 1), self.range_bytes):
                end = min(start + self.range_bytes, file.size)
                if end - start > room:
                    tasks.append(MemberRanges([]))
                    room = self.range_bytes
                tasks[-1].ranges.append((file.path, file.size, start, end))
                room -= end - start
        return tasks or [MemberRanges([])]

    def read(self, partition: MemberRanges) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.folder)

        def rows() -> Iterator[dict]:
            for path, size, start, end in partition.ranges:
                with io.BufferedReader(system.open_input_file(path), READ_BUFFER_BYTES) as file:
                    if size <= READ_BUFFER_BYTES:
                        file = io.BytesIO(file.read())
                    yield from _entries(path, size, file, self.wanted, start, end)

        return _batched(rows())


class ArchiveFolder(DataSource):
    """``spark.read.format("archive_folder").load(folder)``: the entries of all archives below a folder.

    Options: ``extract`` and ``keepContent`` (``true``) as in ``scan_archives``,
    and ``rangeBytes``, the share of an archive that one task unpacks.
    """

    @classmethod
    def name(cls) -> str:
        return "archive_folder"

    def schema(self) -> T.StructType:
        return ENTRY_SCHEMA

    def reader(self, schema: T.StructType) -> ArchiveFolderReader:
        wanted = Wanted(*(self.options.get(name, "true").lower() == "true" for name in ("extract", "keepContent")))
        return ArchiveFolderReader(self.options["path"], int(self.options.get("rangeBytes", RANGE_BYTES)), wanted)


def scan_archive_folder(spark: SparkSession, folder: str, extract: bool = True, keep_content: bool = True,
                        range_bytes: int = RANGE_BYTES) -> DataFrame:
    """As ``scan_archives``, for the files below ``folder``; ``archive`` is the path within its file system.

    The executors must reach the folder by pyarrow's file systems: a mounted path, ``hdfs:``, ``s3a:``, ``gs:`` or ``abfs:``.
    """
    spark.dataSource.register(ArchiveFolder)
    return (spark.read.format("archive_folder").option("extract", str(extract)).option("keepContent", str(keep_content))
            .option("rangeBytes", range_bytes).load(folder))
