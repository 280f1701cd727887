"""Raw API responses kept as files: a Spark data source for their constituent records.

    spark.dataSource.register(ResponseFiles)
    spark.read.format("response_files").load("/landing/responses")

The folder is listed once and its files are dealt out over tasks. Each file is
parsed by itself, so a bad one is reported by name and changes nothing for the
others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from pregao.functions.json_text import parse_response
from pregao.operators.payloads import RECORD_KEYS, STATUS_EMPTY, STATUS_INVALID, STATUS_NO_RESULTS, STATUS_OK

FILE_KEYS = (*RECORD_KEYS, "reductor")
STATUS_UNREADABLE = "unreadable"
#: Files and bytes that one task reads at most (one file at least).
FILES, BYTES = 2000, 64 << 20


@dataclass
class _Files(InputPartition):
    paths: list[str]


def file_records(body: bytes) -> tuple[str, list[dict[str, str | None]]]:
    """Status of a response file and its records; text that isn't UTF-8 is not valid JSON."""
    try:
        parsed = parse_response(body.decode())
    except UnicodeDecodeError:
        parsed = None
    if parsed is None:
        return STATUS_INVALID, []
    if parsed["results"] is None:
        return STATUS_NO_RESULTS, []
    return (STATUS_OK if parsed["results"] else STATUS_EMPTY), [dict(r or ()) for r in parsed["results"]]


class _Reader(DataSourceReader):
    def __init__(self, root: str, pattern: str, columns: list[str]) -> None:
        self.root, self.pattern, self.columns = root, pattern, columns

    def partitions(self) -> list[InputPartition]:
        system, folder = FileSystem.from_uri(self.root)
        parts, size = [_Files([])], 0
        for found in system.get_file_info(FileSelector(folder, recursive=True)):
            if found.type != FileType.File or not fnmatch(found.base_name, self.pattern):
                continue
            if parts[-1].paths and (len(parts[-1].paths) >= FILES or size + found.size > BYTES):
                parts.append(_Files([]))
                size = 0
            parts[-1].paths.append(found.path)
            size += found.size
        return parts

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system = FileSystem.from_uri(self.root)[0]
        for path in partition.paths:
            try:
                with system.open_input_stream(path) as file:
                    status, records = file_records(file.read())
            except OSError:
                status, records = STATUS_UNREADABLE, []
            places = range(len(records)) if records else [None]
            front = [[path] * len(places), [status] * len(places), list(places)]
            values = [[r.get(name) for r in records or [{}]] for name in self.columns[3:]]
            kinds = [pa.string(), pa.string(), pa.int32(), *[pa.string()] * len(values)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*front, *values], kinds)], self.columns)


class ResponseFiles(DataSource):
    """``file``, ``status``, ``position`` and one text column for each record key, for every file of a folder.

    A file with records gives a row for each. Any other file gives one row with
    its status (``invalid_json``, ``no_results``, ``empty_results`` or
    ``unreadable``) and NULLs. Options: ``pathGlobFilter`` for file names, and
    ``keys``, comma-separated, for other record keys than the usual ones.
    """

    @classmethod
    def name(cls) -> str:
        return "response_files"

    def schema(self) -> str:
        keys = self.options.get("keys", ",".join(FILE_KEYS)).split(",")
        return ", ".join(["file string, status string, position int", *(f"`{k}` string" for k in keys)])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], self.options.get("pathGlobFilter", "*"), schema.names)


def read_response_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """All files below ``path`` whose names match ``pattern``, through :class:`ResponseFiles`."""
    spark.dataSource.register(ResponseFiles)
    return spark.read.format(ResponseFiles.name()).option("pathGlobFilter", pattern).load(path)
