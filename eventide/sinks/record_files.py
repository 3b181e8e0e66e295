"""Files in a format of the caller's own, written and read by Spark.

``record_format`` turns a pair of functions, row to bytes and bytes to row, into
a Spark data source.  Each task writes one file.  Readers see only the files
that the manifest names, and the manifest is put in place in one step once every
task is done; so a failed or unfinished write shows nothing.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow.fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

MANIFEST = "_manifest.json"
LENGTH = struct.Struct("<I")


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path, local or a store's URI, and the path in it."""
    local = re.fullmatch(r"(?:file:/*)?(/.*)", path) or re.fullmatch(r"file:/*(.*)", path)
    if local:
        return pyarrow.fs.LocalFileSystem(), "/" + local[1].strip("/")
    return pyarrow.fs.FileSystem.from_uri(path.rstrip("/"))


def _listed(path: str) -> list[str]:
    """Names of the files that a finished write left."""
    store, folder = open_folder(path)
    if store.get_file_info(f"{folder}/{MANIFEST}").type == pyarrow.fs.FileType.NotFound:
        raise FileNotFoundError(f"no finished write in {path}")
    with store.open_input_stream(f"{folder}/{MANIFEST}") as file:
        return json.loads(file.read())


@dataclass
class Written(WriterCommitMessage):
    """The file that a task wrote."""

    name: str


@dataclass
class Stored(InputPartition):
    """A file to read."""

    name: str


class Writer(DataSourceWriter):
    def __init__(self, path: str, encode: Callable[[tuple], bytes], append: bool):
        self.path, self.encode, self.append = path, encode, append

    def write(self, rows: Iterator[tuple]) -> Written:
        store, folder = open_folder(self.path)
        store.create_dir(folder)
        name = f"{uuid.uuid4().hex}.records.gz"
        with store.open_output_stream(f"{folder}/{name}", compression="gzip") as file:
            for row in rows:
                data = self.encode(tuple(row))
                file.write(LENGTH.pack(len(data)) + data)
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_folder(self.path)
        store.create_dir(folder)
        names = [m.name for m in messages if m]
        if self.append and store.get_file_info(f"{folder}/{MANIFEST}").type != pyarrow.fs.FileType.NotFound:
            names = _listed(self.path) + names
        draft = f"{folder}/_{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as file:
            file.write(json.dumps(names).encode())
        store.move(draft, f"{folder}/{MANIFEST}")

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = open_folder(self.path)
        for message in filter(None, messages):
            store.delete_file(f"{folder}/{message.name}")


class Reader(DataSourceReader):
    def __init__(self, path: str, decode: Callable[[bytes], tuple]):
        self.path, self.decode = path, decode

    def partitions(self) -> list[Stored]:
        return [Stored(name) for name in _listed(self.path)]

    def read(self, partition: Stored | None) -> Iterator[tuple]:
        if partition is None:  # a write of no rows may leave no file
            return
        store, folder = open_folder(self.path)
        with store.open_input_stream(f"{folder}/{partition.name}", compression="gzip") as file:
            while head := file.read(LENGTH.size):
                yield self.decode(file.read(*LENGTH.unpack(head)))


def record_format(format_name: str, columns: str, encode: Callable[[tuple], bytes], decode: Callable[[bytes], tuple]) -> type[DataSource]:
    """A data source for files of length-prefixed records.

    Register it with ``spark.dataSource.register`` and use it by its name:
    ``df.write.format(name).mode("overwrite").save(path)`` and
    ``spark.read.format(name).load(path)``.  ``encode`` takes a row with
    ``columns`` (a schema in SQL form) and ``decode`` gives it back.
    Overwriting puts new files in place of the old ones in the manifest.
    """

    class RecordFormat(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return columns

        def reader(self, schema) -> Reader:
            return Reader(self.options["path"], decode)

        def writer(self, schema, overwrite: bool) -> Writer:
            return Writer(self.options["path"], encode, append=not overwrite)

    return RecordFormat
