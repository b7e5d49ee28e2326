"""Whole files on shared storage, read and written from inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.session import set_arrow_byte_limit, pickle_module_by_value

pickle_module_by_value(__name__)

_BATCH_BYTES = 16 << 20


def expand_rows(
    df: DataFrame, expand: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Turn each row into any number of rows, which inherit its columns. Output batches are bounded in bytes."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                (source,) = batch.slice(i, 1).to_pylist()
                for added in expand(source):
                    rows.append(
                        {
                            name: added.get(name, source.get(name))
                            for name in arrow_schema.names
                        }
                    )
                    size += 1000 + len(rows[-1].get("content") or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    if any("binary" in kind for _, kind in df.dtypes):
        set_arrow_byte_limit(df.sparkSession)
    return df.mapInArrow(run, schema)


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a Hadoop URI."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", root))


class TaskFiles:
    """Files under a root folder, opened on first use inside a task."""

    def __init__(self, root: str):
        self._root = root
        self._opened: tuple[fs.FileSystem, str] | None = None

    def _at(self, location: str) -> tuple[fs.FileSystem, str]:
        self._opened = self._opened or _resolve_file_system(self._root)
        return self._opened[0], f"{self._opened[1]}/{location}"

    def exists(self, location: str) -> bool:
        files, path = self._at(location)
        return files.get_file_info(path).is_file

    def open(self, location: str) -> pa.NativeFile:
        files, path = self._at(location)
        return files.open_input_stream(path, compression=None)

    def read(self, location: str) -> bytes:
        with self.open(location) as stream:
            return stream.read()

    def move(self, location: str, target: str) -> None:
        (files, path), (_, target_path) = self._at(location), self._at(target)
        files.create_dir(target_path.rpartition("/")[0])
        files.move(path, target_path)

    @contextmanager
    def writing(self, location: str, draft: str) -> Iterator[pa.NativeFile]:
        """Write under the draft's name and then move, so that the location never holds part of a file."""
        files, path = self._at(draft)
        files.create_dir(path.rpartition("/")[0])
        with files.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        self.move(draft, location)

    def put(self, location: str, data: bytes, draft: str) -> None:
        with self.writing(location, draft) as stream:
            stream.write(data)
