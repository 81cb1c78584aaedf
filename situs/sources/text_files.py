"""Text files under names of their own, written and read inside tasks.

Spark's writer names its files itself, and reading back a tree with a folder per
window means listing every folder first. Here the rows say which file they
belong to, tasks write those files one after another, and a table of what was
written (``<folder>/_files``) is kept, so reading needs no listing.

A task that runs again after a lost executor writes the same rows to the same
names, so a file never holds rows twice. Files go to any store that Arrow can open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

FILES = "_files"
_WRITTEN = "path string, file string, n_lines long"
# Bytes read at once, and rows handed to Spark at once.
READ_BYTES = 4 << 20
ROWS_AT_ONCE = 50_000


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The store that an address names, and the path in it; takes Hadoop's names for S3 too."""
    scheme, mark, rest = address.partition("://")
    return fs.FileSystem.from_uri(f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else address)


class _LineFile:
    """A text file being written, with its folder made first where the store has folders."""

    def __init__(self, store: fs.FileSystem, root: str, name: str) -> None:
        path = f"{root}/{name}"
        if isinstance(store, fs.LocalFileSystem):
            store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.name, self.n_lines, self.out = name, 0, store.open_output_stream(path)

    def write(self, lines: list[str]) -> None:
        self.out.write("".join(f"{line}\n" for line in lines).encode())
        self.n_lines += len(lines)


def write_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows(file, line)`` to the files they name, below ``folder``.

    Rows of one file must lie together in one partition, in their order. Lines
    must not hold line ends. Returns the table of written files: ``path`` (the
    whole address), ``file`` and ``n_lines``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        current, done = None, []

        def close() -> None:
            current.out.close()
            done.append({"path": f"{folder}/{current.name}", "file": current.name, "n_lines": current.n_lines})

        for batch in batches:
            runs = pc.run_end_encode(batch.column("file"))
            lines, at = batch.column("line").to_pylist(), 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if current is None or current.name != name:
                    if current is not None:
                        close()
                    current = _LineFile(store, root, name)
                current.write(lines[at:end])
                at = end
            if done:
                yield pa.RecordBatch.from_pylist(done)
                done.clear()
        if current is not None:
            close()
            yield pa.RecordBatch.from_pylist(done)

    rows.select("file", "line").mapInArrow(write, _WRITTEN).write.mode("errorifexists").parquet(f"{folder}/{FILES}")
    return written_files(rows.sparkSession, folder)


def written_files(spark: SparkSession, *folders: str) -> DataFrame:
    """The tables of files that ``write_files`` kept in these folders."""
    return spark.read.schema(_WRITTEN).parquet(*(f"{folder}/{FILES}" for folder in folders))


def read_files(files: DataFrame) -> DataFrame:
    """``file, line`` of every line of the files in ``files(path, file, …)``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, lines = [], []
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = open_store(row["path"])
            with store.open_input_stream(path) as source:
                rest = b""
                while block := source.read(READ_BYTES):
                    *whole, rest = (rest + block).split(b"\n")
                    lines += whole
                    names += [row["file"]] * len(whole)
                    if len(lines) >= ROWS_AT_ONCE:
                        yield _rows(names, lines)
                        names, lines = [], []
        yield _rows(names, lines)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "file").repartition(tasks).mapInArrow(read, "file string, line string")


def _rows(names: list[str], lines: list[bytes]) -> pa.RecordBatch:
    text = pa.array(lines, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), text], ["file", "line"])
