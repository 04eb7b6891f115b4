"""Delivering rows to a caller's writer on the executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BatchWriter = Callable[[int, int, Iterator[pa.RecordBatch]], None]
"""``writer(partition_id, attempt_number, batches)``, called once per task attempt."""


def deliver_rows(df: DataFrame, writer: BatchWriter) -> None:
    """Call ``writer`` on the executors with every row of ``df``, in Arrow
    batches.

    Rows stream from each partition straight to the writer; nothing is
    gathered on the driver.  A retried task calls the writer again for the
    same partition with a higher attempt number, so writers that must deliver
    each row once commit per partition (see ``LineFolderWriter``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        writer(ctx.partitionId(), ctx.attemptNumber(), batches)
        yield from ()

    df.mapInArrow(run, "nothing boolean").write.format("noop").mode("overwrite").save()


def _filesystem(folder: str):
    """A pyarrow file system and in-system path for ``folder`` (a plain path,
    ``file:``, ``hdfs://`` or ``s3a://`` / ``s3://`` URI)."""
    from urllib.parse import urlparse

    from pyarrow import fs as pafs

    scheme = urlparse(folder).scheme
    if scheme in ("", "file"):
        return pafs.LocalFileSystem(), urlparse(folder).path if scheme else folder
    if scheme == "s3a":
        folder = "s3://" + folder[len("s3a://"):]
    return pafs.FileSystem.from_uri(folder)


class LineFolderWriter:
    """Writes the first column, text such as JSON objects, as one file of lines
    for each partition in a folder on shared storage (a local mount, HDFS or an
    object store).

    A task attempt writes a private temporary file and moves it to
    ``part-<partition>.json`` only when all its rows are written; the first
    attempt to finish wins and later attempts discard their copy, so every
    row is in the folder exactly once after a successful job.  The folder must
    be new or empty: files of an earlier delivery would pass for finished ones.
    """

    def __init__(self, folder: str) -> None:
        from pyarrow import fs as pafs

        fs, base = _filesystem(folder)
        if fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
            raise FileExistsError(f"{folder} already holds files")
        self.folder = folder

    def __call__(self, partition_id: int, attempt: int, batches: Iterator[pa.RecordBatch]) -> None:
        from pyarrow import fs as pafs

        fs, base = _filesystem(self.folder)
        fs.create_dir(base, recursive=True)
        final = f"{base.rstrip('/')}/part-{partition_id:05d}.json"
        tmp = f"{base.rstrip('/')}/.tmp-{partition_id:05d}-{attempt}-{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp) as out:
            for batch in batches:
                out.write("".join(f"{line}\n" for line in batch.column(0).to_pylist()).encode())
        if fs.get_file_info(final).type != pafs.FileType.NotFound:
            fs.delete_file(tmp)
        else:
            fs.move(tmp, final)
