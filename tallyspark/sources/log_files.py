"""Read log files from a bucket folder as a frame of lines.

Spark's own file sources skip names that start with ``_`` or ``.`` and return others in encoded
form. Exported log objects may have any name, so the files are listed and opened through pyarrow,
while Spark spreads them over its tasks in blocks. Lines are split on ``\\n`` only, a final ``\\r``
stays part of the line, and bytes are kept as they are.
"""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.tables import LOG_LINES

BLOCK_BYTES = 64 << 20
BATCH_BYTES = 4 << 20


def open_folder(root: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", root):
        return pafs.FileSystem.from_uri(root.rstrip("/"))
    return pafs.LocalFileSystem(), os.path.abspath(root)


def block_lines(file_system: pafs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """Lines of a file that begin at a byte position from ``start`` to before ``end``."""
    with file_system.open_input_file(path) as source:
        at = max(start - 1, 0)
        source.seek(at)
        reader = io.BufferedReader(source, 1 << 20)
        if start:
            at += len(reader.readline())
        while at < end:
            line = reader.readline()
            if not line:
                return
            at += len(line)
            yield line.removesuffix(b"\n")


def read_log_folder(spark: SparkSession, root: str, prefix: str = "stdout",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Lines ``(object_name, line_no, line)`` of every file under ``{root}/{prefix}``, at any depth.

    object_name is the file's path below ``root``. line_no is NULL, since blocks of one file are
    read apart. A file that cannot be read fails the job. Only names and sizes pass the driver.
    """
    file_system, base = open_folder(root)
    found = file_system.get_file_info(pafs.FileSelector(f"{base}/{prefix}", recursive=True, allow_not_found=True))
    blocks = [(f.path[len(base) + 1:], start, min(start + block_bytes, f.size))
              for f in found if f.type == pafs.FileType.File for start in range(0, f.size, block_bytes)]
    tasks = max(sum(b[2] - b[1] for b in blocks) // block_bytes + 1, spark.sparkContext.defaultParallelism)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = open_folder(root)
        for batch in batches:
            for name, start, end in batch.itertuples(index=False):
                lines, size = [], 0
                for line in block_lines(files, f"{folder}/{name}", start, end):
                    lines.append(line)
                    size += len(line) + 50
                    if size > BATCH_BYTES:
                        yield pd.DataFrame({"object_name": name, "line_no": None, "line": lines})
                        lines, size = [], 0
                yield pd.DataFrame({"object_name": name, "line_no": None, "line": lines})

    return (spark.createDataFrame(blocks, "name string, start long, end long")
            .repartition(min(tasks, max(len(blocks), 1))).mapInPandas(read, LOG_LINES))
