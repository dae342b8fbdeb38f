"""Landing of documents as files, one file per row, written by the executors."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_file_system(folder: str):
    """The file system of ``folder`` for Python workers, and the path in it; takes Spark's ``s3a://`` paths too."""
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def land_files(df: DataFrame, folder: str, name_col: str, body_col: str, mtime_col: str | None = None,
               encoding: str = "utf-8") -> DataFrame:
    """Write each row's ``body_col`` as the file ``folder/<name_col>`` in ``encoding`` (UTF-8 by default).

    The executors write the files, a partition at a time; nothing passes
    through the driver.  Each file is written under a private temporary name
    and moved into place, so a reader never sees half a file; a file that
    already has the name is replaced.  On a local file system ``mtime_col`` (a timestamp)
    becomes the file's modification time, which is the order in which a
    file stream picks files up.  Returns one row per written file: ``name``
    and ``bytes``.
    """
    root = folder.rstrip("/")
    cols = [F.col(name_col).alias("name"), F.col(body_col).alias("body")]
    if mtime_col:
        cols.append(F.unix_micros(F.col(mtime_col).cast("timestamp")).alias("mtime_us"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = open_file_system(root)
        local = root.startswith("file:") or root.startswith("/")
        for pdf in batches:
            sizes = []
            for i, (name, body) in enumerate(zip(pdf["name"], pdf["body"])):
                path = f"{base}/{name}"
                data = ("" if body is None else body).encode(encoding)
                sizes.append(len(data))
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                part = f"{path}.{uuid.uuid4().hex}.part"
                with fs.open_output_stream(part) as out:
                    out.write(data)
                if local and "mtime_us" in pdf:
                    seconds = int(pdf["mtime_us"].iloc[i]) / 1e6
                    os.utime(part, (seconds, seconds))
                fs.move(part, path)
            yield pd.DataFrame({"name": pdf["name"], "bytes": pd.Series(sizes, dtype="int64")})

    return df.select(*cols).mapInPandas(write, "name string, bytes long")
