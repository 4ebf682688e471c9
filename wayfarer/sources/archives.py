"""ZIP archives landed as files, expanded into a member table in parallel.

Archives are read with the `binaryFile` source and opened inside the tasks
(`mapInPandas` with the standard `zipfile` module), one archive per row, so
the driver never touches their contents.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MEMBER_SCHEMA = "archive string, member string, size long, content binary"


def read_archive_members(spark: SparkSession, path: str, suffix: str | None = None, exclude: str | None = None,
                         glob: str = "*.zip") -> DataFrame:
    """(archive, member, size, content) for members whose name ends with `suffix` and does not contain
    `exclude`, both case-insensitive."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    suf = suffix.lower() if suffix else None
    exc = exclude.lower() if exclude else None

    def expand(batches):
        for pdf in batches:
            rows = []
            for p, blob in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                    for info in zf.infolist():
                        name = info.filename
                        low = name.lower()
                        if info.is_dir() or (suf and not low.endswith(suf)) or (exc and exc in low):
                            continue
                        rows.append((p, name, info.file_size, zf.read(info)))
            yield pd.DataFrame(rows, columns=["archive", "member", "size", "content"])

    return files.mapInPandas(expand, MEMBER_SCHEMA)
