"""LiDAR tiles in the LAS format (uncompressed), merged into one point table.

Tiles are read with the `binaryFile` source and decoded inside the tasks with
numpy: the public header gives the offset, record length, count, scale and
offset of the point records, whose first twelve bytes are the scaled integer
X, Y and Z.  Each tile decodes independently.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_SCHEMA = "tile string, point_id long, x double, y double, z double"


def decode_las(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """x, y, z arrays of a LAS 1.x file with any point format."""
    offset = struct.unpack_from("<I", blob, 96)[0]
    rec_len = struct.unpack_from("<H", blob, 105)[0]
    count = struct.unpack_from("<I", blob, 107)[0]
    if blob[25] >= 4:  # from version 1.4 on the count that always holds has 64 bits
        count = struct.unpack_from("<Q", blob, 247)[0]
    sx, sy, sz = struct.unpack_from("<3d", blob, 131)
    ox, oy, oz = struct.unpack_from("<3d", blob, 155)
    raw = np.frombuffer(blob, dtype=np.uint8, count=count * rec_len, offset=offset).reshape(count, rec_len)
    xyz = raw[:, :12].copy().view("<i4").reshape(count, 3)
    return xyz[:, 0] * sx + ox, xyz[:, 1] * sy + oy, xyz[:, 2] * sz + oz


def encode_las(x: np.ndarray, y: np.ndarray, z: np.ndarray, scale: float = 0.001) -> bytes:
    """A minimal LAS 1.2 file (point format 0) holding the points."""
    n = len(x)
    ox, oy, oz = (float(np.min(v)) if n else 0.0 for v in (x, y, z))
    header = bytearray(227)
    header[0:4] = b"LASF"
    header[24], header[25] = 1, 2
    struct.pack_into("<H", header, 94, 227)
    struct.pack_into("<I", header, 96, 227)
    struct.pack_into("<I", header, 100, 0)
    header[104] = 0
    struct.pack_into("<H", header, 105, 20)
    struct.pack_into("<I", header, 107, n)
    struct.pack_into("<3d", header, 131, scale, scale, scale)
    struct.pack_into("<3d", header, 155, ox, oy, oz)
    if n:
        struct.pack_into("<6d", header, 179, float(np.max(x)), ox, float(np.max(y)), oy, float(np.max(z)), oz)
    recs = np.zeros((n, 20), dtype=np.uint8)
    ints = np.stack([np.round((x - ox) / scale), np.round((y - oy) / scale), np.round((z - oz) / scale)], axis=1)
    recs[:, :12] = ints.astype("<i4").view(np.uint8).reshape(n, 12)
    return bytes(header) + recs.tobytes()


def ingest_point_cloud(spark: SparkSession, path: str, srid: int = 26915, glob: str = "*.las") -> DataFrame:
    """All points of all tiles: tile (file name stem), point_id (record index), x, y, z, srid."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")

    def decode(tile: pa.Table) -> pa.Table:
        x, y, z = decode_las(tile["content"][0].as_buffer())
        stem = tile["path"][0].as_py().rsplit("/", 1)[-1].rsplit(".", 1)[0]
        return pa.table({"tile": pa.array([stem] * len(x), pa.string()), "point_id": np.arange(len(x), dtype=np.int64), "x": x, "y": y, "z": z})

    # One file at a time, as a batch of many files would have to fit into memory whole.
    return files.groupBy("path").applyInArrow(decode, POINT_SCHEMA).withColumn("srid", F.lit(srid))
