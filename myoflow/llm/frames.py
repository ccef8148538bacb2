"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to: crc32 of its id as text.
    Rows without an id fall in the fold of the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts


def sample_rows(df: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, or all when it has no more. The choice
    depends on ``key`` alone, so a retried task draws the same rows. Where copies
    of a row count once, ``total`` is the number of distinct rows."""
    share = rows / max(1, df.count() if total is None else total)
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int(share * (1 << 30)))


def slices(texts: Sequence[str], characters: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``characters`` in each, so that a batch of
    long texts is worked through in bounded memory. A longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder ``path`` in the store it names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes as the largest needs; equal bytes of all
    numbers stand together, which compresses well."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + planes.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, :data[0]] = planes.T
    return numbers.view("<u8").ravel()
