"""Reading and filtering the tables that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The characters between words; words are the runs of all others.
SPACES = "\\x20\\x09-\\x0D"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch in UTF-8, with null as the empty text.

    ``bytes.split()`` cuts at exactly the six characters of ``SPACES`` and
    ``bytes.lower()`` changes only A-Z.
    """
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def keep_rows(docs: DataFrame, verdicts: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """The rows for which ``verdicts`` says true, unchanged, in one pass without a shuffle."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(verdicts(batch), pa.bool_()))
    return docs.mapInArrow(kept, docs.schema)
