"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds for each part ``part-00000.tokens`` (unsigned 16- or 32-bit ids
in a row), ``part-00000.offsets`` (64-bit positions where documents begin in
the part, then the part's length) and ``part-00000.docs`` (64-bit document
ids), all little-endian, and one ``parts.json``.  That file lists the parts in
document order with the number of ids before each, the prefix sums of the
parts' lengths, so a document's place in the whole corpus is its part's base
plus its offset.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gtmforge.llm.byte_pairs import encoder, tokenizer_path
from gtmforge.llm.documents import table
from gtmforge.session import checkpoint_dir

# Stands in the .docs file for a null document id; such documents come first.
NO_ID = -(2**63)


def local_path(folder: str) -> str:
    """The path of a folder that driver and executors have mounted."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are mapped into memory and need a mounted folder, not {folder}")
    return url.path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> None:
    """Write the ids of every text to ``folder`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty, and ``end_id`` follows each document if given.  Rows
    with equal ids stand in the order of their texts' hashes, null ids first.
    An empty table gives an empty list of parts.  A task writes under names of
    its own and renames at the end, so a repeated task leaves the same files.
    """
    target = local_path(folder)
    os.makedirs(target, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        dtype = np.dtype("<u2" if max(encode.tokenizer.get_vocab_size(), end_id or 0) <= 2**16 else "<u4")
        end = np.array([] if end_id is None else [end_id], np.uint32).tobytes()
        part = TaskContext.get().partitionId()
        name = os.path.join(target, f"part-{part:05d}")
        draft = f"{name}-{uuid.uuid4().hex}"
        lengths, ids = [], []
        with open(f"{draft}.tokens", "wb") as out:
            for batch in batches:
                ids += batch.column("doc_id").fill_null(NO_ID).to_pylist()
                texts = batch.column("text").fill_null("").to_pylist()
                for start in range(0, len(texts), 500):
                    for codes in encode.encode(texts[start:start + 500]):
                        codes = np.frombuffer(codes + end, np.uint32)
                        lengths.append(len(codes))
                        out.write(codes.astype(dtype).tobytes())
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        offsets.tofile(f"{draft}.offsets")
        np.array(ids, "<i8").tofile(f"{draft}.docs")
        for kind in ("tokens", "offsets", "docs"):
            os.replace(f"{draft}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([len(ids)]), pa.array([int(offsets[-1])]),
                                          pa.array([dtype.str])], ["part", "docs", "tokens", "dtype"])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie"))
    parts = [p.asDict() for p in ordered.mapInArrow(write, "part long, docs long, tokens long, dtype string").collect()]
    parts = sorted((p for p in parts if p["docs"]), key=lambda p: p["part"])
    for p, base in zip(parts, accumulate((p["tokens"] for p in parts), initial=0)):
        p["base"] = base
    draft = os.path.join(target, f"parts-{uuid.uuid4().hex}")
    with open(draft, "w") as out:
        json.dump(parts, out)
    os.replace(draft, os.path.join(target, "parts.json"))


def open_part(folder: str, part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets and token ids of one entry of ``parts.json``, mapped into memory."""
    name = os.path.join(local_path(folder), f"part-{part['part']:05d}")
    tokens = np.memmap(f"{name}.tokens", part["dtype"], "r") if part["tokens"] else np.array([], part["dtype"])
    return np.memmap(f"{name}.docs", "<i8", "r"), np.memmap(f"{name}.offsets", "<i8", "r"), tokens


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What the files hold per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    with open(os.path.join(local_path(folder), "parts.json")) as f:
        parts = json.load(f)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for b in batches for n in b.column(0).to_pylist()):
            docs, offsets, tokens = open_part(folder, parts[number])
            for first in range(0, len(docs), 10_000):
                ids, bounds = docs[first:first + 10_000], offsets[first:first + 10_001]
                checks = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(bounds[:-1] + parts[number]["base"]),
                     pa.array(np.diff(bounds)), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of ``documents`` to the shared folder and report what they hold."""
    target = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), target, tokenizer_path(), end_id=2)
    return token_file_digests(spark, target)
