"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits; documents link when theirs differ in few bits, and
linked documents form groups.  The search is exact and never lists all pairs:

1. Equal fingerprints are one node from the start.
2. Two fingerprints with at most ``max_bits`` differing bits agree wholly in one
   of ``max_bits + 1`` fixed slices, so only those that share a slice meet.
3. Within a slice's value, fingerprints stand in the order of their Gray rank,
   where neighbours share most bits.  An index node holds the bits that all
   below it share; a search adds up the differences on the way down and drops
   a whole group once the sum is above the limit.
4. A task reports each fingerprint once, with the smallest one it found linked
   to it, however many links there are.  The remaining links are joined into
   groups with two kinds of star, each a grouped minimum and a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gtmforge.llm.documents import table, texts_as_bytes
from gtmforge.session import cut_lineage

BITS = 64
# Children of an index node.
FANOUT = 8


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z count as a-z.  A text with fewer words is one shingle; one without
    words has fingerprint zero.  A bit is set if more than half of the shingle
    hashes, repeats included, have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 10_000):
        block = hashes[start:start + 10_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (signed long) of every row; a null text counts as empty."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for t in texts_as_bytes(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64())],
                                             ["doc_id", "text_hash", "fingerprint"])
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        read, "doc_id long, text_hash long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """The position of a 64-bit code in the Gray sequence, which changes one bit at a time."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold the bits shared by all below them."""

    def __init__(self, codes: np.ndarray):
        levels = [(codes, np.full(len(codes), 2**BITS - 1, np.uint64))]
        while len(levels[-1][0]) > FANOUT:
            values, fixed = levels[-1]
            first = np.arange(0, len(values), FANOUT)
            apart = np.bitwise_or.reduceat(values ^ np.repeat(values[first], FANOUT)[:len(values)], first)
            levels.append((values[first], np.bitwise_and.reduceat(fixed, first) & ~apart))
        # Each node keeps only the shared bits that its parent has not compared already.
        self.levels = []
        for depth, (values, fixed) in enumerate(levels):
            above = np.repeat(levels[depth + 1][1], FANOUT)[:len(values)] if depth + 1 < len(levels) else np.uint64(0)
            self.levels.insert(0, (values, fixed & ~above))

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of queries and of the codes within ``max_bits`` of them."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differing = np.zeros(len(node), np.uint8)
        for depth, (values, own) in enumerate(self.levels):
            if depth:
                query, differing = np.repeat(query, FANOUT), np.repeat(differing, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = node < len(values)
                query, differing, node = query[real], differing[real], node[real]
            differing = differing + np.bitwise_count((queries[query] ^ values[node]) & own[node])
            near = differing <= max_bits
            query, node, differing = query[near], node[near], differing[near]
        return query, node


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place; a root is its group's smallest member."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(roots, high[apart], low[apart])
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def local_links(ranks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted Gray ranks, each one linked to a smaller one with the smallest of its group."""
    ranks = ranks.view(np.uint64)
    codes = ranks ^ (ranks >> np.uint64(1))
    index, roots = GrayIndex(codes), np.arange(len(codes))
    step = max(16, 2_000_000 // len(codes))
    for start in range(0, len(codes), step):
        query, found = index.search(codes[start:start + step], max_bits)
        later = found > query + start
        join_roots(roots, query[later] + start, found[later])
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return ranks[linked].view(np.int64), ranks[roots[linked]].view(np.int64)


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The ``rank`` values of each run of equal ``slice, value, cell`` in sorted batches."""
    rest, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("slice", "value", "cell")], axis=1)
        ranks = batch.column("rank").to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        pieces = np.split(ranks, cuts)
        if last is not None and (last != keys[0]).any():
            yield np.concatenate(rest)
            rest = []
        for piece in pieces[:-1]:
            yield np.concatenate([*rest, piece])
            rest = []
        rest.append(pieces[-1])
        last = keys[-1]
    if rest:
        yield np.concatenate(rest)


def near_links(ranks: DataFrame, max_bits: int = 4, rows_per_cell: int = 50_000) -> DataFrame:
    """Links ``a, b`` (with a > b) that join all of the distinct ``rank`` values within ``max_bits``.

    A slice value with more than ``rows_per_cell`` fingerprints is dealt into
    blocks, and every two blocks meet in one cell, so a task holds at most two
    blocks.  The table of values that decides this has at most
    ``(max_bits + 1) * 2^width`` rows whatever the input, and is broadcast.
    """
    slices = max_bits + 1
    width = -(-BITS // slices)
    code = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    keyed = ranks.select("rank", F.posexplode(F.array(*[
        F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit(2**width - 1)) for i in range(slices)
    ])).alias("slice", "value"))
    blocks = (keyed.groupBy("slice", "value").agg(F.count("*").alias("rows"))
              .select("slice", "value", F.ceil(F.col("rows") / rows_per_cell).alias("blocks")))
    own, other = F.pmod(F.xxhash64("rank"), "blocks"), F.col("other")
    dealt = (keyed.join(F.broadcast(blocks), ["slice", "value"])
             .select("rank", "slice", "value", "blocks", own.alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .select("rank", "slice", "value",
                     (F.least("own", other) * F.col("blocks") + F.greatest("own", other)).alias("cell")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches):
            if len(group) > 1:
                order = np.argsort(group.view(np.uint64))
                a, b = local_links(group[order], max_bits)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (dealt.repartition("slice", "value", "cell").sortWithinPartitions("slice", "value", "cell")
            .mapInArrow(link, "a long, b long").distinct())


def link_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every value in links ``a, b``: the smallest value reachable from it.

    Roots themselves are left out.  Each round first ties a node's larger
    neighbours to its smallest one, then its smaller neighbours, until nothing
    changes; the number of rounds grows with the logarithm of the longest chain.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        near = both.join(least, "a")
        tied = near.where("b > a" if larger else "b <> least").select(
            F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
        return (tied if larger else tied.unionByName(least.select("a", F.col("least").alias("b")))).distinct()

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"))
    before, now = None, digest(links)
    while before != now:
        links = cut_lineage(star(star(links, larger=True), larger=False))
        before, now = now, digest(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def grouped(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The ``fingerprints`` of all rows with the first row of their near-duplicate group.

    ``first`` has the ``doc_id`` and ``text_hash`` of the group's smallest
    document id; rows without an id come last.
    """
    prints = cut_lineage(fingerprints(docs, shingle).withColumn("rank", gray_rank(F.col("fingerprint"))))
    nodes = prints.groupBy("rank").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    groups = link_groups(near_links(nodes.select("rank"), max_bits))
    rooted = nodes.join(groups, nodes["rank"] == groups["node"], "left").select(
        "rank", F.coalesce("root", "rank").alias("root"), "first")
    named = rooted.drop("first").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root")
    return prints.join(named.drop("root"), "rank").drop("rank")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included.  Rows without an id take part, but a group's id is null only if
    none of its rows has one.  Repeated rows stay repeated, other columns are
    ignored, and an empty table gives an empty result.
    """
    return grouped(docs, shingle, max_bits).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each row of ``documents``, fingerprints in hexadecimal."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` with one row of each near-duplicate group: that of its smallest document id."""
    first = grouped(docs, shingle, max_bits).select("first.doc_id", "first.text_hash").distinct().toDF("id", "hash")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    survivors = rows.join(first, rows["row_id"].eqNullSafe(first["id"]) & (rows["row_hash"] == first["hash"]), "left_semi")
    return survivors.dropDuplicates(["row_id", "row_hash"]).select("row.*")
