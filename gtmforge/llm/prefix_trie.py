"""The trie of conversations that begin with the same turns, with totals of every subtree.

Serving or training on many conversations can share the work on common
beginnings; the trie says which turns are shared, by how many, and how many
words each subtree saves.

Totals rise from the leaves by time-forward processing: nodes are sorted by
level, deepest first, and each sends its totals to its parent through a priority
queue in the same order, so a parent finds them when its turn comes.  Beginnings
that very many conversations share form a small upper trie.  Below it every
subtree is a shard that one task reads as a sorted stream; the totals of the
shards' roots then rise through the upper trie in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gtmforge.llm.documents import SPACES
from gtmforge.session import cut_lineage

# A beginning shared by more conversations than this, and than a MOST_UPPER-th part of all turns, is in the upper trie.
SHARD_MEMBERS = 2_000
MOST_UPPER = 10_000
# Conversation ids that are joined into one text before they are hashed.
ID_BLOCK = 100_000
QUEUE_IN_MEMORY = 200_000

PREFIX = "node binary, parent binary, shard binary, depth long, conv_id long, words long, ends boolean"
TOTALS = "n_children long, n_leaves long, saved_tokens long"
NODE = f"node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, {TOTALS}, ends_sha256 string"
FIELDS = [f.split()[0] for f in NODE.split(", ")]


class SpillingQueue:
    """A priority queue that keeps its smallest entries in memory and the rest in sorted files of the task.

    ``pop_all(key)`` returns the entries of the least key if that is ``key``.
    Entries are ``(key, value)``; keys must be popped in ascending order.
    """

    def __init__(self, in_memory: int = QUEUE_IN_MEMORY):
        self.in_memory, self.entries, self.count = in_memory, [], 0
        self.files: list = []

    def push(self, key, value) -> None:
        if len(self.entries) >= self.in_memory:
            self._spill()
        self.count += 1
        heapq.heappush(self.entries, (key, self.count, value))

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        for entry in sorted(self.entries):
            pickle.dump(entry, file)
        file.seek(0)
        self.entries = []
        self.files.append([pickle.load(file), file])

    def pop_all(self, key) -> list:
        found = []
        while self.entries and self.entries[0][0] == key:
            found.append(heapq.heappop(self.entries)[2])
        for run in self.files:
            while run[0] and run[0][0] == key:
                found.append(run[0][2])
                try:
                    run[0] = pickle.load(run[1])
                except EOFError:
                    run[1].close()
                    run[0] = None
        self.files = [run for run in self.files if run[0]]
        return found


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    block: list = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), schema.types)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, types[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def streams(rows: DataFrame, key: str, *order) -> DataFrame:
    """Bring all rows of each ``key`` into one partition, sorted by it and then ``order``.

    Spark leaves out a repartitioning that its input seems to have, such as one after a join
    or union on the same column, but may later split or merge those partitions.  It does
    neither after a repartitioning by a hash, which no input has.
    """
    return rows.repartition(F.xxhash64(key)).sortWithinPartitions(key, *order)


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, words`` for each turn; null roles and texts count as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.size(F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")).cast("long")
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.unhex(F.sha2(F.concat(
        F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"), words.alias("words"))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each conversation and each of its beginnings, the empty one first.

    A beginning is known by a hash that chains the digests of its turns.  Each
    conversation passes through a task as a sorted stream, however long it is.
    """
    digests = turn_digests(turns.where("conv_id is not null"))
    opening = digests.select("conv_id").distinct() if conversations is None else conversations.select(
        F.col("conv_id").cast("long")).where("conv_id is not null").unionByName(digests.select("conv_id")).distinct()
    rows = digests.withColumn("place", F.lit(1)).unionByName(opening.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"),
        F.lit(0).cast("long").alias("words"), F.lit(0).alias("place")))
    ordered = (streams(rows, "conv_id", "place", F.col("turn").asc_nulls_first(), "digest")
               .select("conv_id", "digest", "words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def beginnings():
            waiting, node = None, b""
            for conv_id, digest, words in _rows(batches):
                if waiting:
                    yield (*waiting, digest is None)
                if digest is None:
                    node, parent, depth = b"root", None, 0
                else:
                    parent, depth = node, depth + 1
                    node = hashlib.blake2b(parent + digest, digest_size=16).digest()
                waiting = node, parent, None, depth, conv_id, words
            if waiting:
                yield (*waiting, True)
        return _batches(beginnings(), _arrow(PREFIX))
    return ordered.mapInArrow(chain, PREFIX)


def with_shards(rows: DataFrame, upper: set) -> DataFrame:
    """Set ``shard`` to the first beginning of each conversation that is not in the upper trie."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            shards = []
            for node, parent in zip(batch.column("node").to_pylist(), batch.column("parent").to_pylist()):
                if node in upper:
                    shard = None
                elif parent in upper:
                    shard = node
                shards.append(shard)
            yield batch.set_column(batch.schema.get_field_index("shard"), "shard", pa.array(shards, pa.binary()))
    return rows.mapInArrow(assign, PREFIX)


def rising_totals(nodes: Iterable[tuple], in_memory: int = QUEUE_IN_MEMORY) -> Iterator[tuple]:
    """Complete rows of nodes that come by level, deepest first, and by hash within a level.

    A node is ``(shard, depth, node, parent, conv_id, n_convs, words, ends_sha256,
    totals)``, with ``totals`` (children, leaves, saved words) from outside, or
    None.  Each waits in the queue until its parent comes, which adds its totals and gives it
    the parent's conversation; a node whose parent is elsewhere leaves at once.
    """
    for _, shard in groupby(nodes, itemgetter(0)):
        queue = SpillingQueue(in_memory)
        for root, depth, node, parent, conv_id, n_convs, words, ends, totals in shard:
            children, leaves, saved = totals or (0, 0, 0)
            for row in queue.pop_all((-depth, node)):
                children, leaves, saved = children + 1, leaves + row[7], saved + row[8]
                yield (*row[:4], conv_id, *row[5:])
            row = (node, parent, conv_id, depth, None, n_convs, children, leaves or 1, saved + (n_convs - 1) * words, ends)
            if node == root:
                yield row
            else:
                queue.push((1 - depth, parent), row)


def shard_trees(rows: DataFrame) -> DataFrame:
    """The nodes below the upper trie; those at the top of a shard lack ``parent_conv_id``."""
    ordered = streams(rows.where("shard is not null"), "shard", F.desc("depth"), "node", "conv_id")

    def rise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes():
            # Rows of one node follow each other, its conversations in ascending order.
            for (shard, _, node), members in groupby(_rows(batches), lambda r: (r[2], r[3], r[0])):
                ends, n_convs, first = hashlib.sha256(), 0, None
                comma = b""
                for row in members:
                    first = first or row
                    n_convs += 1
                    if row[6]:
                        ends.update(comma + b"%d" % row[4])
                        comma = b","
                yield shard, first[3], node, first[1], first[4], n_convs, first[5], ends.hexdigest(), None
        return _batches(rising_totals(nodes()), _arrow(NODE))
    return ordered.mapInArrow(rise, NODE)


def ends_hashes(rows: DataFrame) -> DataFrame:
    """``node, ends_sha256`` over the conversations that end at each node, in blocks of ids and then block by block."""
    blocks = rows.where("ends").groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    blocks = streams(blocks, "node", "block").select("node", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashes():
            for node, parts in groupby(_rows(batches), itemgetter(0)):
                done = hashlib.sha256(next(parts)[1].encode())
                for _, ids in parts:
                    done.update(b"," + ids.encode())
                yield node, done.hexdigest()
        return _batches(hashes(), _arrow("node binary, ends_sha256 string"))
    return blocks.mapInArrow(digest, "node binary, ends_sha256 string")


def upper_tree(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """The nodes of the upper trie, of which there are at most ``MOST_UPPER``, with the totals of the shards below."""
    totals = shards.where("parent_conv_id is null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    shared = rows.where("shard is null")
    nodes = (shared.groupBy("node").agg(F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                        F.first("words").alias("words"))
             .join(ends_hashes(shared), "node", "left").join(totals, "node", "left")
             .repartition(1).sortWithinPartitions(F.desc("depth"), "node")
             .select("depth", "node", "parent", "conv_id", "n_convs", "words", "ends_sha256", "children", "leaves", "saved"))

    def rise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256().hexdigest()
        return _batches(rising_totals((b"root", *r[:6], r[6] or nothing, r[7:] if r[7] else None) for r in _rows(batches)),
                        _arrow(NODE))
    return nodes.mapInArrow(rise, NODE)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest id of the node's conversations and ``depth`` its
    number of turns, 0 for the root.  ``n_convs`` counts the conversations that begin this way, ``n_children``
    the next turns, ``n_leaves`` the childless nodes below (or itself), and
    ``saved_tokens`` the words that the subtree shares: for each node its last
    turn's words for every conversation but one.  ``ends_sha256`` hashes the ids
    of the conversations that end here.

    Turns are ordered by ``turn``, null first, those with equal numbers by a
    hash of role and text; repeated rows are repeated turns.  Null roles and
    texts count as empty; rows without ``conv_id`` take no part.  ``conversations`` can name ids
    that have no turns.  Without any conversation there are no nodes.  Other
    columns are ignored.
    """
    rows = cut_lineage(prefixes(turns, conversations))
    limit = max(shard_members, rows.count() // MOST_UPPER)
    counts = rows.groupBy("node").count().where(F.col("count") > limit)
    rows = cut_lineage(with_shards(rows, {bytes(r.node) for r in counts.select("node").collect()} | {b"root"}))
    shards = cut_lineage(shard_trees(rows))
    upper = cut_lineage(upper_tree(rows, shards))
    tops = shards.where("parent_conv_id is null").drop("parent_conv_id").join(F.broadcast(upper.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))), "parent")
    return shards.where("parent_conv_id is not null").unionByName(tops).unionByName(upper).drop("node", "parent")
