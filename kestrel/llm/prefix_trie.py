"""A trie of conversation prefixes, built like a burst trie.

Conversations that begin alike share the nodes of their common turns. What a
model must read twice, how often an opening is continued and where paths part
can be read off the nodes.

A conversation is a string of turn ids, each a hash of the turn with its number
of words. Equal conversations are merged first. The trie's upper part consists of
heads; below them lie containers of suffixes. A container with too many suffixes
is burst: its head becomes a node, and its suffixes move to new containers by their
next turn id. The containers that remain are sorted and swept once, which closes
each node when the last suffix below it has passed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import if_small, settled, words
from kestrel.sources.tables import load

# Different suffixes that a container may hold.
CONTAINER_SUFFIXES = 10_000
# Bytes of a turn id: a hash of 16 and the number of words in 4.
ID_BYTES = 20
# Conversation ids joined into one piece of text before it is hashed.
IDS_PER_PIECE = 1024
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = "head binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, end_conv_id long"


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, ids)``: each conversation as the string of its turn ids.

    Turns are ordered by ``turn``, null first; turns that share a number, by
    their ids. A null role or text counts as empty. Rows without ``conv_id``
    belong to no conversation. ``conversations(conv_id)`` may name further ones,
    which have no turns. Repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"), F.concat(mark, F.lpad(F.hex(F.size(words(text))), 8, "0")).alias("id"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    gathered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return gathered.select("conv_id", F.unhex(F.array_join(F.col("turns.id"), "")).alias("ids"))


class _Open:
    """A node whose members are still arriving."""

    def __init__(self, depth: int, n_words: int):
        self.depth, self.n_words, self.first, self.end = depth, n_words, None, None
        self.convs = self.leaves = self.saved = 0
        self.children: list[_Open] = []

    def join(self, conv: int, n: int) -> None:
        self.first = conv if self.first is None else min(self.first, conv)
        self.convs += n

    def close(self) -> Iterator[tuple]:
        """Totals of the subtree, and the finished rows of the children."""
        self.leaves = sum(c.leaves for c in self.children) or 1
        self.saved = sum(c.saved for c in self.children) + (self.convs - 1) * self.n_words
        for c in self.children:
            yield None, *c.row(self.first)
        self.n_children, self.children = len(self.children), []

    def row(self, parent: int | None) -> tuple:
        return self.first, self.depth, parent, self.convs, self.n_children, self.leaves, self.saved, self.end


def _swept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of containers whose suffixes arrive in order."""
    columns = [c.split()[0] for c in NODE.split(", ")]
    at, before, path, done = None, b"", [], []

    def close(down_to: int) -> None:
        while len(path) > down_to:
            node = path.pop()
            done.extend(node.close())
            if path:
                path[-1].children.append(node)
                path[-1].join(node.first, node.convs)
            else:
                done.append((at[1], *node.row(None)))

    for batch in batches:
        for head, parent, depth, n_words, rest, conv, n in batch.itertuples(index=False):
            if at is None or head != at[0]:
                close(0)
                at, before = (head, parent), b""
                path.append(_Open(depth, n_words))
            shared = 0
            while before[shared:shared + ID_BYTES] == rest[shared:shared + ID_BYTES] != b"":
                shared += ID_BYTES
            close(1 + shared // ID_BYTES)
            for i in range(shared, len(rest), ID_BYTES):
                path.append(_Open(path[-1].depth + 1, int.from_bytes(rest[i + ID_BYTES - 4:i + ID_BYTES], "big")))
            path[-1].join(conv, n)
            path[-1].end = conv
            before = rest
        yield pd.DataFrame(done, columns=columns).astype({c: "Int64" for c in columns[1:]})
        done.clear()
    close(0)
    yield pd.DataFrame(done, columns=columns).astype({c: "Int64" for c in columns[1:]})


def _burst(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The heads of oversized containers as nodes, and their suffixes in new
    containers by their next turn id."""
    ended = F.min(F.when(F.length("rest") == 0, F.col("conv")))
    heads = suffixes.groupBy("head", "parent", "depth", "n_words").agg(F.min("conv").alias("conv_id"), F.sum("n").alias("n_convs"), ended.alias("end_conv_id"))
    step = F.substring("rest", 1, ID_BYTES)
    moved = suffixes.filter(F.length("rest") > 0).select(
        F.unhex(F.md5(F.concat("head", step))).alias("head"), F.col("head").alias("parent"), (F.col("depth") + 1).alias("depth"),
        F.conv(F.hex(F.substring("rest", ID_BYTES - 3, 4)), 16, 10).cast("long").alias("n_words"),
        F.expr(f"substring(rest, {ID_BYTES + 1})").alias("rest"), "conv", "n",
    )
    return settled(heads), settled(moved)


def _with_totals(levels: list[DataFrame], tops: DataFrame) -> list[DataFrame]:
    """Heads with the totals of their subtrees, summed from the lowest level up."""
    part = lambda nodes, parent: nodes.select(F.col(parent).alias("up"), F.lit(1).alias("children"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
    below, found = part(tops, "head"), []
    for depth in reversed(range(len(levels))):
        sums = below.groupBy("up").agg(F.sum("children").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        level = levels[depth].join(sums, F.col("head") == F.col("up"), "left")
        if depth:
            level = level.join(levels[depth - 1].select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
        else:
            level = level.withColumn("parent_conv_id", F.lit(None).cast("long"))
        level = settled(level.select(
            "head", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("children", F.lit(0)).alias("n_children"),
            F.coalesce("leaves", F.lit(1)).alias("n_leaves"), (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"), "end_conv_id",
        ))
        found.append(level)
        below = part(tops, "head").unionByName(part(level, "parent"))
    return found


def trie_nodes(seqs: DataFrame, container_suffixes: int = CONTAINER_SUFFIXES) -> DataFrame:
    """One row per distinct prefix of ``seqs(conv_id, ids)``, the empty one included.

    ``conv_id`` (the smallest conversation that begins so) and ``depth`` (its
    turns) name the node, ``parent_conv_id`` the one above it. ``n_convs``
    counts its conversations, ``n_children`` the ways they go on, ``n_leaves``
    the ends below, and ``saved_tokens`` the words that need not be read again
    if each turn below it, or its own, is read once. ``end_conv_id`` is the
    smallest conversation that ends here. No conversations give no rows.

    Bursting goes one turn deeper per round, as long as more than
    ``container_suffixes`` different conversations share a prefix.
    """
    merged = seqs.groupBy("ids").agg(F.min("conv_id").alias("conv"), F.count("*").alias("n"))
    todo = merged.select(F.unhex(F.lit("00")).alias("head"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_words"), F.col("ids").alias("rest"), "conv", "n")
    levels, containers = [], []
    while True:
        heads, moved = _burst(todo)
        levels.append(heads)
        large = settled(moved.groupBy("head").count().filter(F.col("count") > container_suffixes).select("head"))
        if large.isEmpty():
            containers.append(moved)
            break
        large = if_small(large)
        containers.append(moved.join(large, "head", "left_anti"))
        todo = moved.join(large, "head", "left_semi")
    rows = reduce(DataFrame.unionByName, containers).select("head", "parent", "depth", "n_words", "rest", "conv", "n")
    swept = settled(rows.repartition("head").sortWithinPartitions("head", "rest").mapInPandas(_swept, NODE))
    # The tops of containers know their head but not yet its smallest conversation.
    tops = swept.filter("head is not null")
    upper = _with_totals(levels, tops)
    named = reduce(DataFrame.unionByName, levels).select("head", F.col("conv_id").alias("of_head"))
    tops = tops.join(if_small(named), "head").withColumn("parent_conv_id", F.col("of_head"))
    columns = [c.split()[0] for c in NODE.split(", ")][1:]
    return reduce(DataFrame.unionByName, [x.select(columns) for x in [swept.filter("head is null"), tops, *upper]])


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the pieces of each group, which arrive in order."""
    at, first, digest = None, None, None
    for batch in batches:
        done = []
        for ids, conv, piece in batch.itertuples(index=False):
            if ids != at:
                if at is not None:
                    done.append((first, digest.hexdigest()))
                at, first, digest = ids, conv, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
        yield pd.DataFrame(done, columns=["end_conv_id", "ends_sha256"])
    if at is not None:
        yield pd.DataFrame([(first, digest.hexdigest())], columns=["end_conv_id", "ends_sha256"])


def end_digests(seqs: DataFrame) -> DataFrame:
    """For each distinct conversation, named by its smallest id, a digest of the
    ids of all its copies in ascending order. Ids are joined in pieces of
    bounded size first, so a task sees few rows of even the most copied one."""
    numbered = seqs.select(F.md5("ids").alias("key"), "conv_id", F.expr(f"conv_id div {IDS_PER_PIECE}").alias("piece"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = numbered.groupBy("key", "piece").agg(F.min("conv_id").alias("conv"), text.alias("text"))
    return pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "conv", "text").mapInPandas(_hashed, "end_conv_id long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, container_suffixes: int = CONTAINER_SUFFIXES) -> DataFrame:
    """The nodes, each with a digest of the conversations that end at it."""
    seqs = settled(sequences(turns, conversations))
    nodes = settled(trie_nodes(seqs, container_suffixes))
    ending = nodes.filter("end_conv_id is not null").join(end_digests(seqs), "end_conv_id")
    passing = nodes.filter("end_conv_id is null").withColumn("ends_sha256", F.lit(NOTHING))
    return ending.unionByName(passing).drop("end_conv_id")


def prefix_trie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of all logged conversations."""
    return trie_report(load(spark, tables_dir, "conversations"))
