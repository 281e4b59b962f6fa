"""Near-duplicate groups by SimHash fingerprints at a small bit distance.

A fingerprint has a bit for each majority among the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. All pairs
within the distance are found through a hierarchical index:

- *Upper nodes* are masked bit patterns. The 64 bits are dealt into blocks, two
  more than the distance; two fingerprints within the distance agree on at
  least two whole blocks, so each fingerprint stands under every pair of its
  blocks and meets all its partners there.
- A node with too many fingerprints is factored again by another deal of the
  bits. After the last deal few bits are free, which bounds every node,
  whatever the data.
- Inside a node, fingerprints lie in Gray order, where neighbours share long
  runs of bits. Runs of them form groups that know which bits all members
  share; two groups whose shared bits already differ too often are dropped
  whole, others are opened.

A node reports a star of links for each component it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import if_small, keep_marked, row_mark, settled
from kestrel.llm.components import connected_components
from kestrel.sources.tables import load

# Fingerprints that one node may hold before it is factored again.
NODE_ROWS = 20_000
FANOUT = 16
# Pairs compared at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Majority bits over the XXH64 hashes (seed 42) of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    ones, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), 1 << 16):
        part = ends[at:at + (1 << 16)]
        hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[at:], part)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def codes(texts: pd.Series) -> pd.Series:
        found = (fingerprint((t or "").encode("utf-8", "replace"), shingle_words) for t in texts)
        return pd.Series(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return codes


def _deals(distance: int) -> list[list[int]]:
    """For each level of nodes, the masks of every pair of blocks in that level's deal of the 64 bits."""
    n = distance + 2
    ways = [lambda i: i * n // 64, lambda i: i % n, lambda i: (i // n) % n, lambda i: (i + i // n) % n, lambda i: (i + 2 * (i // n)) % n]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [[signed(sum(1 << i for i in range(64) if way(i) in two)) for two in combinations(range(n), 2)] for way in ways]


def _gray_rank(code: Column) -> Column:
    """Place of a code in the sequence in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _under(nodes: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint under every node of the next level."""
    choices = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("m")) for k, m in enumerate(masks)])
    opened = nodes.withColumn("c", F.explode(choices)).withColumn("mask", F.col("mask").bitwiseOR(F.col("c.m")))
    return opened.select("code", "id", "mask", (F.col("path") * len(masks) + F.col("c.k")).alias("path"), F.col("code").bitwiseAND(F.col("mask")).alias("pattern"))


def linked(codes: np.ndarray, distance: int) -> np.ndarray:
    """For Gray-ordered distinct codes, the first member of each one's component."""
    label = np.arange(len(codes))
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        bits, known = levels[-1]
        cuts = np.arange(0, len(bits), FANOUT)
        every, any_ = np.bitwise_and.reduceat(bits & known, cuts), np.bitwise_or.reduceat(bits & known, cuts)
        levels.append((every, np.bitwise_and.reduceat(known, cuts) & ~(every ^ any_)))
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    step = max(1, PAIRS_AT_ONCE // FANOUT**2)
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            _unite(label, a, b)
            continue
        if len(a) > step:
            todo += [(level, a[i:i + step], b[i:i + step]) for i in range(0, len(a), step)]
            continue
        bits, known = levels[level - 1]
        children = np.arange(FANOUT)
        x = np.broadcast_to((a[:, None] * FANOUT + children)[:, :, None], (len(a), FANOUT, FANOUT)).ravel()
        y = np.broadcast_to((b[:, None] * FANOUT + children)[:, None, :], (len(a), FANOUT, FANOUT)).ravel()
        real = (x < len(bits)) & (y < len(bits)) & (x <= y if level > 1 else x < y)
        x, y = x[real], y[real]
        near = np.bitwise_count((bits[x] ^ bits[y]) & known[x] & known[y]) <= distance
        if near.any():
            todo.append((level - 1, x[near], y[near]))
    return label


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def _search(distance: int):
    """Links of the nodes in one partition, which arrive node by node in Gray order."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [batch.column(i).to_numpy() for i in range(4)]
            rest = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            last = np.flatnonzero((rest[0] != rest[0][-1]) | (rest[1] != rest[1][-1]))
            done = last[-1] + 1 if len(last) else 0
            if done:
                yield _stars([x[:done] for x in rest], distance)
                rest = [x[done:] for x in rest]
        if rest is not None and len(rest[0]):
            yield _stars(rest, distance)

    return links


def _stars(rows: list[np.ndarray], distance: int) -> pa.RecordBatch:
    path, pattern, code, ids = rows
    starts = np.flatnonzero(np.r_[True, (path[1:] != path[:-1]) | (pattern[1:] != pattern[:-1])])
    ends, code = np.r_[starts[1:], len(path)], code.view(np.uint64)
    a, b = [], []
    for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        label = linked(code[s:e], distance)
        moved = np.flatnonzero(label != np.arange(e - s))
        a.append(ids[s:e][moved])
        b.append(ids[s:e][label[moved]])
    join = lambda x: pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64())
    return pa.record_batch([join(a), join(b)], ["a", "b"])


def near_links(codes: DataFrame, distance: int = 4, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``codes(code, id)``
    within ``distance`` bits of each other."""
    deals, found = _deals(distance), None
    level = codes.select("code", "id", F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("path"))
    for depth, masks in enumerate(deals):
        rows, large = _under(level, masks), None
        if depth < len(deals) - 1:
            large = settled(rows.groupBy("path", "pattern").count().filter(F.col("count") > node_rows).select("path", "pattern"))
            large = None if large.isEmpty() else if_small(large)
        fitting = rows if large is None else rows.join(large, ["path", "pattern"], "left_anti")
        links = (
            fitting.select("path", "pattern", "code", "id").repartition("path", "pattern")
            .sortWithinPartitions("path", "pattern", _gray_rank(F.col("code"))).mapInArrow(_search(distance), "a long, b long")
        )
        found = links if found is None else found.unionByName(links)
        if large is None:
            return found
        level = rows.join(large, ["path", "pattern"], "left_semi").select("code", "id", "mask", "path")
    return found


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``(<id_col>, mark, code, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``distance`` bits
    reach. Texts without words (null and empty too) have code 0, which links
    like any other; a text shorter than a shingle is hashed whole. Rows that
    repeat an id count as one document. A row without id has a code, links
    nothing, and has a null component. ``mark`` hashes the whole row.
    """
    coded = settled(docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), row_mark(docs).alias("mark"), _fingerprints(shingle_words)(F.col(f"`{text_col}`")).alias("code")))
    codes = settled(coded.filter("id is not null").groupBy("code").agg(F.min("id").alias("id")))
    roots = connected_components(near_links(codes, distance))
    groups = codes.join(roots, codes["id"] == roots["node"], "left").select("code", F.coalesce("root", "id").alias("component_id"))
    return coded.join(groups, "code", "left").select(
        F.col("id").alias(id_col), "mark", "code", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """``docs`` with only the document of the smallest id of each group.
    Repeated rows of it count once; rows without id all stay."""
    groups = simhash_groups(docs, id_col, **how)
    first = groups.filter(F.col(id_col) == F.col("component_id")).groupBy(id_col).agg(F.min("mark").alias("mark"))
    loose = groups.filter(F.col(id_col).isNull()).select(id_col, "mark")
    marks = settled(first.unionByName(loose).withColumnRenamed(id_col, "id").distinct())
    kept = keep_marked(docs, marks, "left_semi", id_col)
    return kept if groups.groupBy(id_col, "mark").count().filter(f"`{id_col}` is not null and count > 1").isEmpty() else kept.dropDuplicates()


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hex digits."""
    groups = simhash_groups(load(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
