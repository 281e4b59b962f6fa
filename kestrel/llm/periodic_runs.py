"""Runs of words that repeat with a period, such as looped phrases.

A run is a stretch of words with period ``p`` (words ``p`` apart are equal)
that no neighbouring word extends. Every run holds a Lyndon root: for one of
two opposite word orders, the longest Lyndon word that starts at some position
of the run is exactly one period long. So each position gives one candidate
period per order, and two constant-time questions settle it: how far do the
texts at the position and one period later agree, onwards and backwards? Both
are answered by suffix trees of the document and of its reversal, built in
linear time, through the lowest common ancestor of two leaves.

A run of ``repeats`` periods holds each of its words at least that often. Words
that occur less often cut the text into stretches that are searched on their
own, which leaves little of ordinary prose and loses nothing.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class SuffixTree:
    """Suffix tree of a list of numbers whose last one occurs nowhere else.

    ``rank`` is each suffix's place in the order of leaves, ``opposite`` the
    same under the reversed order of numbers, except that those from ``ends``
    on (the ends of stretches) come first in both.
    """

    def __init__(self, numbers: list[int], ends: int):
        self._build(numbers)
        self.rank = np.empty(len(numbers), np.int64)
        self.opposite = np.empty(len(numbers), np.int64)
        leaves, dips = self._tour(lambda c: -1 if c >= ends else c)
        self.rank[leaves] = np.arange(len(leaves))
        self.opposite[self._tour(lambda c: -c - 1 if c < ends else -c - (1 << 40))[0]] = np.arange(len(leaves))
        self.lowest = [np.array(dips, np.int32)]
        while 2 << len(self.lowest) - 1 <= len(dips):
            last, half = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def _build(self, numbers: list[int]) -> None:
        """Ukkonen's construction: one pass, with suffix links."""
        open_end = len(numbers)
        start, end, link, below = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for i, c in enumerate(numbers):
            waiting += 1
            inner = 0
            while waiting:
                if not length:
                    edge = i
                children = below[node]
                child = children.get(numbers[edge])
                if child is None:
                    children[numbers[edge]] = len(start)
                    start.append(i), end.append(open_end), link.append(0), below.append(None)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    first = start[child]
                    span = end[child] - first
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if numbers[first + length] == c:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    fork = len(start)
                    children[numbers[edge]] = fork
                    start.append(first), end.append(first + length), link.append(0), below.append({numbers[first + length]: child, c: fork + 1})
                    start.append(i), end.append(open_end), link.append(0), below.append(None)
                    start[child] = first + length
                    if inner:
                        link[inner] = fork
                    inner = fork
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.start, self.end, self.below, self.size = start, end, below, open_end

    def _tour(self, order) -> tuple[list[int], list[int]]:
        """Suffixes in the order of an Euler tour, and for each the depth of the
        shallowest node between it and the one before, where their paths part."""
        start, end, below, size = self.start, self.end, self.below, self.size
        leaves, dips, dip, todo = [], [], 0, [(0, 0, 0)]
        while todo:
            node, depth, parted = todo.pop()
            # Back at the parent, the tour is no deeper than it.
            dip = min(dip, parted)
            children = below[node]
            if children is None:
                leaves.append(size - depth)
                dips.append(dip)
                dip = depth
            else:
                for c in sorted(children, key=order, reverse=True):
                    child = children[c]
                    todo.append((child, depth + end[child] - start[child], depth))
        return leaves, dips

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of each two different suffixes."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return found


def _next_smaller(rank: list[int]) -> list[int]:
    """For each suffix, the next one that sorts before it."""
    after, open_ = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            after[open_.pop()] = i
        open_.append(i)
    return after


def periodic_runs(numbers: list[int], ends: int) -> np.ndarray:
    """``[run, (start, length, period)]`` of all runs of at least two periods.
    Numbers from ``ends`` on occur once each and end stretches; the last is one."""
    n = len(numbers)
    onwards, backwards = SuffixTree(numbers, ends), SuffixTree(numbers[::-1] + [ends + n], ends)
    word = np.array(numbers) < ends
    found = []
    for rank in (onwards.rank, onwards.opposite):
        i = np.flatnonzero(word)
        j = np.array(_next_smaller(rank.tolist()))[i]
        i, j = i[word[j]], j[word[j]]
        # Suffixes of the reversal that begin just before both positions.
        before, ahead = backwards.common(n - i, n - j), onwards.common(i, j)
        whole = before + ahead >= j - i
        found.append(np.column_stack([i - before, j - i + before + ahead, j - i])[whole])
    return np.unique(np.concatenate(found), axis=0)


def _frequent(key: np.ndarray, repeats: int) -> np.ndarray:
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    return count[which] >= repeats


def runs_of_words(words: list, repeats: int = 4, least_words: int = 6) -> np.ndarray:
    """``[run, (start, length, period)]`` of runs with at least ``repeats``
    periods and ``least_words`` words, by start and period."""
    none = np.empty((0, 3), np.int64)
    count = Counter(words)
    if len(words) < least_words or max(count.values()) < repeats:
        return none
    kept = np.flatnonzero(np.fromiter(map(count.__getitem__, words), np.int64, len(words)) >= repeats)
    ids: dict = {}
    number = None
    while True:
        # Stretches of neighbours; a word must be frequent within its own.
        stretch = np.cumsum(np.diff(kept, prepend=-2) > 1)
        long = np.bincount(stretch)[stretch] >= least_words
        if number is None:
            kept, stretch = kept[long], stretch[long]
            number = np.array([ids.setdefault(words[i], len(ids)) for i in kept.tolist()], np.int64)
            long = np.ones(len(kept), bool)
        good = long & _frequent(stretch * (len(ids) + 1) + number, repeats) if len(kept) else long
        if good.all():
            break
        kept, number = kept[good], number[good]
    if not len(kept):
        return none
    # Stretches one after the other, each closed by a number of its own.
    breaks = np.flatnonzero(np.diff(kept) > 1) + 1
    closes = np.append(breaks, len(kept))
    numbers = np.insert(number, closes, len(ids) + np.arange(len(closes)))
    place = np.insert(kept, closes, -1)
    runs = periodic_runs(numbers.tolist(), len(ids))
    runs = runs[(runs[:, 1] >= least_words) & (runs[:, 1] >= repeats * runs[:, 2])]
    runs[:, 0] = place[runs[:, 0]]
    return runs


def _collapsed(words: list, runs: np.ndarray) -> list:
    """Words without those that repeat an earlier period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def with_periodic_runs(docs: DataFrame, text_col: str = "text", repeats: int = 4, least_words: int = 6) -> DataFrame:
    """``docs`` with a column ``periodic``: ``n_words``; all ``runs`` of at
    least ``repeats`` periods and ``least_words`` words, by start and period;
    and the text ``collapsed`` to the first period of each run, its words
    joined by one space.

    Words are separated by ASCII white space. A null text counts as empty: no
    words, no runs, and an empty collapsed text. Every row is judged by itself,
    so repeated rows and ids don't matter. An input column ``periodic`` is
    replaced.
    """

    @F.pandas_udf(RESULT)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or b"").split()
            runs = runs_of_words(words, repeats, least_words)
            kept = _collapsed(words, runs) if len(runs) else words
            rows.append((len(words), [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()], b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return docs.withColumn("periodic", search(F.col(f"`{text_col}`").cast("binary")))


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equals the first, then the shortest period."""
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    return F.array_max(ranked)["run"]


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs
    and of the collapsed text, by which two versions of a corpus are compared."""
    found = with_periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*").withColumn("top", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
