"""Substring deduplication by sliding spans of sentences and of words.

Every run of several consecutive sentences is hashed, and all runs of the corpus
meet in one aggregation that finds each repeated run's first place. What any
later occurrence covers is cut; the first one stays. Passages are thus found
wherever they stand, without comparing documents in pairs, and a passage that
half the corpus shares costs one row per task before the shuffle.

Long passages need not hold whole sentences, so in what is left every stretch of
50 words counts as a run too. Hashing them all would take a row per word. Hence a
few shorter pieces are picked by their hashes, so that equal stretches hold an
equal piece, and only stretches around repeated pieces are compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import if_small, settled
from kestrel.sources.tables import load

SENTENCE = re.compile(r"[^.!?\n]+(?:[.!?\n]+\s*)?|[.!?\n]+\s*")
WORD = re.compile(r"\S+")
# An odd number, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
# Ids, without anything beside them, that are broadcast at most.
BROADCAST_IDS = 2_000_000


def runs(text: str | None, length: int, least_words: int) -> tuple[list[str], dict[int, int]]:
    """Sentences of a text with the space behind them, and the hash of the run
    that starts at each. Runs of fewer than ``least_words`` words, which occur by
    chance, are left out; a text of fewer sentences is one run."""
    sentences = SENTENCE.findall(text or "")
    split = [s.lower().split() for s in sentences]
    plain, sizes = [" ".join(w) for w in split], np.cumsum([0, *map(len, split)])
    starts = range(max(1, len(sentences) - length + 1)) if sentences else ()
    return sentences, {
        i: xxhash.xxh64_intdigest("\n".join(plain[i:i + length]).encode("utf-8", "replace")) - (1 << 63)
        for i in starts if sizes[min(i + length, len(split))] - sizes[i] >= least_words
    }


class WordHashes(dict):
    """Hash of each word, computed when it is first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return found

    def of(self, text: str | None) -> np.ndarray:
        split = (text or "").lower().split()
        return np.fromiter(map(self.__getitem__, split), np.uint64, len(split))


def stretches(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, from running sums of a
    polynomial in BASE modulo 2**64."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(np.full(len(words), BASE, np.uint64)))])
    found = (sums[length:] - sums[:-length]) * np.cumprod(np.full(len(sums) - length, pow(BASE, -1, 1 << 64), np.uint64))
    found = (found ^ found >> np.uint64(32)) * np.uint64(BASE)
    return found ^ found >> np.uint64(29)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def picked(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of pieces of half of ``length`` words. Every stretch of
    ``length`` words holds one, the piece of the least hash in it."""
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, size = stretches(words, length // 2), length - length // 2 + 1
    most_around = ~_least(~np.pad(_least(hashes, size), size - 1), size)
    at = np.flatnonzero(most_around == hashes)
    return at, hashes[at]


def _later_places(every: DataFrame) -> DataFrame:
    """Of runs (``run``, ``id``, ``at``), those that occurred before, by document.
    ``every`` is read twice."""
    firsts = settled(every.groupBy("run").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    later = every.join(if_small(firsts), "run").filter(F.struct("id", "at") != F.col("first"))
    return settled(later.groupBy("id").agg(F.collect_set(F.struct("at", "run")).alias("spans")))


def _of_documents(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``rows`` whose document is in ``found`` or not. Only ids are sent around,
    so the texts stay where they are."""
    return rows.join(if_small(found.select(F.col("id").alias("_id")), BROADCAST_IDS), F.col("_own") == F.col("_id"), how)


def _cut(rows: DataFrame, spans: DataFrame, text_col: str, ranges: Callable[[str, list[int], list[int]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Documents of ``rows`` that have ``spans``, without the characters in their ``ranges``."""

    @F.pandas_udf("text string, cut int")
    def cut(texts: pd.Series, starts: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        out = []
        for text, at, run in zip(texts, starts, hashes):
            n_cut = 0
            if text:
                gone = np.zeros(len(text) + 2, bool)  # by character, with one that stays on either side
                for a, b in ranges(text, at.tolist(), run.tolist()):
                    gone[a + 1:b + 1] = True
                sentences = np.cumsum([0, *map(len, SENTENCE.findall(text))])[:-1]
                n_cut = int(np.logical_or.reduceat(gone[1:-1], sentences).sum())
                edges = [0, *np.flatnonzero(gone[1:] != gone[:-1]).tolist(), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((text, n_cut))
        return pd.DataFrame(out, columns=["text", "cut"])

    found = _of_documents(rows, spans, "left_semi").join(spans, F.col("_own") == F.col("id"))
    done = found.select("_row", "_own", "_n", cut(F.col(f"_row.`{text_col}`"), F.col("spans.at"), F.col("spans.run")).alias("_done"))
    return done.select(F.col("_row").withField(f"`{text_col}`", F.col("_done.text")).alias("_row"), "_own", (F.col("_n") + F.col("_done.cut")).alias("_n"))


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 3, least_words: int = 12, passage_words: int = 50
) -> DataFrame:
    """``docs`` with repeated spans cut from the text and ``cut_sentences``, the
    number of sentences cut in whole or in part. An input column of that name is
    replaced.

    First go repeated runs of ``length`` sentences with ``least_words`` words or
    more, then, of what is left, all ``passage_words`` words in a row that
    occurred before, wherever in a sentence they start.
    The occurrence of the smallest id, then of the first place, stays. Case and
    white space don't matter. Rows that repeat an id and a text count as one
    document; each row without an id is one of its own, behind those with ids.
    A text that is all repeats becomes empty; null texts stay null.
    """

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [runs(t, length, least_words)[1] for t in batch["text"]]
            sizes = [len(f) for f in found]
            yield pd.DataFrame({
                "run": np.fromiter((h for f in found for h in f.values()), np.int64, sum(sizes)), "id": np.repeat(batch["id"].to_numpy(), sizes),
                "at": np.fromiter((i for f in found for i in f), np.int32, sum(sizes)),
            })

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = WordHashes()
            found = [picked(known.of(t), passage_words) for t in batch["text"]]
            yield pd.DataFrame({
                "piece": np.concatenate([h for _, h in found] or [np.empty(0, np.uint64)]).view(np.int64),
                "id": np.repeat(batch["id"].to_numpy(), [len(at) for at, _ in found]),
                "at": np.concatenate([at for at, _ in found] or [np.empty(0, np.int64)]).astype(np.int32),
            })

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        around = np.arange(passage_words - passage_words // 2 + 1)
        for batch in batches:
            known = WordHashes()
            for i, text, near in zip(batch["id"], batch["text"], batch["near"]):
                hashes = stretches(known.of(text), passage_words).view(np.int64)
                at = np.unique(np.subtract.outer(near, around))
                at = at[(at >= 0) & (at < len(hashes))]
                yield pd.DataFrame({"run": hashes[at], "id": np.full(len(at), i, np.int64), "at": at.astype(np.int32)})

    # Rows that share an id may have other texts, so both check the hash.
    def of_sentences(text: str, at: list[int], run: list[int]) -> Iterator[tuple[int, int]]:
        sentences, own = runs(text, length, least_words)
        starts = np.cumsum([0, *map(len, sentences)])
        return ((starts[i], starts[min(i + length, len(sentences))]) for i, h in zip(at, run) if own.get(i) == h)

    def of_words(text: str, at: list[int], run: list[int]) -> Iterator[tuple[int, int]]:
        own = stretches(WordHashes().of(text), passage_words).view(np.int64)
        starts = [*(m.start() for m in WORD.finditer(text)), len(text)]
        return ((starts[i], starts[i + passage_words]) for i, h in zip(at, run) if i < len(own) and own[i] == h)

    texts_of = lambda rows: rows.select(F.col("_own").alias("id"), F.col(f"_row.`{text_col}`").alias("text"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(f"`{id_col}`").cast("long").alias("_own"), F.lit(0).alias("_n"))
    # Kept once, so that every later step sees the same numbers.
    numbered = settled(rows.filter("_own is null").withColumn("_own", F.lit(1 << 62) + F.monotonically_increasing_id()))
    rows = rows.filter("_own is not null").unionByName(numbered)

    # Hashing sentences again takes less than keeping the hashes of all runs.
    spans = _later_places(texts_of(rows).mapInPandas(places, "run long, id long, at int"))
    rows = _of_documents(rows, spans, "left_anti").unionByName(settled(_cut(rows, spans, text_col, of_sentences)))

    picks = texts_of(rows).mapInPandas(pieces, "piece long, id long, at int")
    twice = settled(picks.groupBy("piece").count().filter("count > 1").select("piece"))
    near = settled(picks.join(if_small(twice), "piece").groupBy("id").agg(F.collect_set("at").alias("near")))
    some = texts_of(_of_documents(rows, near, "left_semi")).join(near, "id")
    spans = _later_places(settled(some.mapInPandas(passages, "run long, id long, at int")))
    done = _of_documents(rows, spans, "left_anti").unionByName(_cut(rows, spans, text_col, of_words))
    return done.select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != "cut_sentences"], F.col("_n").alias("cut_sentences"))


def without_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with repeated passages cut."""
    return without_repeats(load(spark, tables_dir, "documents").select("doc_id", "text"))
