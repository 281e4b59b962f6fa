"""Benchmark decontamination by pigeonhole edit matching.

A test item of n words may be quoted with k word edits. Cut it into k + 1
pieces: at least one of them survives every set of k edits untouched. So the
exact pieces are searched for in all texts at once (one automaton pass per
text), and each hit is verified by Myers' bit-parallel edit distance over words,
which handles a text word in a few integer operations whatever the item's
length. Nothing is shuffled: the texts are read once per block of test items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import keep_marked, row_mark, settled
from kestrel.sources.tables import load

# Test items whose pieces are searched for in one pass over the texts.
ITEMS_AT_ONCE = 20_000
# Items of fewer words must appear unchanged; with an edit they would match everyday phrases.
UNCHANGED_BELOW = 8


def edit_budget(n_words: int, share: float) -> int:
    """Word edits allowed: ``share`` of the item, none in very short ones."""
    return int(share * n_words) if n_words >= UNCHANGED_BELOW else 0


def pieces(item: list[str], budget: int) -> list[tuple[int, list[str]]]:
    """The item cut into ``budget + 1`` pieces, with the place of each."""
    cuts = [i * len(item) // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: list[str], text: list[str]) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``text``, and the
    first place after such a part (Myers' algorithm in its searching form)."""
    full, last, at = (1 << len(item)) - 1, 1 << (len(item) - 1), {}
    for i, w in enumerate(item):
        at[w] = at.get(w, 0) | 1 << i
    plus, minus, now, best = full, 0, len(item), (len(item), 0)
    for end, w in enumerate(text, 1):
        same = at.get(w, 0)
        across = (((same & plus) + plus) ^ plus) | same
        up, down = (minus | ~(across | plus)) & full, plus & across
        now += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = (down | ~(same | minus | up)) & full, up & (same | minus)
        best = min(best, (now, end))
    return best


def _spaced(text: str | None) -> str:
    return f" {' '.join((text or '').lower().split())} "


def _leaks(items: list[tuple[int | None, str]], share: float):
    """Function over batches of texts that finds the given items."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, found_in = {}, {}
        for item, (_, text) in enumerate(items):  # ids may repeat or be null
            split = _spaced(text).split()
            if split:
                known[item] = split, edit_budget(len(split), share)
                for place, piece in pieces(*known[item]):
                    found_in.setdefault(f" {' '.join(piece)} ", []).append((item, place))
        automaton = ahocorasick.Automaton()
        for piece, places in found_in.items():
            automaton.add_word(piece, (len(piece), places))
        if found_in:
            automaton.make_automaton()
        for batch in batches:
            rows = []
            for doc, mark, text in zip(batch["id"], batch["mark"], batch["text"]) if found_in else ():
                spaced, best, tried, split = _spaced(text), {}, set(), None
                seen, words_before = 0, 0
                for end, (length, places) in automaton.iter(spaced):
                    start = end + 1 - length
                    if start > seen:
                        words_before, seen = words_before + spaced.count(" ", seen, start), start
                    here = words_before if start == seen else spaced.count(" ", 0, start)
                    split = split or spaced.split()
                    for item, place in places:
                        words, budget = known[item]
                        begin = max(0, here - place - budget)
                        if best.get(item, (1,))[0] == 0 or (item, here - place) in tried:
                            continue
                        tried.add((item, here - place))
                        edits, stop = closest(words, split[begin:here - place + len(words) + budget])
                        if edits <= budget:
                            best[item] = min(best.get(item, (edits, begin + stop)), (edits, begin + stop))
                rows += [(doc, mark, item, edits, len(known[item][0]), stop) for item, (edits, stop) in best.items()]
            found = pd.DataFrame(rows, columns=["id", "mark", "item_id", "edits", "item_words", "end_word"])
            yield found.assign(item_id=pd.array([items[i][0] for i in found["item_id"]], "Int64"))

    return search


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.2, items_at_once: int = ITEMS_AT_ONCE
) -> DataFrame:
    """One row per document and test item that it quotes with at most ``share``
    of the item's words edited: id, ``mark`` (hash of the row), ``item_id``,
    ``edits``, ``item_words`` and ``end_word`` (where the quote ends).

    Case and the amount of white space don't matter. Items of fewer than eight
    words must appear unchanged; items and texts without words match nothing.
    Repeated rows are searched like any others. ``benchmark`` has ``item_id``
    and ``text`` and is taken in blocks, so any number of items works. Texts that
    share an id, or have none, are items of their own.
    """
    items = settled(benchmark.filter("text is not null").select(F.col("item_id").cast("long"), "text").distinct())
    blocks = max(1, math.ceil(items.count() / items_at_once))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), row_mark(docs).alias("mark"), F.col(f"`{text_col}`").alias("text"))
    found = None
    for block in range(blocks):
        some = [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        part = texts.mapInPandas(_leaks(some, share), "id long, mark long, item_id long, edits int, item_words int, end_word int")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def clean_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """``docs`` without those that quote a test item."""
    leaks = benchmark_leaks(docs, benchmark, id_col, **how).select(F.col(id_col).alias("id"), "mark").distinct()
    return keep_marked(docs, settled(leaks), "left_anti", id_col)


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and the edits."""
    return benchmark_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark")).drop("mark")
