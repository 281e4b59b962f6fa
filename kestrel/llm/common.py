"""Pieces that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"

# A table is broadcast only if it has been counted and has no more rows than this.
BROADCAST_ROWS = 200_000


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps neither repeat the work nor lose it with an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its counted rows allow it. Call it on
    settled or otherwise cheap tables of short rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def words(text: Column) -> Column:
    """Words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def row_mark(df: DataFrame) -> Column:
    """A hash over all columns. With the id beside it, it tells apart rows that
    repeat an id or have none; equal rows share it."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def keep_marked(docs: DataFrame, marks: DataFrame, how: str, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose (id, row mark) is in ``marks(id, mark)``
    (``how='left_semi'``) or is not (``'left_anti'``). Columns are unchanged,
    whatever they are called."""
    marks = if_small(marks.select(F.col("id").alias("_id"), F.col("mark").alias("_mark")))
    marked = docs.select(F.struct("*").alias("_row"), row_mark(docs).alias("_own"))
    return marked.join(marks, F.col(f"_row.`{id_col}`").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_mark")), how).select("_row.*")
