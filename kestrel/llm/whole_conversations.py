"""Chat formatting: collapse of logged snapshots, then rendering.

A chat service often logs a conversation again after every turn, so most logged
conversations are prefixes of longer ones. Each turn gets a rolling hash of all
turns up to it. The distinct hashes of proper prefixes are then anti-joined with
those of whole conversations: what remains is in no longer conversation.

Turns are numbered and hashed in blocks with offsets between them, so a very
long conversation is spread over many tasks, and is rendered in parts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import settled
from kestrel.sources.tables import load

# Turns of a conversation that are handled and rendered together.
BLOCK = 1024


def rolling_hashes(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """``turns(conv_id, turn, role, text)``, each distinct row once, with
    ``part``, the ``place`` in the conversation and the hash pair ``prefix`` of
    all turns up to it. A turn without number comes last, a conversation without
    id is dropped."""
    known = turns.filter("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = [F.col("turn").asc_nulls_last(), "role", F.xxhash64("text"), "text"]
    part = F.coalesce(F.floor(F.col("turn") / block), F.lit((1 << 62)))
    placed = known.withColumn("part", part).withColumn("within", F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order)))
    sizes = placed.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.join(sizes.select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), ["conv_id", "part"])
    placed = settled(placed.select("conv_id", "part", (F.col("before") + F.col("within")).alias("place"), "role", "text"))
    # A turn's hash depends on its place, so the exclusive or over a prefix depends on the order.
    marks = {"x": F.xxhash64("place", "role", "text"), "y": F.xxhash64("text", "role", "place", F.lit("second"))}
    hashed = placed.withColumns(marks)
    whole = hashed.groupBy("conv_id", "part").agg(*[F.bit_xor(c).alias(f"{c}_part") for c in marks])
    offsets = whole.select("conv_id", "part", *[F.coalesce(F.bit_xor(f"{c}_part").over(earlier), F.lit(0)).alias(f"{c}_before") for c in marks])
    so_far = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolled = hashed.join(offsets, ["conv_id", "part"])
    return rolled.select("conv_id", "part", "place", "role", "text", F.struct(*[F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in marks]).alias("prefix"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """``conv_id`` of conversations that are no prefix of another. Of equal ones
    the smallest id stays."""
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct("place", "prefix")).alias("end"))
    whole = ends.groupBy("end").agg(F.min("conv_id").alias("conv_id")).select("conv_id", F.col("end.place").alias("place"), F.col("end.prefix").alias("prefix"))
    # A hash that is reached at a place and followed by another turn is a proper prefix.
    following = Window.partitionBy("conv_id", "part").orderBy("place")
    lasts = hashed.groupBy("conv_id").agg(F.max("part").alias("last_part"))
    followed = hashed.select("conv_id", "part", "place", "prefix", F.lead("place").over(following).alias("next"))
    inner = followed.filter("next is not null").select("place", "prefix")
    bounds = followed.filter("next is null").join(lasts, "conv_id").filter("part < last_part").select("place", "prefix")
    return whole.join(inner.unionByName(bounds).distinct(), ["place", "prefix"], "left_anti").select("conv_id")


def escaped(text: Column, marker: str) -> Column:
    """``text`` without ``marker``: a backslash goes behind its first character. Texts
    that hold such backslashes already get one more, so no two texts become equal."""
    first, rest = (re.escape(x) for x in (marker[0], marker[1:]))
    return F.regexp_replace(text, f"{first}(?=\\\\*{rest})", marker[0].replace("$", "\\$") + "\\\\")


def rendered(turns: DataFrame, block: int = BLOCK, opening: str = "<|", closing: str = "|>", end: str = "<|end|>") -> DataFrame:
    """``(conv_id, part, n_turns, chat)`` of the maximal conversations. Those of
    up to ``block`` turns have one part, 0; longer ones continue in the next.

    Markers inside roles and texts are escaped, so different conversations never
    render alike. ``end`` has to begin like ``opening``."""
    hashed = settled(rolling_hashes(turns, block))
    kept = hashed.join(maximal_conversations(hashed), "conv_id", "left_semi")
    line = F.concat(F.lit(opening), escaped(escaped(F.col("role"), opening), closing), F.lit(closing + "\n"), escaped(F.col("text"), opening), F.lit(end + "\n"))
    pieces = kept.withColumn("part", F.floor((F.col("place") - 1) / block)).groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
    return pieces.select("conv_id", "part", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("chat"))


def rendered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All maximal conversations as training text."""
    return rendered(load(spark, tables_dir, "conversations"))
