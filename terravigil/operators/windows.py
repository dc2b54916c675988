"""Trailing row frames that stay balanced when one key holds most rows.

A window ``partitionBy(station).orderBy(date).rowsBetween(-30, 0)`` sends all
rows of a station to a single task.  If one station holds a third of the data
that task holds a third of the data.  The operators here compute the same
frames in bounded pieces:

1. ``row_positions`` numbers each row within its key by the sort order.  It
   counts rows per (key, coarse order value) with a partial aggregate, turns
   the counts into running offsets with a window over those counts (one
   small row per key and coarse value), and adds a ``row_number`` within
   each (key, coarse value).  Station rows use the day as the coarse value:
   thirty years are about 11,000 counts, however many rows a station has.
2. ``trailing_frames`` cuts each key's numbered rows into blocks of
   ``block_rows`` rows, copies the last ``preceding`` rows of every block into
   the next block as read-only context, and evaluates the frame per
   (key, block).  No task ever holds more than ``block_rows + preceding`` rows
   of one key, and the result equals the plain window exactly.

Numbering and cutting shuffle every row twice, so ``station_frames`` does it
only for stations longer than a block.  All others take the plain window, which
shuffles a row once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows per block of a trailing frame.
DEFAULT_BLOCK_ROWS = 50_000
#: Long keys that are told apart, the longest first: a few MB at any data size.
#: Every other key then has less than one row in 100,000.
MOST_LONG_KEYS = 100_000

POS = "_pos"
_BLOCK = "_block"
_CONTEXT = "_context"


def row_positions(df: DataFrame, keys: Sequence[str], coarse: str | Sequence[str],
                  fine: Sequence[str] = (), name: str = POS) -> DataFrame:
    """Add the 0-based position of each row within ``keys`` ordered by
    ``(*coarse, *fine)``.  Rows that tie on the whole order get distinct,
    consecutive positions in arbitrary order.

    ``coarse`` columns should be few-valued per key (a day, a file split):
    the running offsets are a window over one count row per key and coarse
    value, and the ``row_number`` runs within one key and coarse value.
    """
    keys = list(keys)
    coarse = [coarse] if isinstance(coarse, str) else list(coarse)
    counts = df.groupBy(*keys, *coarse).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(*coarse)
    offsets = counts.select(
        *keys, *coarse, (F.sum("_n").over(running) - F.col("_n")).alias("_base"))
    based = df.join(offsets, [*keys, *coarse], how="inner")
    within = Window.partitionBy(*keys, *coarse).orderBy(*(fine or coarse))
    return based.withColumn(
        name, F.col("_base") + F.row_number().over(within) - F.lit(1)).drop("_base")


def trailing_frames(positioned: DataFrame, keys: Sequence[str],
                    frames: Sequence[tuple[str, int, Callable[[], Column]]],
                    block_rows: int = DEFAULT_BLOCK_ROWS, pos: str = POS) -> DataFrame:
    """Evaluate trailing row frames over rows numbered by ``row_positions``.

    ``frames`` holds ``(output name, preceding rows, aggregate factory)``; the
    frame of a row is that row and up to ``preceding`` rows before it within
    its key.
    """
    keys = list(keys)
    halo = max(p for _, p, _ in frames)
    if block_rows <= halo:
        raise ValueError("block_rows must exceed the longest frame")
    block = F.floor(F.col(pos) / F.lit(block_rows)).cast("long")
    own = F.struct(block.alias(_BLOCK), F.lit(False).alias(_CONTEXT))
    copy = F.struct((block + F.lit(1)).alias(_BLOCK), F.lit(True).alias(_CONTEXT))
    # A row in the last ``halo`` positions of its block is emitted twice: as
    # itself and as read-only context for the next block.
    in_tail = (F.col(pos) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    placed = positioned.withColumn(
        "_place", F.explode(F.when(in_tail, F.array(own, copy)).otherwise(F.array(own))))
    placed = placed.withColumns({_BLOCK: F.col("_place." + _BLOCK),
                                 _CONTEXT: F.col("_place." + _CONTEXT)}).drop("_place")
    ordered = Window.partitionBy(*keys, _BLOCK).orderBy(pos)
    evaluated = placed.withColumns({
        out: agg().over(ordered.rowsBetween(-preceding, 0))
        for out, preceding, agg in frames})
    return evaluated.where(~F.col(_CONTEXT)).drop(_BLOCK, _CONTEXT)


def station_day_positions(df: DataFrame, keys: Sequence[str] = ("station_id",),
                          day: str = "date", order_id: str = "obs_id") -> DataFrame:
    """``row_positions`` by day then id: one offset row per station and day."""
    return row_positions(df, keys, day, [order_id])


def long_keys(df: DataFrame, keys: Sequence[str], rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The keys with more than ``rows`` rows, at most ``MOST_LONG_KEYS``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows)
    return counts.orderBy(F.desc("_n"), *keys).limit(MOST_LONG_KEYS).select(*keys)


def station_frames(df: DataFrame, keys: Sequence[str],
                   frames: Sequence[tuple[str, int, Callable[[], Column]]],
                   block_rows: int = DEFAULT_BLOCK_ROWS, day: str = "date",
                   order_id: str = "obs_id") -> DataFrame:
    """``trailing_frames`` of each station's rows, ordered by day then id.

    Rows without a station or day belong to no series and are left out.
    """
    keys = list(keys)
    dated = df.dropna(subset=[*keys, day])
    long = F.broadcast(long_keys(dated, keys, block_rows))
    ordered = Window.partitionBy(*keys).orderBy(day, order_id)
    whole = dated.join(long, keys, "left_anti").withColumns({
        out: agg().over(ordered.rowsBetween(-preceding, 0)) for out, preceding, agg in frames})
    positioned = station_day_positions(dated.join(long, keys, "left_semi"), keys, day, order_id)
    return whole.unionByName(trailing_frames(positioned, keys, frames, block_rows).drop(POS))
