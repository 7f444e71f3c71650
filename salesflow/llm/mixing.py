"""Interleave sources by target weight with proportionate-fair scheduling.

Each source's rows are cut into blocks of equal text volume.  A source with
the share w of all slots may place its block k from slot k/w on and must
have placed it before slot (k+1)/w; of the blocks that may be placed, the
one due first comes next.  One slot after the other is filled that way, and
every source stays less than one block from its exact share at all times.

Which block gets which slot is worked out for all slots together.  Blocks
due early never give way to blocks due late, so the slots that the early
half takes follow from release times alone: one for each block released so
far, unless slots went by while none was waiting.  The late half gets the
slots left over.  Both halves are then halved again in the same way, until
all blocks of a part are due together and take its slots in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.common import stored

# Shares are whole numbers out of about this many, so that windows are exact.
_PARTS = 10**18
_LEAST_PARTS = 10**6
# Halvings between two writes of the schedule, which keep its plan short.
_HALVINGS = 6


def tempered_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """``source, weight`` from each source's text volume, with small sources raised.

    A null source is named ``""``.
    """
    volume = F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1)
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    return docs.groupBy(source).agg(F.pow(volume, F.lit(power)).alias("weight"))


def block_windows(blocks: DataFrame, weights: DataFrame) -> DataFrame:
    """``source, block, release, deadline``: the slots that each block may take.

    ``blocks`` has ``source`` and ``block``, numbered from 0 within each
    source; ``weights`` has one positive ``weight`` for each ``source``.  A
    share below 1e-12 counts as that much.
    """
    weights = stored(weights.select("source", F.col("weight").cast("double").alias("weight")), "source-weights")
    if not blocks.join(weights.filter("weight > 0"), "source", "left_anti").isEmpty():
        raise ValueError("every source needs a positive target weight")
    sum_of_weights = weights.agg(F.sum("weight")).first()[0]
    parts = F.greatest(F.round(F.col("weight") / F.lit(sum_of_weights) * _PARTS), F.lit(_LEAST_PARTS))
    shares = weights.select("source", parts.cast("decimal(19,0)").alias("parts"))
    total = F.lit(shares.agg(F.sum("parts")).first()[0]).cast("decimal(27,0)")
    shares = shares.withColumn("total", total)
    return blocks.join(shares, "source").select(
        "source",
        F.col("block").cast("long").alias("block"),
        F.expr("cast(block as decimal(10,0)) * total div parts").alias("release"),
        F.expr("(cast(block + 1 as decimal(10,0)) * total - 1) div parts + 1").alias("deadline"),
    )


def _early_slots(through: int) -> Column:
    """How many slots before a row's place early blocks take; with ``through`` 0, its own slot counts too."""
    until = Window.partitionBy("part").orderBy("place").rangeBetween(Window.unboundedPreceding, through - 1)
    missed = F.max(F.when(F.col("early"), F.col("place") - F.col("released"))).over(until)
    return F.least(
        F.count(F.when(F.col("early"), 1)).over(until),
        F.col("place") + through - F.greatest(F.coalesce(missed, F.lit(0)), F.lit(0)),
    )


def _with_early_slots(rows: DataFrame, early: Column) -> DataFrame:
    """``rows`` with the number of early slots before their place and through it."""
    before = Window.partitionBy("part").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("early", early).withColumn("released", F.count(F.when(F.col("early"), 1)).over(before))
    return counted.withColumn("before", _early_slots(0)).withColumn("through", _early_slots(1))


def assign_slots(windows: DataFrame) -> DataFrame:
    """``windows`` with the ``slot`` of each block, earliest deadline first.

    No two blocks share a slot, and a slot stays empty only if no block may
    take it.  The first halvings take all blocks through one task, a few
    numbers for each, so bound their number, as ``mix_sources`` does.
    """
    windows = stored(windows.withColumn("owner", F.struct("source", "block")), "mixing-windows")
    # All slots in use: a block released while others wait moves to the next free one.
    turn = Window.partitionBy(F.lit(0)).orderBy("release", "owner")
    ranked = windows.select(
        "owner",
        "release",
        (F.row_number().over(turn) - 1).cast("long").alias("rank"),
        F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy("deadline")).alias("due"),
    )
    moved = F.max(F.col("release") - F.col("rank")).over(turn.rowsBetween(Window.unboundedPreceding, 0))
    ranked = stored(ranked.withColumn("slot", F.col("rank") + moved), "mixing-slots")
    # Blocks and slots become rows of one table.  The place of a slot is its
    # number within the part; that of a block is the number of slots before its release.
    blocks = _with_early_slots(
        ranked.select(F.lit(0).cast("long").alias("part"), "owner", "due", F.col("release").alias("place")), F.lit(True)
    ).select("part", "owner", "due", F.lit(None).cast("long").alias("slot"), F.col("before").alias("place"))
    slots = ranked.select(F.lit(0).cast("long").alias("part"), "slot", F.col("rank").alias("place"))
    rows = stored(blocks.unionByName(slots, allowMissingColumns=True), "mixing-parts")
    digits = int(ranked.agg(F.max("due")).first()[0] or 0).bit_length()
    for digit in reversed(range(digits)):
        rows = _with_early_slots(rows, F.shiftright("due", digit).bitwiseAND(F.lit(1)) == 0)
        goes_early = F.coalesce("early", F.col("through") > F.col("before"))
        rows = rows.select(
            (F.col("part") * 2 + F.when(goes_early, 0).otherwise(1)).alias("part"),
            "owner",
            "due",
            "slot",
            F.when(goes_early, F.col("before")).otherwise(F.col("place") - F.col("before")).alias("place"),
        )
        if digit % _HALVINGS == 0:
            rows = stored(rows, "mixing-parts")
    turn = Window.partitionBy("part", F.isnull("slot")).orderBy("place", "owner")
    pairs = rows.withColumn("turn", F.row_number().over(turn)).groupBy("part", "turn").agg(
        F.max("owner").alias("owner"), F.max("slot").alias("slot")
    )
    return windows.join(pairs.select("owner", "slot"), "owner").drop("owner")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    block_chars: int = 1 << 18,
    most_blocks: int = 1 << 20,
    rows_per_bucket: int = 500,
) -> DataFrame:
    """Give every row of ``docs`` its place in the mixed sequence.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weights`` has one
    positive ``weight`` for every ``source`` that occurs, where null is
    ``""``.  A source's rows come in an order drawn from a hash of their id,
    so blocks are random samples of it.  A block starts every
    ``block_chars`` code points, or more in a corpus that would have over
    ``most_blocks`` blocks.  A row belongs to the block in which it starts,
    and a row counts one more than its length, so empty and null texts take
    part; repeated rows each have their place.  All rows are placed: once a
    source has run out, its slots go to others or stay empty, and the others
    go on in their proportions.

    Running totals are taken within buckets of a source of about
    ``rows_per_bucket`` rows and then over the buckets' sums, so no task
    holds a whole source.

    Columns: ``doc_id, source, block`` (from 0 within the source),
    ``release`` and ``deadline`` (slots), ``slot``, and ``start`` (the text
    volume of the source before the row).  Order by ``slot, start, doc_id``
    to read the sequence.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    buckets = max(1, docs.count() // rows_per_bucket)
    rows = docs.select(
        "doc_id",
        source.alias("source"),
        F.xxhash64("doc_id").alias("drawn"),
        (F.coalesce(F.char_length("text"), F.lit(0)) + 1).cast("long").alias("volume"),
    ).withColumn("bucket", F.pmod("drawn", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("volume").alias("bucket_volume"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "bucket", F.coalesce(F.sum("bucket_volume").over(before), F.lit(0)).alias("before"), "bucket_volume")
    sums = stored(sums, "source-volumes")
    block_volume = max(block_chars, -(-(sums.agg(F.sum("bucket_volume")).first()[0] or 0) // most_blocks))
    last = F.max(F.col("before") + F.col("bucket_volume") - 1)
    blocks = sums.groupBy("source").agg(last.alias("last")).select(
        "source", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last") / block_volume))).alias("block")
    )
    slots = assign_slots(block_windows(blocks, weights))
    within = (
        Window.partitionBy("source", "bucket")
        .orderBy("drawn", "doc_id", "volume")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        rows.withColumn("inside", F.coalesce(F.sum("volume").over(within), F.lit(0)))
        .join(sums, ["source", "bucket"])
        .withColumn("start", F.col("before") + F.col("inside"))
        .withColumn("block", F.floor(F.col("start") / block_volume).cast("long"))
    )
    return placed.join(slots, ["source", "block"]).select(
        "doc_id", "source", "block", "release", "deadline", "slot", "start"
    )


def write_order(docs: DataFrame, weights: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` sorted into the mixed sequence, with all their columns.

    Written as files, the sequence runs through them in name order.
    """
    places = mix_sources(docs, weights, **options).select(
        F.col("doc_id").alias("placed_id"), F.col("slot").alias("placed_slot"), F.col("start").alias("placed_start")
    )
    return (
        docs.join(places.dropDuplicates(["placed_id"]), F.col("doc_id").eqNullSafe(F.col("placed_id")))
        .sort("placed_slot", "placed_start", "placed_id")
        .select(*docs.columns)
    )
