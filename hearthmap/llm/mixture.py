"""Mixing text sources to target weights.

The words of each source form one long row, packed into blocks of fixed
length. The mix is a row of slots, dealt into shards. Each shard draws how many
slots each source gets from a multinomial distribution; sources that got more
than their due over all shards pass the excess on to those that got less. The
slots of a source take its blocks in pseudorandom order, so no block is taken
again before all others were taken as often. All choices are hashes of a seed:
a rerun gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: A word with the white space after it; a text's first word also has that before it.
SPACED_WORD = rf"(?:\A[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"

#: Weights of the sources in alphabetical order, repeating.
WEIGHTS = (5, 2, 1)

#: Times that a source's words may be taken at most.
MOST_REPEATS = 3

#: Words in a block. Targets are met to half a block per source.
BLOCK_WORDS = 64

#: Rounds of the index permutation.
ROUNDS = 20

#: Cells of the table that turns a number into the interval that holds it.
CELLS = 1024


@dataclass(frozen=True)
class Mixture:
    """``documents``: the input with ``size``, ``source_size``, ``target``, ``taken_source``
    (a number for its source) and ``start`` (its first word's place in the source).

    ``slots``: ``shard``, ``taken_source`` and ``block`` of each slot of the mix.
    """

    documents: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self, text: bool = True) -> DataFrame:
        """Each document cut at block borders: ``block``, ``part_start`` (in the block), ``n_words`` and the words.

        Words keep the white space around them, so a document's pieces in order
        make up its text exactly.
        """
        b, size, start = self.block_words, F.col("size"), F.col("start")
        whole = self.documents.where("size > 0")
        if text:
            whole = whole.withColumn("_words", F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)))
        first, last = F.expr(f"start div {b}"), F.expr(f"(start + size - 1) div {b}")

        def piece(block: Column) -> Column:
            low, high = F.greatest(block * b, start), F.least((block + 1) * b, start + size)
            parts = [block.alias("block"), (low - block * b).alias("part_start"), (high - low).alias("n_words")]
            if text:
                words = F.slice("_words", (low - start + 1).cast("int"), (high - low).cast("int"))
                parts.append(F.array_join(words, "").alias("words"))
            return F.struct(*parts)

        cut = whole.withColumn("_piece", F.explode(F.transform(F.sequence(first, last), piece)))
        return cut.select("doc_id", "source", "taken_source", "start", "size", "_piece.*")

    def texts(self) -> DataFrame:
        """The mix itself: the text of each slot, in one row per document that it is made of.

        Texts keep their line breaks and indentation. Nothing is put between the
        documents of a slot.
        """
        # Spark takes both sides for small, as it counts the rows that explode makes as one; neither fits a broadcast
        return self.slots.hint("merge").join(self.pieces(), ["taken_source", "block"]).select(
            "shard", "slot", "part_start", "source", "doc_id", F.col("words").alias("text"), "n_words"
        )

    def taken(self) -> DataFrame:
        """``documents`` (without text) with ``taken``: the words the mix takes, repeats counted."""
        uses = self.slots.groupBy("taken_source", "block").agg(F.count("*").alias("uses"))
        pieces = self.pieces(text=False).hint("merge").join(uses, ["taken_source", "block"])
        taken = pieces.groupBy("taken_source", "start").agg(F.sum(F.col("uses") * F.col("n_words")).alias("taken"))
        # places in a source are unique but for empty documents, which stand where the next one starts
        found = self.documents.drop("text").join(taken, ["taken_source", "start"], "left")
        return found.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mixture:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``) to as many words as they hold.

    Sources in order of their names, NULL last, weigh ``weights``, repeating.
    Targets share all words by weight, but stop at ``most_repeats`` times a
    source's size; the excess goes to the others by weight. Words are parted by
    ASCII white space. A NULL or empty text has none and is never taken.
    Repeated rows count as documents of their own. Columns named as those of
    ``Mixture.documents`` are replaced.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    count = docs.count()
    # as many buckets as documents in a bucket, so that neither grows large
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(isqrt(count) + 1)).alias("bucket")
    buckets = sized.groupBy("source", bucket).agg(F.sum("size").alias("bucket_size")).checkpoint()
    sources = _targets(buckets, weights, most_repeats, block_words).checkpoint()

    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
    starts = starts.withColumnRenamed("source", "_source").drop("bucket_size").withColumnRenamed("bucket", "_bucket")
    within = Window.partitionBy("source", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("bucket", bucket)
        .withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
        .withColumn("start", F.col("start") + F.col("bucket_start"))
        .drop("_source", "_bucket", "bucket", "bucket_start")
    )
    totals = sources.select(F.col("source").alias("_source"), "source_size", "target", "taken_source")
    documents = placed.join(totals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    slots = _slots(spark, sources, seed)
    return Mixture(documents, slots, block_words)


def _targets(buckets: DataFrame, weights: tuple[int, ...], most_repeats: int, block_words: int) -> DataFrame:
    """One row per source: its size, target, blocks and slots.

    The windows without a partition run over one row per source.
    """
    sizes = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = sizes.withColumn("taken_source", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), F.col("taken_source") % len(weights) + 1)
    )
    # A source is full at a level of words per unit of weight. With the sources that fill up first
    # taken as full, the rest share what is left; the largest such level is the one that holds.
    most = F.col("source_size") * most_repeats
    filling = Window.orderBy(most / F.col("weight"), "taken_source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = sizes.withColumn("level", left / weight_left)
    blocks = F.ceil(F.col("source_size") / block_words)
    due = F.round(F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))).cast("long")
    return (
        levels.withColumn("target", F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .withColumn("blocks", blocks)
        .withColumn("due", F.least(due, F.col("blocks") * most_repeats))
        .drop("level", "weight")
    )


def _slots(spark, sources: DataFrame, seed: int) -> DataFrame:
    total = sources.agg(F.sum("due")).first()[0] or 0
    shard_slots = max(1024, isqrt(total))
    drawn = spark.range(total).select(
        F.expr(f"id div {shard_slots}").alias("shard"), F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, total))).alias("value")
    )
    shares = _intervals(sources.select("taken_source", "due"), "due", total)
    counts = _within(drawn, shares, total).groupBy("shard", "taken_source").agg(F.count("*").alias("n")).checkpoint()

    # the places of each shard's slots among all that its source drew
    earlier = Window.partitionBy("taken_source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    got = counts.groupBy("taken_source").agg(F.sum("n").alias("got"))
    balance = sources.join(got, "taken_source", "left").select(
        "taken_source", "due", "blocks", F.coalesce("got", F.lit(0)).alias("got")
    )
    balance = balance.withColumn("over", F.greatest(F.col("got") - F.col("due"), F.lit(0)))
    balance = balance.withColumn("under", F.greatest(F.col("due") - F.col("got"), F.lit(0))).checkpoint()
    passed_on = balance.agg(F.sum("over")).first()[0] or 0
    excess = _intervals(balance, "over", passed_on).select("taken_source", F.col("low").alias("over_low")).distinct()
    places = (
        counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        # each count becomes many slots, so the few counts are first dealt to as many tasks as a shuffle has
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "taken_source")
        .withColumn("place", F.explode(F.expr("sequence(first, first + n - 1)")))
        .join(F.broadcast(balance.select("taken_source", "due", "blocks")), "taken_source")
    )
    kept = places.where("place < due").select("shard", "taken_source", "place", "blocks")
    moved = places.where("place >= due").join(F.broadcast(excess), "taken_source")
    moved = moved.select("shard", (F.col("over_low") + F.col("place") - F.col("due")).alias("value"))
    short = _intervals(balance, "under", passed_on)
    moved = _within(moved, short, passed_on).join(F.broadcast(balance.select("taken_source", "blocks", "got")), "taken_source")
    moved = moved.select("shard", "taken_source", (F.col("got") + F.col("value") - F.col("low")).alias("place"), "blocks")

    turn = F.expr("place div blocks")
    key = F.xxhash64("taken_source", turn, F.lit(seed))
    block = _permuted(F.col("place") % F.col("blocks"), F.col("blocks"), key)
    slot = F.xxhash64("taken_source", "place", F.lit(seed)).alias("slot")
    return kept.union(moved).select("shard", slot, "taken_source", block.alias("block"))


def _intervals(rows: DataFrame, width: str, total: int) -> DataFrame:
    """Lay ``taken_source`` side by side in ``[0, total)``, one row per cell that each touches."""
    step = total // CELLS + 1
    high = F.sum(width).over(Window.orderBy("taken_source"))
    laid = rows.withColumn("high", high).withColumn("low", F.col("high") - F.col(width)).where("high > low")
    cells = F.explode(F.sequence(F.expr(f"low div {step}"), F.expr(f"(high - 1) div {step}")))
    return laid.select("taken_source", "low", "high", cells.alias("cell"))


def _within(rows: DataFrame, intervals: DataFrame, total: int) -> DataFrame:
    """``rows`` with the interval that holds their ``value``.

    There are few intervals, and often more ``rows`` than Spark expects, so the
    intervals are named as the side to broadcast.
    """
    celled = rows.withColumn("cell", F.expr(f"value div {total // CELLS + 1}"))
    return celled.join(F.broadcast(intervals), "cell").where("value >= low and value < high").drop("cell", "high")


def _permuted(index: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of ``[0, n)``, applied to ``index``.

    In each round every number has a partner, and a hash that both share decides
    whether they change places (a swap-or-not shuffle).
    """

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.xxhash64(turn, key) % n - x, n)
        return F.when(F.xxhash64(turn, key, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)
