"""Mix sources to target weights, with exact quotas in every output shard.

Each source gets a target number of words from its weight. Its documents are
dealt into blocks of about equal size; a source's quota is the number of blocks
that make up its target, a source that repeats running through its blocks more
than once. A splitting tree hands the quotas to the output shards: every node
halves its shards and draws, without replacement, how many blocks of each
source fall to either half, which is a multivariate hypergeometric draw. The
leaves hold exact numbers of blocks, so each shard then takes the next blocks
of every source's permuted order and shuffles its documents by itself.

All draws come from hashes of the seed: a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.words import saved

#: Blocks that a shard holds on average. More make shards more alike.
BLOCKS_A_SHARD = 128
#: Documents that a block holds on average at least, so that a source's last block can be cut close to its target.
DOCUMENTS_A_BLOCK = 32
#: How often shorter documents fill what is left of a target.
FILLS = 3


def source_targets(sources: DataFrame, budget: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to rows (source, weight, source_size), one for each source.

    Targets share ``budget`` times all words by weight. None exceeds
    ``most_repeats`` times its source's words; what it can't take is shared by
    weight among the others until none is above. A source without words or
    without a weight above 0 gets 0.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(F.col("_weight") > 0, F.col("source_size") * F.lit(float(most_repeats))).otherwise(0.0)
    # Sources that the least weight fills come first; the first one left unfilled sets the share of all after it.
    order = Window.orderBy(F.try_divide("_cap", "_weight").asc_nulls_first(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(float(budget)) * F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = F.first(F.when((F.col("_weight") > 0) & (F.col("_share") * F.col("_weight") <= F.col("_cap")), F.col("_share")), ignorenulls=True)
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_share", F.try_divide(left, weight_left))
        .withColumn("_level", level.over(every))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))))
        .drop("_weight", "_cap", "_share", "_level")
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal the blocks of rows (source_no, quota) among shards: rows (source_no, shard, n), n above 0.

    Shards hold equal numbers of blocks, give or take one. A node of the tree is
    one row: its shards ``low`` to below ``high``, its ``n`` blocks, of which
    ``start`` lie before it, and the ``parts`` that each source has in them. All
    nodes of a level are split side by side.
    """
    seed, shards = int(seed), int(shards)
    parts = F.array_sort(F.collect_list(F.struct(F.col("source_no").cast("int").alias("source_no"), F.col("quota").cast("long").alias("n"))))
    root = quotas.where("quota > 0").agg(parts.alias("parts"), F.coalesce(F.sum("quota"), F.lit(0)).cast("long").alias("every"))
    nodes = root.selectExpr("0 as low", f"{shards} as high", "every", "0L as start", "every as n", "parts")
    # A block goes left with the chance that the places left there have among all that are left.
    chance = f"shiftrightunsigned(xxhash64({seed}, low, high, p.source_no, i), 11) / {float(1 << 53)}D"
    goes_left = f"if({chance} * (b.n - i + 1) < b.room - taken, taken + 1, taken)"
    drawn = f"aggregate(sequence(1L, p.n), 0L, (taken, i) -> {goes_left})"
    # b: places and left places that the sources before this one have not used.
    step = f"""transform(array(struct(s.n as n, s.room as room)), b -> transform(array({drawn}), k ->
        struct(b.n - p.n as n, b.room - k as room, concat(s.sides, array(k)) as sides))[0])[0]"""
    to_left = f"aggregate(parts, struct(n, room, cast(array() as array<bigint>) as sides), (s, p) -> {step}).sides"
    some = "filter(zip_with(parts, to_left, (p, k) -> struct(p.source_no, {} as n)), p -> p.n > 0)"
    for _ in range(max(shards - 1, 0).bit_length()):
        split = (
            nodes.withColumn("middle", F.expr("if(high - low > 1, int((low + high) div 2), high)"))
            .withColumn("room", F.expr(f"every * middle div {shards} - start"))
            .withColumn("to_left", F.expr(f"if(high - low > 1, {to_left}, parts.n)"))
        )
        left = f"struct(low, middle as high, every, start, room as n, {some.format('k')} as parts)"
        right = f"struct(middle as low, high, every, start + room as start, n - room as n, {some.format('p.n - k')} as parts)"
        nodes = split.select(F.expr(f"inline(array({left}, {right}))")).where("n > 0")
    return nodes.select(F.col("low").alias("shard"), F.expr("inline(parts)")).select("source_no", "shard", "n")


def _dealt_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Where each block goes: ``places`` (copy, shard), and ``part``, the words that its last copy has room for if not for all."""
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = (
        blocks.withColumn("at", F.row_number().over(order) - 1)
        .withColumn("of", F.count("*").over(Window.partitionBy("source_no")))
        .withColumn("before", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
        .withColumn("passes", F.floor(F.col("target") / F.col("source_size")))
        .withColumn("room", F.col("target") - F.col("passes") * F.col("source_size") - F.col("before"))
        .withColumn("copies", F.col("passes") + F.when(F.col("room") > 0, 1).otherwise(0))
    )
    blocks = saved(blocks, "mix-blocks")
    quotas = split_quotas(blocks.groupBy("source_no").agg(F.sum("copies").alias("quota")), shards, seed)
    up_to = F.sum("n").over(Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    slots = quotas.withColumn("up_to", up_to).select("source_no", "shard", F.explode(F.expr("sequence(up_to - n, up_to - 1)")).alias("turn"))
    turns = blocks.where("copies > 0").withColumn("copy", F.explode(F.expr("sequence(0, int(copies) - 1)"))).withColumn("turn", F.expr("copy * of + at"))
    placed = turns.join(slots, ["source_no", "turn"])
    part = F.max(F.when((F.col("copy") == F.col("passes")) & (F.col("room") < F.col("words")), F.col("room")))
    return placed.groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("places"), part.alias("part"))


def _fill(rows: DataFrame) -> DataFrame:
    """Drop the last copy of the documents that the last, partly used block of a source has no room for.

    Documents are taken in permuted order until one does not fit. Those short
    enough for what is left follow in the same way, a few times over, and at
    last the one document that brings the source closest to its target.
    """
    of_source = Window.partitionBy("source_no")
    order = of_source.orderBy("draw", "words")
    rows = rows.withColumns({"_taken": F.lit(False), "_left": F.col("part"), "_n": F.row_number().over(order)})
    for _ in range(FILLS):
        fits = ~F.col("_taken") & (F.col("words") <= F.col("_left"))
        up_to = F.sum(F.when(fits, F.col("words"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn("_taken", F.col("_taken") | (fits & (up_to <= F.col("_left"))))
        rows = rows.withColumn("_left", F.col("part") - F.coalesce(F.sum(F.when(F.col("_taken"), F.col("words"))).over(of_source), F.lit(0)))
    off = F.abs(F.col("words") - F.col("_left"))
    closest = F.min(F.when(~F.col("_taken") & (off < F.col("_left")), F.struct(off.alias("off"), "_n"))).over(of_source)
    last = F.coalesce(F.col("_n") == F.col("_closest._n"), F.lit(False))
    fewer = F.expr("slice(places, 1, size(places) - 1)")
    return (
        rows.withColumn("_closest", closest)
        .withColumn("places", F.when(F.col("_taken") | last, F.col("places")).otherwise(fewer))
        .drop("_taken", "_left", "_n", "_closest")
    )


def mix_sources(
    df: DataFrame, weights: DataFrame, key: str, source: str, words: str,
    budget: float = 1.5, most_repeats: float = 2.0, shards: int = 16, seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``places`` to every row: the shards that its copies go to.

    ``df`` should hold little more than ``key``, ``source`` and ``words``, as its
    rows are shuffled; ``lay_out`` brings the texts. ``weights`` has one row
    (source, weight) for each source, null being a source like any other; there
    may be thousands of sources, not millions. A source's copies hold its target
    of words, but for the gap that no single document fills better. Rows of equal
    key may get different places. Rows without words (null, 0) get none.
    Columns already named like the results are replaced; an empty table stays empty.
    """
    df = df.drop("source_size", "target", "places")
    number = F.greatest(F.coalesce(F.col(words).cast("long"), F.lit(0)), F.lit(0))
    rows = saved(df.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), F.col(key)).alias("draw"), F.col(source).alias("source"), number.alias("words")), "mix-rows")

    sizes = rows.groupBy("source").agg(F.sum("words").alias("source_size"), F.count_if(F.col("words") > 0).alias("documents")).alias("s")
    given = weights.select("source", "weight").alias("w")
    known = sizes.join(given, F.expr("s.source <=> w.source"), "left").select("s.source", "source_size", "documents", "weight")
    # One row for each source.
    total = F.sum("target").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    even = F.try_divide(F.col("source_size") * F.lit(shards * BLOCKS_A_SHARD), total)
    in_blocks = F.greatest(F.lit(1), F.ceil(F.least(even, F.col("documents") / DOCUMENTS_A_BLOCK))).cast("long")
    targets = source_targets(known, budget, most_repeats).withColumn("blocks", in_blocks)
    targets = saved(targets.withColumn("source_no", F.row_number().over(Window.orderBy("source"))).drop("weight", "documents"), "mix-sources").alias("t")

    dealt = rows.alias("r").join(targets, F.expr("r.source <=> t.source")).drop("source")
    dealt = dealt.withColumn("block", F.when(F.col("words") > 0, F.pmod(F.xxhash64(F.lit(seed), "draw"), F.col("blocks"))))
    blocks = dealt.where("block is not null").groupBy("source_no", "block", "source_size", "target").agg(F.sum("words").alias("words"))
    places = saved(_dealt_blocks(blocks, shards, seed), "mix-places")

    found = dealt.join(places, ["source_no", "block"], "left")
    found = found.where("part is null").unionByName(_fill(found.where("part is not null")))
    none = F.expr("cast(array() as array<struct<copy: int, shard: int>>)")
    return found.select("row.*", "source_size", "target", F.coalesce("places", none).alias("places"))


def lay_out(df: DataFrame, mix: DataFrame, key: str, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``df``, once for each place that ``mix`` gives its key, with their ``shard``.

    Each shard is one partition, in an order that the seed determines. ``key`` must be unique.
    """
    placed = mix.select(key, F.explode("places").alias("place")).select(key, "place.shard", "place.copy")
    joined = df.drop("shard", "copy").join(placed, key)
    return joined.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), F.col(key), "copy")).drop("copy")
