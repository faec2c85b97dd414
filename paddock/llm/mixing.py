"""Mixing sources to target shares of words.

Targets come from source weights, with no source used more than a given number of times.
Words are handed out in equal blocks by the Sainte-Laguë method: each block goes to the
claim with the highest quotient ``claim / (2 * blocks so far + 1)``. A first round gives
every source its number of blocks, a second splits these over the source's shards. Inside
a shard, documents lie end to end in a seeded order and the blocks are taken from the
front, going round again once every document is used.

Shards are drawn by hash inside a source and grow in number with it, so a source that
holds most of the corpus is sorted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import use_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most_uses: int = 2,
    block_words: int = 64,
    shard_words: int = 1 << 16,
    most_shards: int = 1024,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Sources in code point order, null last,
    weigh ``weights``, repeating. They share ``share`` times all words; a target stops at
    ``most_uses`` times its source's words, and what is over goes to the others by weight.
    ``share`` must be below ``most_uses``.

    Returns a row for each row of ``docs``: ``doc_id``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (the source's) and ``taken``. A document is taken
    ``most_uses`` times at most. Of each shard one document at most is taken in part; its
    first words count. The result depends on ids, sizes, sources and ``seed`` alone.
    """
    if not 0 <= share < most_uses:
        raise ValueError("share must be below most_uses")
    use_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")).checkpoint()

    sources = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_uses)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = (
        apportion(sources.withColumn("seats", blocks.cast("long")), [], "source_number", "target", "seats", "source_blocks")
        .withColumn("shards", F.greatest(F.lit(1), F.least(F.lit(most_shards), F.floor(F.col("source_size") / shard_words))).cast("long"))
        .checkpoint()
    )
    drawn = F.xxhash64("doc_id", F.lit(seed))
    placed = (
        sized.withColumnRenamed("source", "_source")
        .join(sources.withColumnRenamed("source", "_name"), F.col("_source").eqNullSafe(F.col("_name")))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.col("shards")))
        .select("doc_id", "size", "source_size", "target", "source_number", "source_blocks", "shard")
    )
    shards = placed.groupBy("source_number", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks")
    )
    shards = apportion(shards, ["source_number"], "shard", "shard_size", "source_blocks", "blocks").select(
        "source_number", "shard", "shard_size", "blocks"
    )
    line = Window.partitionBy("source_number", "shard").orderBy(drawn, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    words = F.least(F.col("blocks") * block_words, F.col("shard_size") * most_uses)
    rounds = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), words - rounds * F.col("shard_size") - F.col("_before")))
    return (
        placed.withColumn("_before", F.coalesce(F.sum("size").over(line), F.lit(0)))
        .join(shards, ["source_number", "shard"])
        .select("doc_id", "size", "source_size", "target", (rounds * F.col("size") + rest).cast("long").alias("taken"))
    )


def _targets(sources: DataFrame, weights: tuple[int, ...], share: float, most_uses: int) -> DataFrame:
    """Add ``source_number`` and ``target``.

    Sharing out again until no source is above its limit ends with every source at the
    lesser of its limit and its weight times one common level. With the sources in order of
    limit per weight, the level is the highest that results from filling some first ones.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("source_number", F.lit(len(weights))) + 1).cast("int"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_number")
    filled = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(share) * F.sum("source_size").over(everything) - filled) / open_weight
    return (
        sources.withColumn("source_number", number - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * most_uses)
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "source_number", "target")
    )


def apportion(df: DataFrame, group: list[str], key: str, claim: str, seats: str, out: str) -> DataFrame:
    """Share whole ``seats`` by ``claim`` inside each ``group``, by the Sainte-Laguë method.

    ``key`` names the rows of a group and decides between equal quotients. Column ``seats``
    holds the group's number. Quotients are not listed from the first on: with ``n`` rows, a
    divisor that hands out at most all seats and at least all but ``n`` gives each row a
    sure start, and only the few quotients that can still win are ranked, under ``4 n``.
    """
    whole = Window.partitionBy(*group)
    rows, claims = F.count(F.lit(1)).over(whole), F.sum(claim).over(whole)
    portion = F.when(F.col("_claims") > 0, F.col(claim) / F.col("_claims")).otherwise(0.0)
    start = F.floor(portion * F.greatest(F.lit(0.0), F.col(seats) - F.col("_rows") / 2) + 0.5)
    begun = (
        df.withColumn("_rows", rows)
        .withColumn("_claims", claims)
        .withColumn("_start", F.when(F.col(seats) > F.col("_rows") / 2, start).otherwise(0).cast("long"))
        .withColumn("_left", F.col(seats) - F.sum("_start").over(whole))
        .withColumn("_next", F.explode(F.sequence(F.lit(0), F.ceil(portion * 2 * F.col("_rows")).cast("int") + 1)))
        .withColumn("_quotient", F.col(claim) / (2 * (F.col("_start") + F.col("_next")) + 1))
    )
    won = F.row_number().over(whole.orderBy(F.desc("_quotient"), key, "_next")) <= F.col("_left")
    kept = [c for c in df.columns if c not in (*group, key)]
    return (
        begun.withColumn("_won", (won & (F.col(claim) > 0)).cast("long"))
        .groupBy(*group, key)
        .agg(*[F.first(c).alias(c) for c in kept], (F.first("_start") + F.sum("_won")).alias(out))
    )


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes, each with how many of its words to use.

    Adds ``words`` and ``words_taken`` to the columns of ``docs``; a training run reads a
    document's words from the first on, and again from the first once they are used up.
    Settings are those of :func:`mix`. Rows with the same ``doc_id`` take as much as the one of
    them that takes most. Rows without a ``doc_id`` aren't taken.
    """
    shares = mix(docs, **settings).where(F.col("taken") > 0).groupBy("doc_id").agg(F.max("size").alias("_size"), F.max("taken").alias("_taken"))
    taken = docs.join(shares.withColumnRenamed("doc_id", "_id").hint("shuffle_hash"), docs["doc_id"] == F.col("_id"))
    kept = [docs[c] for c in docs.columns if c not in ("words", "words_taken")]
    return taken.select(*kept, F.col("_size").alias("words"), F.col("_taken").alias("words_taken"))
