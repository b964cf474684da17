"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document's expected copies are its share of
that target: alike for all words of the source, or in proportion to a weight of its own.
What a document cannot take beyond the most copies allowed goes to the others by weight.
It gets the whole part for certain. For the remaining part, documents are ranked by random
odds over the odds of that part and taken in this order until the target is reached: a
sample without replacement, of fixed size in words, in which likelier documents come first.

The random numbers are hashes of ids and texts, so reruns agree. A source's total differs
from its target by at most half the document at the border. A null text has no words, and a
null or negative weight counts as 0. Null is a source of its own. Rows with equal id and
text are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import materialised
from quarry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
SHARE = 1.5  # of all words that the mix holds
MOST = 2.0  # copies of a document
# Documents in a step of the running totals, about; the step at the border is ranked in one task.
STEP_ROWS = 2_000
# Rows that a table of sources may have to be sent to every executor.
SMALL_ROWS = 100_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``sizes(source, source_size, ...)``, one row per source, with ``target``. What a
    source cannot take beyond ``most`` times its size goes to the others by weight: all
    sources that are not full get the same number of words per weight."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*map(F.lit, WEIGHTS))
    levels = (
        sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
        .withColumn("room", most * F.col("source_size"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        .withColumn("sharers", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        # Words per weight if only the sources with less room than this one were full.
        .withColumn("level", F.col("left") / F.col("sharers"))
    )
    holds = F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))
    level = F.coalesce(F.max(holds).over(everything) * F.col("weight"), F.col("room"))
    return levels.withColumn("target", F.least("room", level)).drop("weight", "room", "left", "sharers", "level")


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    renamed = right.withColumnRenamed("source", "_source")
    if right.count() <= SMALL_ROWS:
        renamed = F.broadcast(renamed)
    return left.join(renamed, left["source"].eqNullSafe(renamed["_source"])).drop("_source")


def _with_levels(docs: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with ``_level``: the copies that one unit of weight asks for, so that the
    expected copies of a source add up to its target. Each round takes documents out that
    have reached ``most`` and shares the rest of the target anew."""
    level = F.when(F.col("_open") > 0, (F.col("target") - most * F.col("_full")) / F.col("_open")).otherwise(F.col("_level"))
    start = targets.withColumns({"_full": F.lit(0.0), "_open": F.col("_weighed"), "_level": F.lit(0.0)})
    levels = materialised(start.withColumn("_level", level).select("source", "source_size", "target", "_full", "_level"))
    while True:
        full = F.col("_level") * F.col("_weight") >= most
        shares = _same_source(docs, levels.select("source", "_level")).groupBy("source").agg(
            F.sum(F.when(full, F.col("size")).otherwise(0)).cast("double").alias("_now"),
            F.sum(F.when(~full, F.col("size") * F.col("_weight"))).alias("_open"),
        )
        changed = materialised(_same_source(levels, shares).withColumn("_more", F.col("_now") > F.col("_full")).withColumn("_full", F.col("_now")))
        levels = changed.withColumn("_level", F.when(F.col("_more"), level).otherwise(F.col("_level"))).drop("_now", "_open", "_more")
        if changed.where("_more").isEmpty():
            return levels.drop("_full")


def _with_rank(docs: DataFrame, most: float) -> DataFrame:
    """Certain copies and, for the remaining part, the place in the drawing order as a
    number between 0 and 1."""
    expected = F.least(F.lit(most), F.col("_level") * F.col("_weight"))
    part, odds = F.col("_expected") - F.col("_certain"), F.col("_chance") / (1 - F.col("_chance"))
    return (
        docs.withColumn("_expected", F.coalesce(expected, F.lit(0.0)))
        .withColumn("_certain", F.floor(F.col("_expected") + 1e-9))
        .withColumn("_odds", F.when((part > 1e-9) & (F.col("size") > 0), odds * (1 - part) / part))
        .withColumn("_rank", F.col("_odds") / (1 + F.col("_odds")))
    )


def mix_documents(docs: DataFrame, weight: Column | None = None, share: float = SHARE, most: float = MOST, seed: int = 1) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with ``size`` in words, ``source_size``,
    ``target`` and ``copies``, the times that the mix takes the document; columns of these
    names are replaced. ``weight`` favours documents within their source."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    # Packed, so that no column of the input meets one that is made here.
    sized = docs.select(
        F.struct(*kept).alias("_row"), "source", word_count().alias("size"),
        ((chance.cast("double") + 0.5) / float(1 << 52)).alias("_chance"),
        (F.lit(1.0) if weight is None else F.coalesce(F.greatest(weight.cast("double"), F.lit(0.0)), F.lit(0.0))).alias("_weight"),
    )
    light = materialised(sized.select("source", "size", "_chance", "_weight"))
    sizes = light.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("_weight")).alias("_weighed")
    )
    targets = _with_levels(light, materialised(source_targets(sizes, share, most)), most)
    steps = -(-light.count() // STEP_ROWS)
    ranked = _with_rank(_same_source(light, targets), most).withColumn("_step", F.floor(F.col("_rank") * steps))
    by_step = Window.partitionBy("source").orderBy(F.col("_step").asc_nulls_first())
    totals = (
        ranked.groupBy("source", "_step")
        .agg(F.sum(F.col("_certain") * F.col("size")).alias("certain"), F.first("target").alias("goal"),
             F.sum(F.when(F.col("_rank").isNotNull(), F.col("size")).otherwise(0)).alias("drawn"))
        .withColumn("rest", F.col("goal") - F.sum("certain").over(Window.partitionBy("source")))
        .withColumn("until", F.sum("drawn").over(by_step))
        .where("_step IS NOT NULL AND until >= rest AND until - drawn < rest")
        .select("source", F.col("_step").alias("_border"), "rest", (F.col("until") - F.col("drawn")).alias("before"))
    )
    border = _same_source(ranked.select("source", "size", "_rank", "_step"), totals).where("_step = _border")
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("_rank"))
    last = border.withColumn("half", F.col("before") + so_far - F.col("size") / 2).groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("half") <= F.col("rest"), F.col("_rank"))), F.first("_border") / steps).alias("_last")
    )
    full = targets.join(last.withColumnRenamed("source", "_named"), F.col("source").eqNullSafe(F.col("_named")), "left").drop("_named")
    reached = F.coalesce(F.col("_last"), F.when(F.col("target") > 0, 1.0).otherwise(-1.0))
    taken = F.col("_certain") + F.coalesce((F.col("_rank") <= reached).cast("long"), F.lit(0))
    mixed = _with_rank(_same_source(sized, materialised(full)), most).withColumn("copies", taken)
    return mixed.select("_row.*", "size", "source_size", "target", "copies")


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_documents(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
