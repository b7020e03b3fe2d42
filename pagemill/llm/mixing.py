"""Mixing sources to target weights by capped water-filling.

A budget is shared among sources in proportion to their weights; a source
whose share would repeat it more than ``max_epochs`` times is held there and
its excess goes to the others, until no share is above its limit.  Documents
are then taken a whole number of times plus a seeded part of one more pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemill.session import stage

#: Hash ranges a source is cut into, so that only the range holding its cut is sorted.
RANGES = 4096
#: Source tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 100_000


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, weight, source_size) with each one's ``target``.

    Every round holds the sources whose share of what is left exceeds
    ``max_epochs`` times their size.  Only totals reach the driver.  A null,
    zero or negative weight gets target 0; if all sources are held, the
    budget is not reached."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    state = stage(sources.select("source", "source_size", weight.alias("weight"), cap.alias("cap")))
    level, held = 0.0, -1
    while True:
        # A source is held once level * weight reaches its cap; the level only rises, so none is released.
        over = F.col("weight") * F.lit(level) >= F.col("cap")
        n, taken, free = state.agg(
            F.count_if(over), F.sum(F.when(over & (F.col("weight") > 0), F.col("cap"))),
            F.sum(F.when(~over, F.col("weight")))).first()
        if n == held or not free:
            break
        held, level = n, max(0.0, budget - (taken or 0.0)) / free
    return state.select("source", "source_size", F.when(F.col("weight") > 0, F.least(
        F.col("weight") * F.lit(level), F.col("cap"))).otherwise(0.0).alias("target"))


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def plan_mix(docs: DataFrame, weights: DataFrame, size: Column, budget_share: float, max_epochs: float = 2.0,
             seed: int = 7, key: str = "doc_id", source: str = "source") -> DataFrame:
    """One row per source: how often its documents are taken.

    ``weights`` has ``source`` and ``weight``.  The plan's columns are
    ``source``, ``source_size``, ``target``, ``passes`` (whole repetitions),
    ``cut`` and ``rest``: documents whose seeded hash is below ``cut`` are
    taken once more, and the one at ``cut`` gives ``rest`` of its words, so
    the words taken add up to the target."""
    narrow = stage(docs.select(F.col(source).alias("source"), size.cast("long").alias("size"),
                               draw(key, seed).alias("draw")))
    spread = F.shiftright("draw", 52) + RANGES // 2
    ranges = narrow.groupBy("source", spread.alias("part")).agg(F.sum("size").alias("size"))
    ranges = stage(ranges)
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    weighted = (sizes.alias("s").join(weights.select(F.col("source").alias("_source"), "weight"),
                                      _same(F.col("source"), F.col("_source")), "left").drop("_source"))
    targets = stage(fill_targets(weighted, total * budget_share, max_epochs)
                    .withColumn("passes", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))),
                                                     F.lit(0)))
                    .withColumn("need", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))

    def reached(order: str) -> Column:
        return F.sum("size").over(Window.partitionBy("source").orderBy(order)
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    need = targets.select(F.col("source").alias("_source"), "need")
    cut_range = (ranges.withColumn("before", reached("part") - F.col("size"))
                 .join(need, _same(F.col("source"), F.col("_source")))
                 .where((F.col("before") < F.col("need")) & (F.col("need") <= F.col("before") + F.col("size")))
                 .select("_source", "part", (F.col("need") - F.col("before")).alias("need")))
    cuts = (narrow.withColumn("_part", spread)
            .join(F.broadcast(cut_range) if targets.count() <= BROADCAST_SOURCES else cut_range,
                  _same(F.col("source"), F.col("_source")) & (F.col("_part") == F.col("part")))
            .withColumn("before", reached("draw") - F.col("size"))
            .where((F.col("before") < F.col("need")) & (F.col("need") <= F.col("before") + F.col("size")))
            .groupBy(F.col("source").alias("_source"))
            .agg(F.min("draw").alias("cut"), F.min_by(F.col("need") - F.col("before"), "draw").alias("rest")))
    return stage(targets.join(cuts, _same(F.col("source"), F.col("_source")), "left")
                 .select("source", "source_size", "target", "passes", "cut", F.coalesce("rest", F.lit(0)).alias("rest")))


def draw(key: str, seed: int) -> Column:
    """The seeded place of a row in its source; equal keys share it."""
    return F.xxhash64(F.lit(seed), F.col(key))


def mix_sources(docs: DataFrame, weights: DataFrame, size: Column, budget_share: float, max_epochs: float = 2.0,
                seed: int = 7, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` (whole
    repetitions) and ``taken`` (words taken, a part copy included).

    Columns of these names are replaced.  A null source is a source of its
    own.  An empty document is taken but adds nothing.  Rows that share a key
    share their fate, so a repeated row at the cut can exceed the target by
    its size.  Reruns with one seed agree."""
    plan = plan_mix(docs, weights, size, budget_share, max_epochs, seed, key, source)
    side = plan.select(F.col("source").alias("_source"), *[F.col(c).alias(f"_{c}") for c in plan.columns[1:]])
    side = F.broadcast(side) if plan.count() <= BROADCAST_SOURCES else side
    place, cut = draw(key, seed), F.col("_cut")
    extra = F.when(place < cut, F.col("size")).when(place == cut, F.least("size", "_rest")).otherwise(0)
    return (docs.withColumn("size", size.cast("long"))
            .join(side, _same(F.col(source), F.col("_source")), "left")
            .withColumns({"source_size": F.col("_source_size"), "target": F.col("_target"),
                          "copies": F.col("_passes") + F.when(place < cut, 1).when(
                              (place == cut) & (2 * F.col("_rest") > F.col("size")), 1).otherwise(0),
                          "taken": F.col("_passes") * F.col("size") + extra})
            .drop("_source", "_source_size", "_target", "_passes", "_cut", "_rest"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for every whole copy the mix takes of a document; the copy at
    a source's cut is taken whole if more than half of it is due."""
    return (mixed.where(F.col("copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_copy"))
