"""Iterative graph jobs: shared-image groups and the API's own page chain.

Both loops run few rounds, keep every round a distributed join or aggregate,
and cut lineage with ``checkpoint()`` into the session's shared checkpoint
folder so a lost executor recomputes only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions import outcomes
from pagemill.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (the smallest node) of every node of an undirected
    graph given as ``src``, ``dst`` string columns.

    Labels start as the smallest neighbour and only decrease.  In each round
    a node takes the smallest label around it, passes that label on to the
    node its own label names, and then takes the label of its label, so
    whole groups merge at once and long chains need few rounds.  Rounds go on
    until no label changes.  Each is one checkpointed table carrying a
    ``changed`` flag, so the test reads materialised rows only."""
    both = _cut(edges.select("src", "dst")
                .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                .distinct())
    labels = _cut(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("label"))
                  .withColumnRenamed("src", "node"))
    while True:
        spread = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
                  .groupBy("src").agg(F.min("label").alias("near"))
                  .withColumnRenamed("src", "node"))
        seen = labels.join(spread, "node")
        own = F.struct(F.col("node"), F.least("label", "near").alias("label"), F.col("label").alias("old"))
        named = F.struct(F.col("label").alias("node"), F.col("near").alias("label"),
                         F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
        merged = (seen.select(F.explode(F.when(F.col("near") < F.col("label"), F.array(own, named))
                                        .otherwise(F.array(own))).alias("x"))
                  .groupBy("x.node").agg(F.min("x.label").alias("label"), F.max("x.old").alias("old")))
        jumped = (merged.join(merged.select(F.col("node").alias("label"), F.col("label").alias("next")),
                              "label", "left")
                  .select("node", "old", F.least("label", F.coalesce("next", "label")).alias("label")))
        round_ = _cut(jumped.select("node", "label", (F.col("label") != F.col("old")).alias("changed")))
        labels = round_.select("node", "label")
        if round_.where("changed").isEmpty():
            return labels


ITEM_TAG = "0"
HREF_TAG = "1"


def asset_sharing_groups(parsed: DataFrame) -> DataFrame:
    """Group items that share image URLs, directly or through chains.

    Items and image URLs are nodes (tagged so every item sorts before every
    URL); each parsed hit links its item to its URL.  A component's label is
    then its smallest item id."""
    pairs = (parsed.where(F.col("item_id").isNotNull() & F.col("image_href").isNotNull())
             .select(F.concat(F.lit(ITEM_TAG), "item_id").alias("src"),
                     F.concat(F.lit(HREF_TAG), "image_href").alias("dst"))
             .distinct())
    items_only = (parsed.where(F.col("item_id").isNotNull())
                  .select(F.concat(F.lit(ITEM_TAG), "item_id").alias("src")).distinct()
                  .withColumn("dst", F.col("src")))
    labels = connected_components(pairs.unionByName(items_only))
    tagged = labels.select(
        F.substring("node", 1, 1).alias("_tag"), F.expr("substring(node, 2)").alias("_id"),
        F.expr("substring(label, 2)").alias("group_id"))
    sizes = tagged.groupBy("group_id").agg(
        F.count_if(F.col("_tag") == ITEM_TAG).alias("group_items"),
        F.count_if(F.col("_tag") == HREF_TAG).alias("group_hrefs"))
    return (tagged.where(F.col("_tag") == ITEM_TAG)
            .select(F.col("_id").alias("item_id"), "group_id")
            .join(sizes, "group_id")
            .select("item_id", "group_id", "group_items", "group_hrefs"))


def walk_next_links(answers: DataFrame) -> DataFrame:
    """Responses reached by following each run's ``next`` links from its
    latest probe, with their step number.

    ``answers`` holds distinct classified answers with ``request_url``,
    ``readable`` and ``next_href``.  The successor of a readable ok answer is
    the run's latest answer whose request URL equals its next link.  Steps
    come from pointer doubling: after round j every answer knows the node
    2**j links ahead and the walk knows all nodes of its first 2**j steps,
    so a chain of length L needs about log2(L) rounds.  A revisited answer
    keeps its first step, which is where the walk stops."""
    order = F.struct("fetched_at", "response_id")
    by_url = (answers.groupBy("run_id", "request_url")
              .agg(F.max_by("response_id", order).alias("next_id")))
    movable = answers.where((F.col("outcome") == outcomes.OK) & F.col("readable")
                            & F.col("next_href").isNotNull())
    jump = _cut(movable.select("run_id", "response_id", F.col("next_href").alias("request_url"))
                .join(by_url, ["run_id", "request_url"])
                .select("response_id", "next_id"))
    probes = answers.where(F.col("page_id").isNull())
    starts = (probes.groupBy("run_id").agg(F.max_by("response_id", order).alias("response_id"))
              .withColumn("step", F.lit(0).cast("bigint")))
    reached = _cut(starts)
    span = 1
    for _ in range(64):
        ahead = (reached.join(jump, "response_id")
                 .select("run_id", F.col("next_id").alias("response_id"), (F.col("step") + span).alias("step")))
        combined = _cut(reached.unionByName(ahead).groupBy("run_id", "response_id")
                        .agg(F.min("step").alias("step")))
        grew = combined.count() > reached.count()
        reached = combined
        if not grew:
            break
        jump = _cut(jump.join(jump.select(F.col("response_id").alias("next_id"), F.col("next_id").alias("_nn")),
                              "next_id").select("response_id", F.col("_nn").alias("next_id")))
        span *= 2
    pages = answers.select("response_id", "page_id").dropDuplicates(["response_id"])
    return (reached.join(pages, "response_id", "left")
            .select("run_id", F.col("step").cast("int").alias("step"), "response_id", "page_id"))


CHAIN_ONLY = "chain_only"
PLAN_ONLY = "plan_only"


def compare_walk_with_plan(answers: DataFrame, planned: DataFrame) -> DataFrame:
    """Pages that only the API's chain of ``next`` links reaches, and pages
    that only the plan requests, for runs that have a plan.

    The probe holds page 1.  The link of the walk's last answer names a page
    too, captured or not."""
    walk = _cut(walk_next_links(answers))
    last = walk.groupBy("run_id").agg(F.max_by("response_id", "step").alias("response_id"))
    linked = answers.where((F.col("outcome") == outcomes.OK) & F.col("readable")).select("response_id", "next_href")
    number = F.regexp_extract(F.col("next_href"), r"[?&]page=(-?[0-9]+)(?:[&#]|$)", 1)
    beyond = (last.join(linked, "response_id")
              .select("run_id", number.try_cast("bigint").alias("page_id")).where(F.col("page_id").isNotNull()))
    first_page = F.lit(1).cast("bigint")
    chain = walk.select("run_id", F.coalesce("page_id", first_page).alias("page_id")).unionByName(beyond)
    sides = (chain.withColumn("_planned", F.lit(False))
             .unionByName(planned.select("run_id", "page_id", F.lit(True).alias("_planned")))
             .groupBy("run_id", "page_id")
             .agg(F.bool_or("_planned").alias("_in_plan"), F.bool_and("_planned").alias("_only_plan")))
    return (sides.where(F.col("_only_plan") | ~F.col("_in_plan"))
            .join(planned.select("run_id").distinct(), "run_id", "left_semi")
            .select("run_id", "page_id",
                    F.when(F.col("_in_plan"), F.lit(PLAN_ONLY)).otherwise(F.lit(CHAIN_ONLY)).alias("side")))
