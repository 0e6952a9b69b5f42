"""Mixing document sources to target weights under a token budget.

Sources form a tree, such as domain, language and source. A budget of tokens
flows down from the root: each node shares its budget among its children by
their weights, no child gets more than its documents can supply, and what one
cannot take goes to its siblings. Only what a whole family cannot take is left
to the siblings of its parent. Every leaf then takes its documents in a
seeded order, epoch by epoch, until its budget is filled.

Everything is built from DataFrame operations. No task sees a whole leaf: its
documents are spread over ranges of their random order, the ranges' token
counts tell which of them fit whole, and only the range in which the budget
ends is gone through document by document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import saved

# Ranges of the random order per leaf.
RANGES = 1 << 12


def word_count(text: Column) -> Column:
    """Words of a text by white space, 0 for null and blank ones."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1)


def _weight(weights: Mapping[tuple[str, ...], float], path: list[str]) -> Column:
    """The given weight of the node at ``path``, 1 if it has none."""
    result = F.lit(1.0)
    for nodes, weight in weights.items():
        if len(nodes) == len(path):
            here = reduce(Column.__and__, [F.col(name) == node for name, node in zip(path, nodes)])
            result = F.when(here, F.lit(float(weight))).otherwise(result)
    return result


def share_out(children: DataFrame, parents: Sequence[str | Column]) -> DataFrame:
    """Adds ``budget``: what each child gets of its parent's ``parent_budget``.

    Children with ``weight`` and ``supply`` are filled in proportion to their
    weights, those that run out take what they have, and the others share the
    rest. Sorted by supply for each unit of weight, the children that run out
    come first. The first one that doesn't tells the level to which all others
    are filled; those after it compute lower levels.
    """
    family = Window.partitionBy(*parents)
    order = family.orderBy(F.col("supply") / F.col("weight"), "node")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("parent_budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        children.withColumn("_level", level)
        .withColumn("_runs_out", F.col("_level") * F.col("weight") >= F.col("supply"))
        .withColumn("_fill", F.max(F.when(~F.col("_runs_out"), F.col("_level"))).over(family))
        .withColumn("budget", F.when(F.col("_runs_out"), F.col("supply")).otherwise(F.col("_fill") * F.col("weight")))
        .drop("_level", "_runs_out", "_fill")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float], total_share: float) -> DataFrame:
    """The tree's leaves with their ``budget``, which add up to ``total_share`` of all supply if weights allow.

    ``leaves`` has one row per leaf: its path in the columns ``levels`` and
    its ``supply`` of tokens.
    """
    # Leaves that any weight of 0 leaves out can't supply the nodes above them, but count for the budget.
    leaves = leaves.withColumn("_all", F.sum("supply").over(Window.partitionBy(F.lit(0))))
    for depth in range(1, len(levels) + 1):
        leaves = leaves.where(_weight(weights, levels[:depth]) > 0)
    nodes = None
    for depth in range(1, len(levels) + 1):
        path, parents = levels[:depth], levels[: depth - 1]
        children = leaves.groupBy(*path).agg(F.sum("supply").alias("supply"), F.max("_all").alias("_all")).withColumn("weight", _weight(weights, path))
        if nodes is None:
            # The top level is one family: as many rows as the tree has domains.
            placed = children.withColumn("parent_budget", F.col("_all") * total_share)
            parents = [F.lit(0)]
        else:
            placed = children.join(nodes, parents)
        shared = share_out(placed.withColumn("node", F.col(path[-1])), parents)
        nodes = shared.select(*path, F.col("budget").alias("parent_budget"))
    return nodes.withColumnRenamed("parent_budget", "budget")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """The documents of the mixture with the columns of ``docs`` and ``mix_epoch``.

    ``levels`` names the tree's levels from the top and says how each follows
    from a document. ``weights`` maps paths, such as ``("web", "en")``, to
    weights among their siblings; nodes without one weigh 1, and weight 0
    leaves a node out. The budget is ``budget_share`` of all words.

    Each leaf takes whole documents in a seeded random order while the words
    before them are below its budget, so it exceeds the budget by less than
    one document. If its documents don't suffice, it starts over in a new
    order, up to ``max_epochs`` times; ``mix_epoch`` counts from 0.

    Null levels form nodes of their own, written ``''``. Texts that are null
    or blank count no words and are taken with what surrounds them. Repeated
    rows are separate documents next to each other. An empty table gives an
    empty result. Columns of ``docs`` may have any names but ``mix_epoch``.
    """
    names = [f"_level_{i}" for i in range(len(levels))]
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    ranked = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), *[
            F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in zip(names, levels.values())
        ], word_count(F.col("text")).cast("double").alias("_words"), F.col("doc_id").alias("_id"))
        .withColumn("_epoch", epochs)
        .withColumn("_rank", F.xxhash64(F.lit(seed), "_epoch", "_id"))
        .withColumn("_range", F.pmod(F.shiftright("_rank", 44), F.lit(RANGES)).cast("int"))
    )
    ranges = saved(ranked.groupBy(*names, "_epoch", "_range").agg(F.sum("_words").alias("_in_range")), "mix_ranges")
    supply = ranges.groupBy(*names).agg(F.sum("_in_range").alias("supply"))
    budgets = leaf_budgets(supply, names, weights, budget_share / max_epochs)

    # Per leaf, the range in which its budget ends and the room left there.
    earlier = Window.partitionBy(*names).orderBy("_epoch", "_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        ranges.withColumn("_before", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0.0)))
        .join(budgets, names)
        .where("_before < budget")
        .groupBy(*names)
        .agg(F.max(F.struct("_epoch", "_range", (F.col("budget") - F.col("_before")).alias("room"))).alias("_end"))
    )
    placed = ranked.join(saved(ends, "mix_ends"), names)
    here, end = F.struct("_epoch", "_range"), F.struct("_end._epoch", "_end._range")
    order = Window.partitionBy(*names, "_epoch", "_range").orderBy("_rank", "_id").rowsBetween(Window.unboundedPreceding, -1)
    # Counting here, not in ``ranked``, reads the words of these ranges only.
    last = (
        placed.where(here == end)
        .withColumn("_words", word_count(F.col("_doc").getField("text")).cast("double"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(order), F.lit(0.0)))
        .where("_before < _end.room")
    )
    result = placed.where(here < end).select("_doc", "_epoch").union(last.select("_doc", "_epoch"))
    return result.select(*[F.col("_doc").getField(c).alias(c) for c in docs.columns], F.col("_epoch").alias("mix_epoch"))
