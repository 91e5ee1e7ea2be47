"""Mix sources to target weights by budgets on a tree of domains, languages and sources.

A token budget is split over the top level by weight, then inside each group down to the leaves. A group can give at
most ``max_epochs`` times the tokens it has. What it cannot give goes to its siblings first, in proportion to their
weights. Only what a whole family cannot give reaches the next higher level. Each leaf gives whole epochs and the
beginning of one more, in an order seeded by leaf and epoch.

Everything is DataFrame operations. Texts are never shuffled: leaf totals and a cut-off per leaf come from narrow
columns, and the documents are then filtered where they are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root

SMALL_ROWS = 100_000
SLICE_ROWS = 4096


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most SMALL_ROWS rows."""
    return F.broadcast(df) if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df


def join_levels(left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns that both sides have under the same names; nulls match nulls."""
    renamed = right.withColumnsRenamed({name: f"_right_{name}" for name in names})
    same = [F.col(name).eqNullSafe(F.col(f"_right_{name}")) for name in names]
    return left.join(renamed, same, how).drop(*[f"_right_{name}" for name in names])


def weight_of(level: Column, weights: Mapping[str | None, float]) -> Column:
    """The weight named for a group, or that of all other groups, named None; 1 without either."""
    other = F.lit(float(weights.get(None, 1.0)))
    named = [F.lit(x) for name, weight in weights.items() if name is not None for x in (name, float(weight))]
    return F.coalesce(F.create_map(*named)[F.coalesce(level, F.lit(""))], other) if named else other


def fill_by_weight(children: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` over its children by ``weight``, none above its ``room``.

    Children that are full leave their shortage to their siblings. Sorted by room per weight, the full ones come first,
    so running sums tell where they end. Replaces ``budget`` with the child's own.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy("_fill", *[c for c in children.columns if c.startswith("level_")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (children.where("weight > 0").withColumn("_fill", F.col("room") / F.col("weight"))
              .withColumn("_given", F.coalesce(F.sum("room").over(before), F.lit(0.0)))
              .withColumn("_open", F.sum("weight").over(after))
              .withColumn("_full", F.col("_given") + F.col("_fill") * F.col("_open") <= F.col("budget")))
    used = F.coalesce(F.sum(F.when(F.col("_full"), F.col("room"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight"))).over(family)
    share = (F.col("budget") - used) * F.col("weight") / open_weight
    return (ranked.withColumn("_share", F.when(F.col("_full"), F.col("room")).otherwise(F.least("room", share)))
            .withColumn("budget", F.col("_share")).drop("_fill", "_given", "_open", "_full", "_share"))


def leaf_budgets(leaves: DataFrame, weights: Sequence[Mapping[str | None, float]], budget: float | None,
                 max_epochs: float) -> DataFrame:
    """Budget of every leaf. ``leaves`` has columns level_0, level_1 and so on, ``docs`` and ``tokens``.

    Without a ``budget``, the tree's own number of tokens is shared out anew.
    """
    levels = [c for c in leaves.columns if c.startswith("level_")]
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double")
    # What stands below a weight of 0 gives nothing, so it is no room of its ancestors either.
    least = F.least(F.lit(1.0), *[weight_of(F.col(level), named) for level, named in zip(levels, weights, strict=True)])
    result = leaves.withColumn("_leaf_room", F.when(least > 0, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    top = leaves.groupBy(levels[0]).agg(F.sum("tokens").alias("tokens"))
    nodes = top.withColumn("budget", total if budget is None else F.lit(float(budget))).drop("tokens")
    for depth, _ in enumerate(levels):
        path, parent = levels[:depth + 1], levels[:depth]
        children = (result.groupBy(*path).agg(F.sum("_leaf_room").alias("room"))
                    .withColumn("weight", weight_of(F.col(path[-1]), weights[depth])))
        keys = parent or [levels[0]]
        children = join_levels(children, nodes, keys)
        nodes = fill_by_weight(children, parent or [F.lit(0)]).select(*path, "budget")
    return join_levels(result, nodes, levels).drop("_leaf_room")


def mix_sources(documents: DataFrame, levels: Sequence[Column], weights: Sequence[Mapping[str | None, float]],
                tokens: Column, budget: float | None = None, max_epochs: float = 4.0, seed: int = 1,
                text: str = "text", doc_id: str = "doc_id", into: str = "mixture") -> DataFrame:
    """Choose documents so that the groups' tokens follow the target weights.

    ``levels`` are the tree's levels from the top, ``weights`` the weight of each group by level (others have the
    weight of None, or 1; a group of weight 0 gives nothing), ``tokens`` the size of a document. Returns the chosen documents with their columns
    and the struct ``into``: the leaf's levels, ``tokens`` and ``copies``, the number of epochs that hold the document.
    It replaces a column of that name.

    The last epoch is a prefix of the leaf in hash order of (id, text, seed, epoch). It ends before the document that
    would exceed the budget. Repeated rows share a hash and are taken or left together. A null level is a group of its
    own. Null and empty texts have no tokens and are part of every epoch. An empty table gives an empty result.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    size = F.coalesce(tokens, F.lit(0)).cast("long")
    plain = [level.cast("string").alias(name) for level, name in zip(levels, names, strict=True)]
    leaves = (documents.select(*plain, size.alias("tokens")).groupBy(*names)
              .agg(F.count(F.lit(1)).alias("docs"), F.sum("tokens").alias("tokens")))
    plan = (leaf_budgets(leaves, weights, budget, max_epochs)
            .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                        .otherwise(1).cast("int"))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens")))
            .withColumn("slices", (F.col("docs") / SLICE_ROWS).cast("long") + 1))
    checkpoint_root(documents.sparkSession)
    plan = small_side(plan.checkpoint())

    def place(doc: Column, key: Column) -> Column:
        """A document's place in its leaf's last epoch, from 0 to 1."""
        return F.xxhash64(doc, key, F.lit(seed), F.col("epochs")).cast("double") / 2.0**64 + 0.5

    rows = documents.select(F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_key"), *plain,
                            size.alias("_size"))
    placed = (join_levels(rows, plan.drop("tokens", "docs", "budget"), names).where("rest > 0")
              .select(*names, "rest", "slices", "_size", place(F.col("_id"), F.col("_key")).alias("_place"))
              .withColumn("_slice", F.floor(F.col("_place") * F.col("slices"))))
    # Sums of narrow slices find the slice where the budget ends; only its rows are sorted.
    running = F.sum("_in_slice").over(Window.partitionBy(*names).orderBy("_slice"))
    cut = (placed.groupBy(*names, "_slice", "rest").agg(F.sum("_size").alias("_in_slice"))
           .withColumn("_before", running - F.col("_in_slice"))
           .where((F.col("_before") <= F.col("rest")) & (F.col("_before") + F.col("_in_slice") > F.col("rest")))
           .select(*names, "_slice", "_before"))
    reached = F.col("_before") + F.sum("_size").over(Window.partitionBy(*names, "_slice").orderBy("_place"))
    edge = (join_levels(placed, small_side(cut.checkpoint()), [*names, "_slice"]).withColumn("_end", reached)
            .where(F.col("_end") > F.col("rest")).groupBy(*names).agg(F.min("_place").alias("cut")))
    limits = join_levels(plan.select(*names, "epochs", "rest"), edge, names, "left")
    limits = small_side(limits.withColumn("cut", F.coalesce("cut", F.lit(2.0))).checkpoint())
    kept = documents.drop(into)
    leaf = F.struct(*plain, size.alias("tokens"))
    partial = (F.col("rest") > 0) & (place(F.col(f"_row.{doc_id}"), F.xxhash64(F.col(f"_row.{text}"))) < F.col("cut"))
    chosen = (join_levels(kept.select(F.struct("*").alias("_row"), leaf.alias("_leaf"), *plain), limits, names)
              .withColumn("_leaf", F.col("_leaf").withField("copies", F.col("epochs") + partial.cast("int")))
              .where(F.col("_leaf")["copies"] > 0))
    return chosen.select("_row.*", F.col("_leaf").alias(into))


def repeat_copies(mixed: DataFrame, into: str = "mixture") -> DataFrame:
    """One row for every copy of the chosen documents, without the column ``into``."""
    copy = F.explode(F.sequence(F.lit(1), F.col(into)["copies"])).alias("_copy")
    return mixed.select("*", copy).drop("_copy", into)
