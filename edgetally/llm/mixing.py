"""Mix sources to target weights: token budgets flow down a tree, then each leaf gives a prefix of seeded epochs.

DataFrame functions only.  Texts are never shuffled: the leaves' budgets and cut points come from a narrow table of
ids and token counts, and a second read of the documents compares each row with its leaf's cut point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.stages import stage

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
SEED = 17
BUCKET_DOCS = 5_000  # documents of a leaf whose order is worked out together


def text_tokens(text: str = "text") -> Column:
    """Words of a text, split at white space; a null or empty text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(weights: Mapping[tuple[str, ...], float], path: Sequence[str]) -> Column:
    """The weight of a node among its siblings: 1 unless ``weights`` names its path from the root."""
    named = {p: w for p, w in weights.items() if len(p) == len(path)}
    if not named:
        return F.lit(1.0)
    pairs = [F.lit(x) for p, w in named.items() for x in ("\x1f".join(p), float(w))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.concat_ws("\x1f", *path)), F.lit(1.0))


def _share(children: DataFrame, parent: Sequence[str], supply: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``supply``.

    What a child can't supply goes to its siblings by weight.  With the children in order of supply per weight, those
    that fall short come first, and the rest share what is left at one common rate."""
    order = Window.partitionBy(*parent).orderBy("ratio", "name")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*parent)
    # Budget at which a child is just exhausted: all before it are, and all after it get the same rate.
    level = F.sum(supply).over(upto) + F.col("ratio") * (F.sum("weight").over(whole) - F.sum("weight").over(upto))
    short = F.col("level") <= F.col("budget")
    gone = F.coalesce(F.sum(F.when(short, F.col(supply))).over(whole), F.lit(0.0))
    left = F.sum(F.when(~short, F.col("weight"))).over(whole)
    return (children.withColumn("ratio", F.when(F.col("weight") > 0, F.col(supply) / F.col("weight")).otherwise(F.lit(1e300)))
            .withColumn("level", level)
            .withColumn("budget", F.when(short, F.col(supply))
                        .otherwise(F.when(left > 0, (F.col("budget") - gone) * F.col("weight") / left).otherwise(0.0)))
            .drop("ratio", "level"))


def leaf_budgets(leaves: DataFrame, weights: Mapping[tuple[str, ...], float], budget: float | None = None,
                 levels: Sequence[str] = LEVELS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves (*levels, tokens, ...)`` with the token ``budget`` of each.

    A leaf supplies its tokens ``max_epochs`` times at most.  Budgets go from the root down, each node's share capped
    by what all leaves below it supply, so a shortage is made up by siblings first and by siblings of ancestors only
    when those are exhausted.  A node of weight 0 gets nothing, nor does any leaf below it.  Without a ``budget``, the mix has as many tokens as
    the leaves have."""
    wanted = F.least(F.lit(1.0), *[_weight(weights, levels[:depth]) for depth in range(1, len(levels) + 1)]) > 0
    leaves = leaves.withColumn("supply", F.when(wanted, F.col("tokens") * F.lit(float(max_epochs))).otherwise(0.0))
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").cast("double")
    leaves = leaves.withColumn("_root", F.lit(0))
    given = leaves.groupBy("_root").agg(total.alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1]) or ["_root"]
        weight = _weight(weights, path)
        nodes = leaves.groupBy(*dict.fromkeys(parent + path)).agg(F.sum("supply").alias("supply")).withColumn("weight", weight) \
            .withColumn("name", F.col(path[-1]))
        given = _share(nodes.join(given, parent), parent, "supply").select(*path, "budget")
    return leaves.drop("supply", "_root").join(given, list(levels))


def mix(docs: DataFrame, weights: Mapping[tuple[str, ...], float], levels: Sequence[Column], budget: float | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` chosen to the target weights, with the ``epoch`` (from 0) in which each row is read.

    ``levels`` are expressions for the path of a row in the tree, from the root down; null counts as "".  Every leaf
    reads its documents in an order seeded per epoch until its budget is reached: whole epochs, then a prefix of the
    next one.  A document is never cut: the prefix ends before the first that would exceed the budget.  A row that is
    read in several epochs comes back as often.  Rows that repeat an id stand together in the order.  Texts without
    words cost nothing and come with every epoch that reaches them.  An ``epoch`` column of the input is replaced."""
    names = [f"_level{i}" for i in range(len(levels))]
    paths = [F.coalesce(level.cast("string"), F.lit("")).alias(name) for level, name in zip(levels, names)]
    rows = stage(docs.select(*paths, "doc_id", text_tokens().alias("tokens")), "tokens")
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    leaves = (leaf_budgets(leaves, weights, budget, names, max_epochs)
              .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(
                  F.least(F.lit(1), F.ceil("budget"))).cast("int"))
              .withColumn("rest", F.floor(F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)) + 1e-6))
              .where("budget > 0 or tokens = 0")
              .withColumn("buckets", F.ceil(F.col("docs") / BUCKET_DOCS)))
    leaves = stage(leaves, "leaves")

    def place(epoch: str) -> Column:
        return F.xxhash64(F.lit(seed), epoch, "doc_id").bitwiseAND(F.lit((1 << 62) - 1))

    bucket = F.floor(F.col("place") / F.lit(float(1 << 62)) * F.col("buckets"))
    placed = rows.join(leaves.select(*names, "epochs", "rest", "buckets"), names).withColumn("place", place("epochs")) \
        .withColumn("bucket", bucket)
    before = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("sum")) \
        .withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
    # The bucket in which the budget ends; order its documents alone.
    last = sums.where("before <= rest and before + sum > rest").select(*names, "bucket", "before")
    upto = Window.partitionBy(*names).orderBy("place")
    over = placed.join(last, [*names, "bucket"]).withColumn("sum", F.col("before") + F.sum("tokens").over(upto)) \
        .where("sum > rest").groupBy(*names).agg(F.min("place").alias("stop"))
    cuts = stage(leaves.join(over, names, "left").select(*names, "epochs", "stop"), "cuts")

    picked = docs.drop("epoch").select("*", *paths).join(cuts, names)
    partly = F.when(F.col("stop").isNull() | (place("epochs") < F.col("stop")), F.col("epochs")).otherwise(F.col("epochs") - 1)
    return (picked.withColumn("_last", F.least(partly, F.lit(max_epochs - 1))).where("_last >= 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_last"))))
            .select(*[c for c in docs.columns if c != "epoch"], "epoch"))
