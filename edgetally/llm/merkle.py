"""A Merkle tree over a dataset, with a proof for every document.

Documents are leaves, ordered by source and id; sixteen neighbouring nodes make their parent, within each source first
and then over the sources.  Leaves are dealt to aligned blocks, each of which builds its own subtree.  The blocks then
swap their nodes' digests in rounds, like a butterfly: in each round a block hears from one block of each of up to
sixteen neighbouring nodes and hashes their parent itself.  After the last round every block knows the root and all
siblings on its way up, and nothing has to travel down again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.llm.ordering import numbered
from edgetally.llm.stages import small_batches, stage

FANOUT = 16
BLOCK_LEVELS = 3  # a block holds FANOUT ** 3 leaves at most
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or a dash if it is null."""
    def shown(field: str) -> Column:
        text = F.col(field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(shown, fields)), 256)


def digest(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def subtree(leaves: Sequence[str], leaves_of_source: int, most: int = BLOCK_LEVELS) -> list[list[str]]:
    """All levels of a block's subtree from the leaves up: one node at the top."""
    levels = [list(leaves)]
    while len(levels) <= most and FANOUT ** (len(levels) - 1) < leaves_of_source:
        below = levels[-1]
        levels.append([digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _blocks(docs: DataFrame, fields: Sequence[str], block_levels: int) -> DataFrame:
    """``tree, block, leaves_of_tree, doc_ids, leaves, digest``: a tree is a source, its name marked to stand after null."""
    tree = F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))
    rows = stage(docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), leaf_digest(fields).alias("leaf")), "leaves")
    placed = numbered(rows, ["tree", "doc_id", "leaf"], ["tree"])
    block = F.expr(f"position div {FANOUT ** block_levels}").alias("block")
    blocks = placed.groupBy("tree", block).agg(F.array_sort(F.collect_list(F.struct("position", "doc_id", "leaf"))).alias("rows"))
    sizes = rows.groupBy("tree").agg(F.count("*").alias("leaves_of_tree"))

    @F.pandas_udf("string")
    def top(leaves: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([subtree(held, size, block_levels)[-1][0] for held, size in zip(leaves, sizes)])

    return stage(blocks.join(sizes, "tree").select(
        "tree", "block", "leaves_of_tree", F.col("rows.doc_id").alias("doc_ids"), F.col("rows.leaf").alias("leaves"),
        top("rows.leaf", "leaves_of_tree").alias("digest")), "blocks")


def swap(blocks: DataFrame) -> DataFrame:
    """One round: blocks below neighbouring nodes tell each other their node's digest, and each hashes the parent.

    A block is number ``member`` of the ``members`` below its node, and hears from the blocks of the same number below
    the other nodes.  Below a node with fewer blocks, these speak for the missing numbers in turn, so nobody is asked
    by many.  ``above`` collects the siblings of each level: those before the own node, then those after it."""
    rows = blocks.withColumn("run", F.expr(f"node div {FANOUT}"))
    widths = rows.groupBy("tree", "run").agg(F.max("members").alias("width"))
    spoken = F.explode(F.sequence("member", F.col("width") - 1, "members"))
    told = rows.join(widths, ["tree", "run"]).withColumn("number", spoken).withColumn("own", F.col("number") == F.col("member"))
    told = told.withColumn("above", F.when(F.col("own"), F.col("above")))
    heard = F.array_sort(F.collect_list(F.struct("node", "digest", "members")).over(Window.partitionBy("tree", "run", "number")))
    told = told.withColumn("heard", heard).where("own")

    def joined(nodes: Column) -> Column:
        return F.concat_ws("", F.transform(nodes, lambda x: x["digest"]))

    def blocks_in(nodes: Column) -> Column:
        return F.aggregate(nodes, F.lit(0).cast("long"), lambda total, x: total + x["members"])

    before = F.filter("heard", lambda x: x["node"] < F.col("node"))
    after = F.filter("heard", lambda x: x["node"] > F.col("node"))
    more = F.col("nodes") > 1  # else the node is the root of its tree already
    return stage(told.select(
        "source_tree", "block", "tree", "subroot",
        F.when(more, F.sha2(joined(F.col("heard")), 256)).otherwise(F.col("digest")).alias("digest"),
        F.when(more, F.concat("above", F.array(joined(before), joined(after)))).otherwise(F.col("above")).alias("above"),
        (F.col("member") + blocks_in(before)).alias("member"), blocks_in(F.col("heard")).alias("members"),
        F.col("run").alias("node"), F.ceil(F.col("nodes") / FANOUT).alias("nodes")), "swapped")


def _climb(blocks: DataFrame) -> DataFrame:
    """Swap until every tree has one node."""
    while (blocks.agg(F.max("nodes")).first()[0] or 1) > 1:
        blocks = swap(blocks)
    return blocks


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The tree over ``docs``, one row per block of documents, all that is needed to prove or check any of them.

    Returns ``tree, block, leaves_of_tree, doc_ids, leaves, above, subroot, root``.  Rows of a source go by id, null
    first, then by digest, so repeated rows and ids have a defined place; a null source comes before all others.
    Columns that ``fields`` does not name play no part.  An empty table has no blocks and no root."""
    blocks = _blocks(docs, fields, block_levels)
    count = F.count("*").over(Window.partitionBy("tree"))
    own = _climb(blocks.select(
        F.col("tree").alias("source_tree"), "block", "tree", F.lit(None).cast("string").alias("subroot"), "digest",
        F.array().cast("array<string>").alias("above"), F.lit(0).cast("long").alias("member"), F.lit(1).cast("long").alias("members"),
        F.col("block").alias("node"), count.alias("nodes")))
    sources = numbered(blocks.select("tree").distinct(), ["tree"])
    order = sources.select(F.col("tree").alias("source_tree"), F.col("position").alias("place"))
    n = sources.count()
    whole = _climb(own.join(order, "source_tree").select(
        "source_tree", "block", F.lit("").alias("tree"), F.col("digest").alias("subroot"), "digest", "above", "member", "members",
        F.col("place").alias("node"), F.lit(n).cast("long").alias("nodes")))
    paths = whole.select(F.col("source_tree").alias("tree"), "block", "above", "subroot", F.col("digest").alias("root"))
    return blocks.drop("digest").join(paths, ["tree", "block"])


def proofs(blocks: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The proof of every document in a manifest: ``doc_id, leaf, now, subroot, root, proof``.

    ``proof`` has two texts for each level from the leaf up, the digests of the siblings before and after the node.
    ``now`` is the leaf found at its place today, if the blocks have such a column."""
    if "now" not in blocks.columns:
        blocks = blocks.withColumn("now", F.col("leaves"))

    def proved(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                levels, rows = subtree(row.leaves, row.leaves_of_tree, block_levels)[:-1], []
                # The siblings of a node are the same for all leaves below it.
                sides = [[("".join(nodes[i - i % FANOUT:i]), "".join(nodes[i + 1:i - i % FANOUT + FANOUT]))
                          for i in range(len(nodes))] for nodes in levels]
                for i in range(len(row.leaves)):
                    rows.append([side for k, nodes in enumerate(sides) for side in nodes[i // FANOUT ** k]] + list(row.above))
                for at in range(0, len(rows), 1024):
                    part = slice(at, at + 1024)
                    yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(i) else int(i) for i in row.doc_ids[part]], "Int64"),
                                        "leaf": row.leaves[part], "now": row.now[part], "subroot": row.subroot,
                                        "root": row.root, "proof": rows[part]})

    small_batches(blocks.sparkSession)
    # Ids as text: an array with nulls would reach pandas as floating-point numbers.
    return blocks.select("leaves_of_tree", F.col("doc_ids").cast("array<string>"), "leaves", "now", "above", "subroot", "root") \
        .mapInPandas(proved, "doc_id long, leaf string, now string, subroot string, root string, proof array<string>")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    levels = F.filter(F.transform(proof, lambda before, i: F.when(i % 2 == 0, F.struct(
        before.alias("before"), F.get(proof, i + 1).alias("after")))), lambda x: x.isNotNull())
    return F.aggregate(levels, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def verify(blocks: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check today's ``docs`` against a written manifest: ``doc_id, leaf, subroot, root, proof, folded_root, verified``.

    One row for every document of the manifest.  A changed document leads to another root; one that is gone leads to
    none and is not verified.  Rows that repeat an id are paired in the order of their digests; rows without an id are
    found by their digest.  Documents that the manifest doesn't have are not listed.  Texts are read once and never
    shuffled: digests go to the block that holds their document."""
    def nth(rows: DataFrame, leaf: str) -> DataFrame:
        key = F.coalesce(F.col("doc_id").cast("string"), F.col(leaf))
        return rows.withColumn("key", key).withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy(leaf)))

    found = nth(stage(docs.select(F.col("doc_id").cast("long"), leaf_digest(fields).alias("now")), "found"), "now")
    places = blocks.select("tree", "block", F.posexplode(F.arrays_zip("doc_ids", "leaves")).alias("slot", "row")) \
        .select("tree", "block", "slot", "row.doc_ids", "row.leaves").toDF("tree", "block", "slot", "doc_id", "leaf")
    placed = nth(places, "leaf").join(found.select("key", "nth", "now"), ["key", "nth"], "left")
    held = placed.groupBy("tree", "block").agg(F.array_sort(F.collect_list(F.struct("slot", "now"))).alias("rows"))
    now = held.select("tree", "block", F.col("rows.now").alias("now"))
    proved = proofs(blocks.join(now, ["tree", "block"]), block_levels).withColumn("folded_root", folded_root(F.col("now"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", "proof", "folded_root",
                         F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
