"""Mix sources to target weights: budgets flow down a tree, documents fill the leaves.

The tree's levels are columns, such as domain, language and source.  Each node splits its token
budget among its children by weight.  A child that cannot use its share, even when its documents
are repeated for several epochs, gives the rest to its siblings; only what none of them can use
goes back to the parent, which offers it to the parent's own siblings.  A leaf takes whole epochs
of its documents and then the first documents of one more epoch, each epoch in an order of its own.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from estatespark.llm.texts import map_texts, quoted, spaced_words, stored

#: Parts of an epoch's order that are counted before the documents of one part are ranked.
PARTS = 4096

Path = tuple[str, ...]


def share_out(budget: float, weights: dict[str, float], most: dict[str, float]) -> dict[str, float]:
    """Split a budget by weight, passing on what a child cannot use to its siblings."""
    given, open_ = dict.fromkeys(weights, 0.0), {k for k, w in weights.items() if w > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if budget * weights[k] / total >= most[k]}
        if not full:
            return given | {k: budget * weights[k] / total for k in open_}
        for k in full:
            given[k] = most[k]
        budget -= sum(most[k] for k in full)
        open_ -= full
    return given


def leaf_budgets(tokens: dict[Path, int], weights: dict[Path, float], budget: float,
                 max_epochs: int) -> dict[Path, float]:
    """Token budget of every leaf.

    ``weights`` gives relative weights of nodes by their path from the top; a node without one
    weighs as many tokens as it holds among siblings that have none either, scaled so that they
    share what weights below 1 leave, or nothing where the given weights reach 1.  A node without
    a share can use nothing, so what its siblings leave goes to the parent's siblings.
    """
    held: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[str]] = defaultdict(set)
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            held[leaf[:depth]] += n
            if depth < len(leaf):
                children[leaf[:depth]].add(leaf[depth])
    shares: dict[Path, dict[str, float]] = {}
    usable = {leaf: float(n * max_epochs) for leaf, n in tokens.items()}
    for node in sorted(children, key=len, reverse=True):
        given = {k: weights[(*node, k)] for k in sorted(children[node]) if (*node, k) in weights}
        rest = max(0.0, 1 - sum(given.values()))
        others = sum(held[(*node, k)] for k in children[node] if k not in given) or 1
        shares[node] = {k: given.get(k, rest * held[(*node, k)] / others) for k in sorted(children[node])}
        usable[node] = sum(usable[(*node, k)] for k, share in shares[node].items() if share > 0)
    budgets: dict[Path, float] = {}

    def descend(node: Path, amount: float) -> None:
        if node not in shares:
            budgets[node] = amount
            return
        for name, part in share_out(amount, shares[node], {k: usable[(*node, k)] for k in shares[node]}).items():
            descend((*node, name), part)

    if tokens:
        descend((), min(budget, usable[()]))
    return budgets


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[Path, float], budget_share: float = 0.5,
                max_epochs: int = 4, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose documents, some of them for several epochs, so that leaves meet their token budgets.

    ``levels`` names the columns of the tree from the top; a null value is the node ``""``.  The
    whole budget is ``budget_share`` of all tokens (words between white space).  Returns, for each
    chosen document and epoch: the id, the levels, ``n_tokens`` and ``epoch`` (from 0).  The last
    epoch of a leaf is cut before the first document that would exceed the budget.  Null and
    empty texts have no tokens and come along with the epochs that reach their place; rows with
    equal ids are ranked together by text length.  Other columns are left out.  An empty table gives
    an empty mix.

    Only one row for each leaf, and one for each of 4,096 parts of its order, is summed up; exact
    running totals are needed inside the one part in which the budget ends.
    """
    counted = stored(map_texts(
        docs, {"id": quoted(id_col), **{f"l{i}": F.coalesce(quoted(c).cast("string"), F.lit(""))
                                        for i, c in enumerate(levels)}},
        quoted(text_col), lambda part: {"tokens": [len(spaced_words(t)) for t in part]}, "tokens long"), "token-counts")
    path = [f"l{i}" for i in range(len(levels))]
    totals = {tuple(r[p] for p in path): r["tokens"]
              for r in counted.groupBy(*path).agg(F.sum("tokens").alias("tokens")).collect()}
    budgets = leaf_budgets(totals, weights, budget_share * sum(totals.values()), max_epochs)
    plan = []
    for leaf, amount in budgets.items():
        epochs = min(max_epochs, int(amount // totals[leaf])) if totals[leaf] else 0
        plan.append((*leaf, epochs, float(amount - epochs * totals[leaf])))
    spark = docs.sparkSession
    fields = [T.StructField(p, T.StringType()) for p in path]
    leaves = spark.createDataFrame(plan, T.StructType([*fields, T.StructField("epochs", T.IntegerType()),
                                                       T.StructField("rest", T.DoubleType())]))

    # One row for each leaf; the tree is a configuration of bounded size.
    placed = counted.join(F.broadcast(leaves), path) \
        .withColumn("order", F.xxhash64(F.lit(seed), "epochs", "id")) \
        .withColumn("part", F.pmod("order", F.lit(PARTS)).cast("int"))
    parts = placed.groupBy(*path, "part", "rest").agg(F.sum("tokens").alias("in_part"))
    before = Window.partitionBy(*path).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(before), F.lit(0))) \
        .withColumn("whole", F.col("before") + F.col("in_part") <= F.col("rest")) \
        .where(F.col("before") < F.col("rest")).select(*path, "part", "before", "whole")
    reached = placed.join(parts, [*path, "part"])
    running = Window.partitionBy(*path, "part").orderBy("order", "id", "tokens") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = reached.where(~F.col("whole")) \
        .withColumn("up_to", F.col("before") + F.sum("tokens").over(running)) \
        .where(F.col("up_to") <= F.col("rest"))
    columns = ["id", *path, "tokens"]
    repeated = placed.where("epochs > 0").select(*columns, F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
    prefix = reached.where("whole").select(*columns, "epochs").unionByName(cut.select(*columns, "epochs"))
    return repeated.union(prefix).toDF(id_col, *levels, "n_tokens", "epoch")
