"""Draw a training mixture whose sources meet target weights.

The sources form a tree, such as domain, language, source.  A token budget is
handed down from the root by weight.  A node never gets more than its documents
can give in the allowed epochs; what it cannot use goes to its siblings first,
and only what all of them together cannot use goes to their parents' siblings.
Each leaf then takes whole epochs of its documents and, for the rest, the first
documents of one more epoch in seeded order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.common import BLANKS, read_documents, stored

#: Documents of a leaf that may meet in one task to find where its budget ends.
CELL_DOCUMENTS = 4096


@dataclass(frozen=True)
class Level:
    """One level of the source tree: its column, the nodes' weights, and the weight of nodes not named."""

    name: str
    column: Column
    weights: dict[str, float] = field(default_factory=dict)
    other: float = 1.0

    def weight(self) -> Column:
        chosen = F.lit(self.other)
        for node, weight in self.weights.items():
            chosen = F.when(F.col(self.name) == node, F.lit(float(weight))).otherwise(chosen)
        return chosen


def word_count(text: str = "text") -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[ \t-\r]+"))).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[Level], budget: Column, epochs: int) -> DataFrame:
    """Hand ``budget`` down the tree; adds ``budget`` to the leaves' ``tokens`` (a row per leaf, not per document)."""
    names = [level.name for level in levels]
    given = leaves.agg(budget.cast("double").alias("budget"))
    for depth, level in enumerate(levels):
        above, here = names[:depth], names[: depth + 1]
        nodes = leaves.groupBy(*here).agg((F.sum("tokens") * epochs).cast("double").alias("most")).withColumn("weight", level.weight())
        nodes = nodes.join(given, above) if above else nodes.withColumn("budget", given.scalar())
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        by_need = siblings.orderBy(F.col("most") / F.col("weight"), level.name)
        used = F.sum("most").over(by_need) - F.col("most")
        open_weight = F.sum("weight").over(siblings) - F.sum("weight").over(by_need) + F.col("weight")
        nodes = nodes.withColumn("short", F.col("most") * open_weight <= F.col("weight") * (F.col("budget") - used))
        taken = F.sum(F.when(F.col("short"), F.col("most")).otherwise(0.0)).over(siblings)
        sharing = F.sum(F.when(F.col("short"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = F.when(F.col("short"), F.col("most")).otherwise(F.col("weight") * (F.col("budget") - taken) / sharing)
        given = nodes.select(*here, share.alias("budget"))
    return leaves.join(given, names)


def whole_budget(leaves: DataFrame, levels: list[Level], epochs: int) -> float:
    """The least budget from which every leaf gets all its tokens at least once."""
    nodes = leaves.withColumns({"most": (F.col("tokens") * epochs).cast("double"), "need": F.col("tokens").cast("double")})
    for depth in reversed(range(len(levels))):
        above = [level.name for level in levels[:depth]]
        nodes = nodes.withColumn("weight", levels[depth].weight())
        # Siblings get the same for each unit of weight, up to the most they can give.
        rate = F.max(F.col("need") / F.col("weight")).over(Window.partitionBy(*(above or [F.lit(0)])))
        nodes = nodes.withColumn("share", F.least("most", F.col("weight") * rate))
        nodes = nodes.groupBy(*above).agg(F.sum("most").alias("most"), F.sum("share").alias("need"))
    # The margin outweighs rounding in the shares of very large tables.
    return (nodes.first()["need"] or 0.0) * (1 + 1e-12)


def mix(
    documents: DataFrame,
    levels: list[Level],
    budget_share: float | None = 1.0,
    epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per drawn document and epoch: ``doc_id``, its nodes, ``tokens``, ``epoch`` and the columns ``keep``.

    The budget is ``budget_share`` of all tokens (words of ``text`` unless
    ``tokens`` is given), or without a share the least that draws every document.  A leaf's last document is drawn if half of it fits.  Null
    nodes count as the node ``unknown``; weights are positive.  Documents without
    tokens come with every whole epoch.  Rows that repeat an id are drawn each on
    their own.  An empty table gives no rows; other columns are ignored.
    """
    names = [level.name for level in levels]
    nodes = [F.coalesce(level.column.cast("string"), F.lit("unknown")).alias(level.name) for level in levels]
    counted = stored(documents.select(F.col(id_column).alias("doc_id"), *nodes, (word_count() if tokens is None else tokens).alias("tokens"), *keep), "mix-tokens")
    leaves = stored(counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    budget = F.lit(whole_budget(leaves, levels, epochs)) if budget_share is None else F.sum("tokens") * budget_share
    budgets = leaf_budgets(leaves, levels, budget, epochs)
    held = F.greatest(F.col("held"), F.lit(1))
    # A sum of shares may miss a whole number of tokens by rounding.
    whole = F.floor(F.col("budget") + F.lit(1e-3))
    budgets = budgets.withColumnRenamed("tokens", "held").withColumn("full", F.when(F.col("held") == 0, epochs).otherwise(F.floor(whole / held)))
    budgets = stored(budgets.select(*names, "full", (whole - F.col("full") * F.col("held")).alias("rest")), "mix-budgets")

    bits = max(1, math.ceil(math.log2(max(1, counted.count()) / CELL_DOCUMENTS)))
    order = F.xxhash64(F.lit(seed), F.col("full") + 1, F.col("doc_id"))
    placed = counted.join(budgets, names).withColumn("order", order).withColumn("cell", F.shiftrightunsigned("order", 64 - bits))
    placed = stored(placed, "mix-order")
    cells = placed.groupBy(*names, "cell").agg(F.sum("tokens").alias("in_cell"), F.first("rest").alias("cell_rest"))
    before = F.sum("in_cell").over(Window.partitionBy(*names).orderBy("cell")) - F.col("in_cell")
    ends = cells.withColumn("before", before).where((F.col("before") <= F.col("cell_rest")) & (F.col("before") + F.col("in_cell") > F.col("cell_rest")))
    placed = placed.join(ends.select(*names, F.col("cell").alias("end"), "before"), names, "left")
    inner = placed.where(F.col("cell") != F.col("end")).withColumn("more", (F.col("cell") < F.col("end")).cast("int"))
    edge = placed.where(F.col("cell") == F.col("end"))
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    edge = edge.withColumn("more", (F.col("before") + upto - F.col("tokens") / 2 <= F.col("rest")).cast("int"))
    none = placed.where(F.col("end").isNull()).withColumn("more", F.lit(0))
    drawn = inner.unionByName(edge).unionByName(none).withColumn("times", (F.col("full") + F.col("more")).cast("int"))
    drawn = drawn.where("times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return drawn.select("doc_id", *names, "tokens", "epoch", *keep)


def corpus_levels() -> list[Level]:
    """The production mixture: half the web, the rest from curated sources; English twice as heavy as each other language."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d+)$", 1)
    domain = F.when(number == "", "unknown").when(F.length(number) == 1, "web").otherwise("curated")
    return [
        Level("domain", domain, {"web": 5, "curated": 5}),
        Level("lang", F.col("lang"), {"en": 2}),
        Level("source", F.col("source")),
    ]


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a mixture as large as the corpus of ``folder``, repeating small sources up to four times."""
    return mix(read_documents(spark, folder), corpus_levels(), budget_share=1.0, epochs=4, seed=17)
