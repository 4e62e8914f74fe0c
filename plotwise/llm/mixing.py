"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size from its weight. A document first gets the
whole copies that are certain at its source's ratio of target to size. The rest
of the target is drawn by order sampling: each document gets a random number's
odds divided by the odds of its inclusion, which grow slowly with its length, and
the lowest ranks are taken until the rest is filled. Ranks come from a hash of the
document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotwise.sources.tables import work_root

# Ranks are cut into so many steps, and the step where a source's target is
# reached into as many again, before single documents are put in order.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """`source, place, source_size, target` from a table with `source, size`.

    Sources in code-point order, null last (their `place`), take the `weights`
    in turn and share the total size by them. A target stops at `most_copies`
    times its source's size; what is over is shared again among the others by
    weight, until none is above. Served in the order in which sources stop,
    running sums give the level per unit of weight at which the rest end.
    """
    one_each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    by_stop = Window.orderBy("stop", "place")
    everything = Window.partitionBy()
    stopped = F.coalesce(F.sum("most").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        one_each.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
        .withColumn("most", F.col("source_size") * float(most_copies))
        .withColumn("stop", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - stopped) / sharing)
        .withColumn("level", F.min(F.when(F.col("level") < F.col("stop"), F.struct("stop", "level"))).over(everything)["level"])
        .select("source", "place", "source_size", F.coalesce(F.least(F.col("weight") * F.col("level"), "most"), "most").alias("target"))
    )


def _step_of_cut(ranked: DataFrame, keys: list[str], step: str, before: Column) -> DataFrame:
    """Per source, the step in which the running size passes `rest`, and the size
    `before` it. One row per source and step is all that is put in order."""
    so_far = Window.partitionBy("place").orderBy(step)
    return (
        ranked.groupBy(*keys, step)
        .agg(F.sum("size").alias("size"), before.alias("before"))
        .withColumn("upto", F.col("before") + F.sum("size").over(so_far))
        .where("upto > rest")
        .groupBy(F.col("place").alias("cut_place"))
        .agg(F.min(F.struct(F.col(step), (F.col("upto") - F.col("size")).alias("before"))).alias("cut"))
        .select("cut_place", F.col(f"cut.{step}").alias(f"cut_{step}"), F.col("cut.before").alias("cut_before"))
        .checkpoint()
    )


def mix_sources(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3, seed: str = "mix") -> DataFrame:
    """`id, size, source_size, target, copies` for every row of `sizes` (`id,
    source, size`): how often the mix takes the document.

    What is taken of a source falls short of its target by less than one
    document, and no document is taken more than `most_copies` times. Rows
    without a source form a source. Repeated rows have equal ranks and may be
    taken a different number of times. An empty table gives no rows.

    The running size that finds the cut is never taken over a whole source:
    ranks are summed in 4,096 steps, the step with the cut in 4,096 more, and
    only the documents of that last step are put in order.
    """
    work_root(sizes.sparkSession)
    sizes = sizes.select("id", "source", "size").checkpoint()
    targets = source_targets(sizes, weights, most_copies).withColumnRenamed("source", "of").checkpoint()
    odds = F.col("uniform") / (1 - F.col("uniform"))
    wanted = F.col("chance") / (1 - F.col("chance")) * F.log2(F.col("size") + 2)
    ranked = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("whole", F.floor("ratio").cast("int"))
        .withColumn("chance", F.col("ratio") - F.col("whole"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("uniform", (F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52))
        .withColumn("rank", F.when(F.col("chance") > 0, odds / (odds + wanted)).otherwise(1.0))
        .withColumn("step", F.floor(F.col("rank") * STEPS))
        .withColumn("fine", F.floor((F.col("rank") * STEPS - F.col("step")) * STEPS))
        .select("id", "size", "place", "source_size", "target", "whole", "rest", "rank", "step", "fine")
        .checkpoint()
    )
    # a source that whole copies fill has nothing to draw, and so no cut
    cut = _step_of_cut(ranked.where("rest > 0"), ["place", "rest"], "step", F.lit(0))
    in_step = ranked.join(cut, (F.col("place") == F.col("cut_place")) & (F.col("step") == F.col("cut_step")))
    fine = _step_of_cut(in_step, ["place", "rest"], "fine", F.first("cut_before"))
    edge = cut.drop("cut_before").join(fine, "cut_place").checkpoint()

    placed = ranked.join(edge, F.col("place") == F.col("cut_place"), "left")
    at_cut = (F.col("step") == F.col("cut_step")) & (F.col("fine") == F.col("cut_fine"))
    under = F.struct("step", "fine") < F.struct(F.col("cut_step").alias("step"), F.col("cut_fine").alias("fine"))
    in_order = Window.partitionBy("place").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = F.col("cut_before") + F.sum("size").over(in_order) <= F.col("rest")

    def taken(rows: DataFrame, drawn: Column) -> DataFrame:
        drawn = (F.coalesce(drawn, F.lit(False)) & (F.col("rest") > 0)).cast("int")
        return rows.select("id", "size", "source_size", "target", (F.col("whole") + drawn).alias("copies"))

    return taken(placed.where(~F.coalesce(at_cut, F.lit(False))), under).unionByName(taken(placed.where(at_cut), fits))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  weights: tuple[float, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """`docs` as the mix takes them: left out, once, or repeated. All columns are
    kept. Rows without an id are told apart by their text."""
    own_id = F.struct(F.col(id_col), F.when(F.col(id_col).isNull(), F.xxhash64(text_col)))
    sizes = docs.select(own_id.alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    taken = mix_sources(sizes, weights, most_copies).where("copies > 0").groupBy("id").agg(F.min("copies").alias("copies"))
    copies = taken.select(F.col("id").alias("_mix_id"), F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_mix_copy"))
    return docs.join(copies, own_id == copies["_mix_id"]).select(*(docs[c] for c in docs.columns))
