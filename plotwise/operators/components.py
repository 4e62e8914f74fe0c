"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotwise.sources.tables import work_root


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """For each `a`, the smallest of itself and its `b`s. Written out, so that a
    join with the links can split an `a` that has very many of them."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")).checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """`node, component` for every node of `links` (two bigint columns `a, b`),
    where the component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then does the same for its smaller
    neighbours. Paths shrink to stars in a logarithmic number of rounds. Each
    round is checkpointed in the shared folder, so a lost executor costs one
    round at most. Links with a null end and self-links are ignored; repeated
    links count once; no links give no rows.
    """
    work_root(links.sparkSession)
    links = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = (
            both.join(_lowest_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
            .checkpoint()
        )
        low = _lowest_neighbour(links)
        links = (
            links.join(low, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.a", "link.b")
            .where("a > b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
