"""Iterative propagation of amounts along graph edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.operators.salting import SaltingPlan

# Spark does not coalesce a cached DataFrame's partitions, so limit their number for small graphs.
_MIN_EDGES_PER_TASK = 200_000


class UniformFlowGraph:
    """A graph in which each source distributes an amount equally among its targets.

    The edges are salted, partitioned and cached once. Each ``send`` then shuffles only one amount
    per node, and a hot source with a third of all edges is still spread across many tasks.
    """

    def __init__(self, edges: DataFrame, source: str, target: str) -> None:
        self._target = target
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        max_tasks = max(parallelism, edges.count() // _MIN_EDGES_PER_TASK)
        self._salting = salting = SaltingPlan.measure(edges, [source], max_tasks)
        out_degrees = edges.groupBy(source).agg(F.count("*").alias("degree"))
        salted_edges = salting.spread(edges.select(source, target))
        self._edges = salting.pin(
            salted_edges.join(salting.replicate(out_degrees), salting.join_keys)
        )
        # Materialize the cache now, or every use of the edges in a plan would race to populate it.
        self._edges.count()

    def send(self, amounts: DataFrame, default: float = 0.0) -> DataFrame:
        """Propagate each source's ``amount`` and sum by target. Missing sources use ``default``."""
        # A sort-merge join on the presorted edges needs no extra memory or per-iteration broadcast.
        replicated_amounts = self._salting.replicate(amounts).hint("merge")
        contribution = F.coalesce("amount", F.lit(default)) / F.col("degree")
        return (
            self._edges.join(replicated_amounts, self._salting.join_keys, "left")
            .groupBy(self._target)
            .agg(F.sum(contribution).alias("amount"))
        )

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._edges.unpersist()
