"""All-pairs shortest paths in a weighted directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.summaries import aggregate
from branchwise.storage import materialize, release_materialized


def find_cheapest_routes(
    edges: DataFrame, origin: str, destination: str, cost: str
) -> DataFrame:
    """Return the minimum total ``cost`` for each connected pair of distinct nodes.

    The ``legs`` column holds the fewest legs among routes with that cost.

    ``edges`` must have one row per directed pair of distinct nodes, with a non-negative cost. It is
    read several times, so it should be materialized.

    Uses path doubling. Every subpath of a shortest path is itself a shortest path, so once all
    those of up to n legs are known, any new one of up to 2n legs starts with one of exactly n. Only
    those prefixes are extended. The number of iterations is logarithmic in the longest route.
    """
    routes = edges.select(origin, destination, cost, F.lit(1).alias("legs"))
    max_legs = 1
    while not (frontier := routes.filter(F.col("legs") == max_legs)).isEmpty():
        prefixes = frontier.select(origin, destination, cost).toDF(
            origin, "via", "cost_to_via"
        )
        extended = (
            prefixes.join(routes.withColumnRenamed(origin, "via"), "via")
            .filter(F.col(origin) != F.col(destination))
            .withColumns(
                {
                    cost: F.col("cost_to_via") + F.col(cost),
                    "legs": F.col("legs") + max_legs,
                }
            )
            .select(*routes.columns)
        )
        best_routes = aggregate(
            routes.unionByName(extended),
            [origin, destination],
            best=F.min(F.struct(cost, "legs")),
        )
        previous_routes = routes
        routes = materialize(best_routes.select(origin, destination, "best.*"))
        if max_legs > 1:
            release_materialized(previous_routes)
        max_legs *= 2
    return routes
