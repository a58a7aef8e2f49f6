"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from supportlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex can reach: (vertex, root), for all vertices with a link to another.

    ``links`` has the columns a and b (long, not null); direction, repeats and
    loops do not matter. Each round hangs neighbours onto the smallest one,
    first those larger than a vertex, then the rest. The table never grows
    beyond its links, and paths shorten quickly whatever the shape. A vertex
    with many links is first reduced to one row per task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        # Larger neighbours of a vertex go to its smallest neighbour (or to itself).
        links = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        # A vertex and its smaller neighbours go to the smallest of them.
        lower = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(lower, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        new = _fingerprint(links)
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
