"""Connected components of a graph given as a table of links.

Two steps alternate: every vertex links its larger neighbours, then its smaller ones, to the
smallest vertex it knows. Each keeps the components as they are and brings links closer to
stars around their smallest vertex; when nothing changes, the stars are the answer. Vertices
with very many links are no obstacle, since only minima are gathered per vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each row's ``b`` linked to the smallest vertex that ``a`` has, ``a`` itself included."""
    nearest = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
    return links.join(nearest, links["a"] == nearest["of"]).select("a", "b", "least")


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``links(a, b)`` that is not its component's smallest.

    Links have no direction; repeated links, links of a vertex to itself and links with a
    null end change nothing.
    """
    current = _distinct_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        larger = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _to_smallest(_distinct_links(larger))
        stars = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b")))
        current = _distinct_links(stars).checkpoint()
        row = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return current.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        state = tuple(row)
