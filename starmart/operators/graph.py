"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of the links (a, b); a component is named by its smallest id.

    Each vertex takes the smallest name among its neighbours and then the name of that name, so
    names travel twice as far in every pass; stars settle in two.
    """
    edges = materialize(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "edges")
    names = materialize(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                        .select("id", F.least("id", "low").alias("component")), "names")
    while True:
        heard = edges.join(names, edges.b == names.id).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("low"))
        near = names.join(heard, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "low").alias("via"))
        far = names.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        after = materialize(near.join(far, "via").select(
            "id", "old", F.least("via", "beyond").alias("component")), "names")
        names = after.select("id", "component")
        if after.where("old <> component").isEmpty():
            return names
