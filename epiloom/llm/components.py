"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from epiloom.llm.frames import stored


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the minimum reachable id, omitting the component roots.

    ``pairs_df`` has two id columns. The edge count never grows, and a path of n nodes converges in
    about log n iterations. Minimum neighbours are aggregated, materialized and joined back, which
    lets Spark split the skewed edges of a high-degree node across tasks.
    """
    oriented_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("other"),
    )
    edges_df = stored(oriented_df.filter("node != other").distinct())
    while True:
        neighbours_by_node = edges_df.union(edges_df.select("other", "node")).groupBy(
            "node"
        )
        min_neighbour_df = neighbours_by_node.agg(
            F.min("other").alias("lowest"), count("*").alias("degree")
        )
        min_neighbour_df = stored(min_neighbour_df.filter("lowest < node"))
        if not min_neighbour_df.filter("degree > 1").count():
            return edges_df.toDF("doc_id", "component_id")
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star_df = edges_df.join(
            min_neighbour_df.select(col("node").alias("other"), "lowest"),
            "other",
            "left",
        )
        large_star_df = large_star_df.select(
            "node", coalesce("lowest", "other").alias("other")
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        small_star_df = large_star_df.join(
            stored(large_star_df.groupBy("node").agg(F.min("other").alias("lowest"))),
            "node",
        )
        node = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
        edges_df = stored(
            small_star_df.select(
                node.alias("node"), col("lowest").alias("other")
            ).distinct()
        )
