"""Inverted index over hash values, used to generate candidate pairs without an all-pairs join per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from epiloom.llm.frames import stored

# Long posting lists are salted into blocks of about this size to spread the pair join across tasks.
_POSTINGS_PER_BLOCK = 256


def build_inverted_index(
    items: DataFrame, values_col: str, min_overlap: Column
) -> DataFrame:
    """Build postings from items with ``doc_id``, ``size`` and an array of distinct values in ``values_col``.

    Uses prefix filtering: two items that share ``min_overlap`` values also share one outside the
    ``min_overlap - 1`` most frequent values of either, so those are not indexed. This keeps
    boilerplate out of the posting lists. Values unique to one item are also dropped.

    Each posting has value, doc_id, size, ``remaining`` (the number of the item's values that are at
    least as frequent) and ``pivot`` (the most typical list member, with the least unique content).
    """
    postings = items.select(
        "doc_id",
        "size",
        size(values_col).alias("length"),
        explode(values_col).alias("value"),
    )
    frequencies = stored(postings.groupBy("value").count().filter("count > 1"))
    by_item = postings.join(frequencies.hint("shuffle_hash"), "value").groupBy(
        "doc_id", "size", "length"
    )
    by_item = by_item.agg(
        sort_array(collect_list(struct("count", "value"))).alias("shared")
    )
    typicality = aggregate(
        "shared", lit(0.0), lambda acc, x: acc + 1 - 1 / x["count"]
    ) / col("length")
    prefix = F.slice(
        "shared.value",
        1,
        greatest(size("shared") - min_overlap + 1, lit(0)).cast("int"),
    )
    indexed = by_item.withColumns(
        {"typicality": typicality, "shared": size("shared"), "rarest": prefix}
    )
    indexed = indexed.select("*", posexplode("rarest").alias("place", "value"))
    indexed = stored(
        indexed.selectExpr(
            "value", "doc_id", "size", "shared - place AS remaining", "typicality"
        )
    )
    pivot = min_by("doc_id", struct(-col("typicality"), "doc_id"))
    pivots = (
        indexed.groupBy("value")
        .agg(pivot.alias("pivot"), count("*").alias("members"))
        .filter("members > 1")
    )
    return indexed.drop("typicality").join(stored(pivots.drop("members")), "value")


def generate_pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each non-pivot member (``first``) with the pivot of its posting list (``second``)."""
    return postings.filter("doc_id != pivot").selectExpr(
        "doc_id AS first", "pivot AS second"
    )


def get_unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the non-pivot postings of lists that still span several components after pivot pairs are verified.

    Adds each member's ``component_id`` and, per list, ``members`` (member count), ``smallest``
    (minimum size) and ``main_component`` (the component with the most members).
    """
    members = postings.filter("doc_id != pivot").join(components, "doc_id", "left")
    members = stored(
        members.withColumn("component_id", coalesce("component_id", "doc_id"))
    )
    component_stats = members.groupBy("value", "component_id").agg(
        count("*").alias("count"), F.min("size").alias("size")
    )
    list_stats = component_stats.groupBy("value").agg(
        count("*").alias("parts"),
        F.sum("count").alias("members"),
        F.min("size").alias("smallest"),
        max_by("component_id", struct("count", "component_id")).alias("main_component"),
    )
    return members.join(stored(list_stats.filter("parts > 1").drop("parts")), "value")


def generate_cross_component_pairs(
    postings: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Generate pairs (``first``, ``second``) that share a posting list but are in different components.

    ``postings`` is the output of ``get_unresolved_postings``. Members of a list's main component are
    never joined to each other. ``condition`` can reference the two sides as ``a.`` and ``b.``.
    """
    num_blocks = ceil(col("members") / _POSTINGS_PER_BLOCK)
    non_main = postings.filter("component_id != main_component")
    non_main = non_main.withColumn(
        "block", explode(sequence(lit(0).cast("bigint"), num_blocks - 1))
    )
    salted = postings.withColumn("block", pmod(xxhash64("doc_id"), num_blocks))
    pairs = non_main.alias("a").join(salted.alias("b"), ["value", "block"])
    pairs = pairs.filter(
        "b.component_id = b.main_component OR b.component_id < a.component_id"
    )
    return (pairs if condition is None else pairs.filter(condition)).selectExpr(
        "a.doc_id first", "b.doc_id second"
    )
