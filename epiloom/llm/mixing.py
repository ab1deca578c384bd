"""Mixing sources to target weights by Pareto order sampling (Rosen, 1997). Built-in functions only.

A source whose target is 2.4 times its size gives two certain copies of every document, and a sample
for the other 0.4. For that sample the documents are ranked by their random odds divided by their
inclusion odds, and taken in that order. Its size is fixed in words, so a source misses its target
by at most half a document, where independent draws would scatter around it.

No source is sorted whole: the ranks are counted into cells, and only the cell in which the sample
ends is sorted. Texts are read twice and never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from epiloom.functions.constants import constant
from epiloom.llm.frames import WORD_PATTERN, repartition_if_small, stored, text_or_empty
from epiloom.operators.ranking import number_rows
from epiloom.operators.skew import lookup_join

_MAX_INCLUSION_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    ``weights`` names each source's weight (others get 0), or is a pattern that repeats over the
    sources in code point order, null last. The targets share ``total_share`` of all words by
    weight, but stop at ``max_copies`` times their source's size; the excess goes to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total_share: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_copies) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def allocate_copies(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """One row per input row: doc_id, size (words), source_size, target, taken (words), copies and source.

    A null source is a source of its own. A null or blank text has size 0 and no copies. The draw
    follows from the seed and ``doc_id`` (or the text, where that is null), so reruns agree and
    repeated rows tie and are taken together. Other columns are ignored; no rows give no rows.
    """
    sized = stored(
        repartition_if_small(docs.select("doc_id", "source", "text")).select(
            "doc_id", "source", *_sampling_columns(mix)
        )
    )
    allocated = _with_copy_counts(sized, _build_sampling_plan(sized, mix))
    taken = (col("copies") * col("size")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", taken, "copies", "source"
    )


def mix_sources(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Each row, with its own columns only, as often as ``allocate_copies`` says."""
    sized = repartition_if_small(docs).select(
        struct("*").alias("row"), *_sampling_columns(mix)
    )
    allocated = _with_copy_counts(
        sized, _build_sampling_plan(stored(sized.drop("row")), mix)
    )
    return allocated.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _source_key(source: str | None) -> str:
    """A key that is never null and sorts like the sources, with null last."""
    return "~" if source is None else f"+{source}"


def _sampling_columns(mix: MixConfig) -> list[Column]:
    key = coalesce(concat(lit(_source_key("")), "source"), lit(_source_key(None)))
    bits = xxhash64(lit(mix.seed), "doc_id", when(isnull("doc_id"), col("text")))
    return [
        key.alias("source_key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        ((shiftrightunsigned(bits, 12) + 0.5) / float(2**52)).alias("draw"),
    ]


def _sampling_weight() -> Column:
    """Inclusion probabilities are in proportion to this, which mildly favours documents over fragments.

    It is a whole number, so that its sums do not depend on the order of the rows.
    """
    return F.round(100 * log1p("size")).cast("bigint")


def _sampling_rank() -> Column:
    """Random odds over inclusion odds, mapped to the range from 0 to 1 in the same order."""
    probability = least(
        zeroifnull(try_divide("sample_size", "mass")) * _sampling_weight(),
        lit(_MAX_INCLUSION_PROBABILITY),
    )
    against = col("draw") * (1 - probability)
    return against / (against + (1 - col("draw")) * probability)


def _rank_bucket() -> Column:
    return floor(_sampling_rank() * col("cells"))


def _with_copy_counts(sized: DataFrame, plan: DataFrame) -> DataFrame:
    sampled = (_rank_bucket() < col("last_cell")) | (
        _sampling_rank() <= col("last_rank")
    )
    copies = when(
        col("size") > 0, col("certain") + when(sampled, 1).otherwise(0)
    ).otherwise(0)
    return lookup_join(sized, plan, "source_key", "left").withColumn(
        "copies", copies.cast("int")
    )


def _build_sampling_plan(sized: DataFrame, mix: MixConfig) -> DataFrame:
    """For each source its target, its certain copies, and the cell and rank at which its sample ends."""

    def words_before(order: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source_key").orderBy(order)
        ) - col("words")

    targets = _compute_source_targets(sized, mix)
    ranked = lookup_join(sized.filter("size > 0"), targets, "source_key")
    ranked = ranked.select(
        "source_key",
        "size",
        "sample_size",
        _sampling_rank().alias("rank"),
        _rank_bucket().alias("cell"),
    )
    cells = ranked.groupBy("source_key", "sample_size", "cell").agg(
        F.sum("size").alias("words")
    )
    cells = cells.withColumn("missing", col("sample_size") - words_before("cell"))
    last_cells = stored(
        cells.filter("missing >= 0 AND missing < words").select(
            "source_key", "cell", "missing"
        )
    )
    inside = lookup_join(ranked, last_cells, ["source_key", "cell"])
    inside = inside.groupBy("source_key", "cell", "missing", "rank").agg(
        F.sum("size").alias("words")
    )
    # A document is taken if that brings the sample nearer to its size.
    inside = inside.withColumn(
        "taken", words_before("rank") + col("words") / 2 < col("missing")
    )
    ends = inside.groupBy("source_key").agg(
        F.max("cell").alias("last_cell"),
        F.max(when(col("taken"), col("rank"))).alias("last_rank"),
    )
    return stored(targets.join(ends, "source_key", "left"))


def _compute_source_targets(sized: DataFrame, mix: MixConfig) -> DataFrame:
    sources = sized.groupBy("source_key").agg(
        F.sum("size").alias("source_size"),
        F.sum(col("size") * _sampling_weight()).alias("mass"),
        ceil(sqrt(count("*"))).alias("cells"),
    )
    sources = _with_source_weights(sources, mix.weights).withColumn(
        "ceiling", col("source_size") * mix.max_copies
    )
    target = least(
        col("ceiling").cast("double"),
        col("weight") * _solve_words_per_weight(sources, mix),
    )
    certain = zeroifnull(floor(try_divide(target, "source_size")))
    sample_size = greatest(target - certain * col("source_size"), lit(0.0))
    return sources.withColumns(
        {"target": target, "certain": certain, "sample_size": sample_size}
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named = constant(
            {_source_key(source): weight for source, weight in weights.items()},
            "map<string, double>",
        )
        return stored(sources).withColumn(
            "weight", zeroifnull(try_element_at(named, "source_key"))
        )
    numbered, _ = number_rows(sources, ["source_key"])
    place = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", constant(list(weights), "array<double>")[place]
    )


def _solve_words_per_weight(sources: DataFrame, mix: MixConfig) -> float:
    """Share out the words, then again without the sources that are full, until no more fill up."""
    level, full_before = 0.0, None
    while True:
        is_full = col("weight") * level >= col("ceiling")
        words, full, full_words, open_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_full),
            F.sum(when(is_full, col("ceiling")).otherwise(0)),
            F.sum(when(~is_full, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if full == full_before or not open_weight:
            return level
        level = max(level, (mix.total_share * words - full_words) / float(open_weight))
        full_before = full
