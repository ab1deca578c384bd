"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as DataFrames.

The root predicts a word from its smoothed count. A longer context has its own probabilities for its
frequent next words and backs off to its suffix for the rest. A context is retained only if its
divergence from the suffix's distribution exceeds the complexity penalty for the extra parameters.
"""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    log10,
    substring_index,
    when,
    zeroifnull,
)

from epiloom.llm.frames import stored, stored_briefly
from epiloom.session import create_small_dataframe

# Additive smoothing at the root, applied to every token and to the single unknown token.
PSEUDO_COUNT = 0.1
WEIGHT_COLUMNS = ("known", "base", "gain", "deeper")

_RETAINED_CONTEXT_SCHEMA = "context string, total bigint, backoff double, deeper int"


class SuffixTreeLevel(NamedTuple):
    """The frequent token ``sequences`` of length n and the ``retained`` contexts of length n - 1.

    Each sequence has a ``count`` and the ``probability`` of its last token given a context of ``depth`` tokens.
    Each context has an occurrence count (``total``), a ``backoff`` weight that scales the probabilities of
    rare next tokens, and the number of tokens it adds to its longest retained suffix (``deeper``).
    """

    sequences: DataFrame
    retained: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """``vocabulary`` holds each token's ``word`` and ``count``; level n holds frequent sequences of n + 1 tokens."""

    vocabulary: DataFrame
    levels: tuple[SuffixTreeLevel, ...]

    @classmethod
    def root(
        cls, vocabulary: DataFrame, min_count: int, denominator: float
    ) -> "SuffixTree":
        """Build a root-only tree (a unigram model)."""
        sequences = vocabulary.filter(col("count") >= min_count).select(
            col("word").alias("sequence"),
            "count",
            ((col("count") + PSEUDO_COUNT) / denominator).alias("probability"),
            lit(0).alias("depth"),
        )
        return cls(
            vocabulary,
            (
                SuffixTreeLevel(
                    sequences,
                    create_small_dataframe(
                        vocabulary.sparkSession, [], _RETAINED_CONTEXT_SCHEMA
                    ),
                ),
            ),
        )

    def deepened(
        self, frequent_sequences: DataFrame, penalty: float, prior: float
    ) -> "SuffixTree":
        """Return the tree extended by one level, given the ``count`` of each frequent ``sequence`` at that level.

        A context is retained if its count times its Kullback-Leibler divergence from its suffix exceeds
        ``penalty`` times its number of frequent next tokens. Its probabilities are smoothed with ``prior``
        pseudo-observations from its suffix's distribution.
        """
        previous_sequences = self.levels[-1].sequences
        depth = len(self.levels)
        suffixes = previous_sequences.select(
            col("sequence").alias("suffix"),
            col("probability").alias("inherited"),
            "depth",
        )
        continuations = frequent_sequences.withColumn(
            "suffix", substring_index("sequence", " ", -depth)
        )
        with stored_briefly(
            continuations.join(suffixes.hint("shuffle_hash"), "suffix").drop("suffix")
        ) as continuations:
            continuations = continuations.withColumn(
                "context", substring_index("sequence", " ", depth)
            )
            retained_contexts = stored(
                _prune_contexts(
                    continuations, previous_sequences, depth, penalty, prior
                )
            )
            smoothed_probability = (col("count") + prior * col("inherited")) / (
                col("total") + prior
            )
            sequences = continuations.join(retained_contexts, "context", "left").select(
                "sequence",
                "count",
                coalesce(smoothed_probability, "inherited").alias("probability"),
                (col("depth") + zeroifnull("deeper")).alias("depth"),
                log10(smoothed_probability / (col("inherited") * col("backoff"))).alias(
                    "gain"
                ),
            )
            return SuffixTree(
                self.vocabulary,
                (*self.levels, SuffixTreeLevel(stored(sequences), retained_contexts)),
            )

    def weights(self) -> DataFrame:
        """Return each ``sequence`` that affects a score, with its ``count`` and per-occurrence ``WEIGHT_COLUMNS``.

        An in-vocabulary token counts as ``known`` and adds ``base`` to the unknown token's log10 probability.
        A retained context adds its log10 backoff weight as ``gain``, and each frequent continuation adds the
        correction from the backed-off probability to its own. Summed over a token's contexts, ``gain`` therefore
        gives the prediction of the longest retained context, and ``deeper`` gives that context's length.
        """
        base = log10(col("count") / PSEUDO_COUNT + 1).alias("base")
        weight_dfs = [
            self.vocabulary.select(
                col("word").alias("sequence"), "count", lit(1).alias("known"), base
            )
        ]
        context_exprs = [
            "context AS sequence",
            "total AS count",
            "log10(backoff) AS gain",
            "deeper",
        ]
        weight_dfs += [
            level.retained.selectExpr(context_exprs) for level in self.levels
        ]
        weight_dfs += [
            level.sequences.select("sequence", "count", "gain").dropna()
            for level in self.levels[1:]
        ]
        all_weights = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), weight_dfs
        )
        weight_sums = [zeroifnull(F.sum(name)).alias(name) for name in WEIGHT_COLUMNS]
        return all_weights.groupBy("sequence").agg(
            F.max("count").alias("count"), *weight_sums
        )


def _prune_contexts(
    continuations: DataFrame,
    previous_sequences: DataFrame,
    depth: int,
    penalty: float,
    prior: float,
) -> DataFrame:
    count, total = col("count"), col("total")
    contexts = continuations.groupBy("context").agg(
        F.count("*").alias("followers"),
        F.sum(count).alias("followed"),
        F.sum(count * log(count / col("inherited"))).alias("surprise"),
        (1 - F.sum("inherited")).alias("others_inherit"),
        (depth - F.max("depth")).alias("deeper"),
    )
    totals = previous_sequences.select(
        col("sequence").alias("context"), count.alias("total")
    )
    rare_count = total - col("followed")
    scaled_rare_count = when(rare_count > 0, rare_count / col("others_inherit"))
    divergence = (
        col("surprise")
        + zeroifnull(rare_count * log(scaled_rare_count))
        - total * log(total)
    )
    backoff = (zeroifnull(scaled_rare_count) + prior) / (total + prior)
    retained_contexts = (
        contexts.hint("shuffle_hash")
        .join(totals, "context")
        .filter(divergence > penalty * col("followers"))
    )
    return retained_contexts.select(
        "context", "total", backoff.alias("backoff"), "deeper"
    )
