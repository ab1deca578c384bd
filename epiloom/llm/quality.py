"""Quality rules: how far a document's characters and common words are from those of its language.

Menus, symbol noise and shouting differ from prose in two cheap histograms: the classes of their
characters, and their use of the language's most common words. Both are compared with a reference
by Jensen-Shannon distance. Built-in functions only; judging a document needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epiloom.functions.constants import constant
from epiloom.llm.frames import (
    WHITE_SPACE,
    WORD_PATTERN,
    let,
    repartition_if_small,
    stored,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from epiloom.operators.ranking import top_n_per_key

# Small and caseless letters, white space, capitals, digits, the punctuation of prose and markup
# symbols. A last class holds every other character.
CHARACTER_CLASSES = {
    "small": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": WHITE_SPACE,
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}""",
    "symbol": "#*$%&|<>",
}
UNLABELLED = "und"

_REFERENCES_SCHEMA = "array<struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"


@dataclass(frozen=True)
class QualityRules:
    """The limits that a kept document stays within. Distances run from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.15
    max_word_distance: float = 0.18
    # Chance, or one phone number, moves a text of n words by a divergence in proportion to 1 / n.
    # Together, the two divergences may exceed their limits by this many bits over n.
    short_text_allowance: float = 7.0


@dataclass(frozen=True)
class LanguageProfile:
    """A language's shares of the character classes, and of its common words followed by all others."""

    lang: str
    classes: Sequence[float]
    words: Sequence[str]
    shares: Sequence[float]


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 16,
    longest_word: int = 6,
    min_words: int = 500,
    min_share: float = 1e-4,
) -> list[LanguageProfile]:
    """The references of the languages in ``lang``, from all documents; a null label counts as ``und``.

    Common words are the most frequent ones of at most ``longest_word`` characters that hold a
    letter. Class shares are medians over documents, which junk does not shift. A language needs
    ``min_words`` words and ``min_share`` of all words, so there are at most ``1 / min_share``.
    """
    texts = repartition_if_small(
        docs.select(coalesce("lang", lit(UNLABELLED)).alias("lang"), "text")
    ).filter("text != ''")
    words = texts.select("lang", explode(extract_words(col("text"))).alias("word"))
    counts = stored(
        words.groupBy(
            "lang", when(length("word") <= longest_word, words.word).alias("word")
        ).count()
    )
    enough = max(min_words, min_share * (counts.agg(F.sum("count")).first()[0] or 0))
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") >= enough)
    )
    common = top_n_per_key(
        counts.filter(counts.word.rlike(r"\p{L}")),
        ["lang"],
        [desc("count"), "word"],
        common_words,
    )
    lists = common.groupBy("lang").agg(
        sort_array(collect_list(struct("word", "count"))).alias("common")
    )
    references = []
    for row in (
        totals.join(_compute_median_class_shares(texts), "lang")
        .join(lists, "lang")
        .collect()
    ):
        shares = [count / row.total for _, count in row.common]
        classes = [share / (sum(row.classes) or 1) for share in row.classes]
        common_list = [word for word, _ in row.common]
        references.append(
            LanguageProfile(
                row.lang, classes, common_list, [*shares, max(1 - sum(shares), 0.0)]
            )
        )
    return sorted(references, key=lambda reference: reference.lang)


def _compute_median_class_shares(texts: DataFrame) -> DataFrame:
    # Rounding leaves few distinct values, so the exact median needs little memory.
    shares = let(_count_character_classes(col("text")), _normalize_counts)
    rounded = with_struct_fields(
        texts,
        struct(transform(shares, lambda share: F.round(share, 3)).alias("shares")),
    )
    medians = [
        median(col("shares")[place]) for place in range(len(CHARACTER_CLASSES) + 1)
    ]
    return rounded.groupBy("lang").agg(array(*medians).alias("classes"))


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add each document's counts, distances and verdict, in place of columns of the same names.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal
    an earlier one) and ``n_repeat_words`` (words in three-word windows that occur twice or more).
    ``base_failed`` marks texts that are too short or repetitive for their histograms to mean
    anything; they get no distances. The others get ``class_distance`` and ``word_distance`` from
    ``reference_lang``: their own language if they pass for it, else the nearest, the first by name
    in a tie. ``kept`` says whether they pass; without any reference they all do.

    Every row is judged whole and by itself. A null or empty text has no words and is not kept.
    """
    return with_struct_fields(
        repartition_if_small(docs), _build_assessment(references, rules)
    )


def filter_quality(
    docs: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with their own columns only."""
    judged = assess_quality(
        docs.select(struct("*").alias("row"), "text", "lang"), references, rules
    )
    return judged.filter("kept").select("row.*")


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """The distance, from 0 to 1, between two arrays of shares that each add up to 1."""

    def towards_mean(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other))).otherwise(0.0)

    terms = zip_with(
        first, second, lambda p, q: towards_mean(p, q) + towards_mean(q, p)
    )
    return sqrt(greatest(_array_sum(terms) / 2, lit(0.0)))


def _build_assessment(
    references: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    text = text_or_empty()

    def judged(words: Column, classes: Column, counts: Column) -> Column:
        n_words = counts["n_words"]
        failed = (n_words < rules.min_words) | (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
        )

        def verdict(nearest: Column) -> Column:
            result = counts.withField("base_failed", failed)
            result = result.withField(
                "kept", ~failed & coalesce(nearest["excess"] <= 0, lit(True))
            )
            for name in ("reference_lang", "class_distance", "word_distance"):
                result = result.withField(name, nearest[name])
            return result

        return let(
            when(
                ~failed & (n_words > 0),
                _find_nearest_profile(words, classes, references, rules),
            ),
            verdict,
        )

    def counted(words: Column, classes: Column) -> Column:
        return let(
            _compute_text_counts(text, words, classes),
            lambda counts: judged(words, classes, counts),
        )

    return let(
        extract_words(text),
        lambda words: let(
            _count_character_classes(text), lambda classes: counted(words, classes)
        ),
    )


def _compute_text_counts(text: Column, words: Column, classes: Column) -> Column:
    of_class = {name: classes[place] for place, name in enumerate(CHARACTER_CLASSES)}
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": _array_sum(classes) - of_class["space"],
        "n_symbols": of_class["symbol"],
        "n_dup_lines": let(
            worded_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Each window becomes one number, its hash above its place. Sorting these puts equal windows side
    by side, where their words are compared, so a long text costs n log n."""

    def covered(place_mask: Column) -> Column:
        def window(start: Column) -> Column:
            hashed = xxhash64(words[start], words[start + 1], words[start + 2])
            return hashed.bitwiseOR(place_mask) - start

        def count(windows: Column) -> Column:
            def places(n: Column) -> Column:
                first, second = (
                    (windows[at].bitwiseOR(place_mask) - windows[at]).cast("int")
                    for at in (n - 1, n)
                )
                one, other = (
                    array(*[words[start + step] for step in range(3)])
                    for start in (first, second)
                )
                return when(
                    one == other,
                    array(
                        *[
                            start + step
                            for start in (first, second)
                            for step in range(3)
                        ]
                    ),
                )

            def is_tie(n: Column) -> Column:
                return windows[n].bitwiseOR(place_mask) == windows[n - 1].bitwiseOR(
                    place_mask
                )

            ties = F.filter(sequence(lit(1), size(windows) - 1), is_tie)
            return size(array_distinct(flatten(array_compact(transform(ties, places)))))

        return let(
            sort_array(transform(sequence(lit(0), size(words) - 3), window)), count
        )

    return let(F.pow(2, ceil(log2(size(words)))).cast("bigint") - 1, covered)


def _count_character_classes(text: Column) -> Column:
    """Each class is counted by removing it. Most of a text is a-z and spaces, which go first, in long runs."""

    def by_removal(rest: Column, classes: list[str]) -> Column:
        if not classes:
            return array(length(rest))
        return let(
            regexp_replace(rest, f"[{classes[0]}]+", ""),
            lambda left: concat(
                array(length(rest) - length(left)), by_removal(left, classes[1:])
            ),
        )

    def counts(rest: Column, spaces: Column) -> Column:
        plain = array(octet_length(text) - octet_length(rest) - spaces, spaces)
        others = by_removal(rest, list(CHARACTER_CLASSES.values()))
        return zip_with(plain, others, lambda some, more: coalesce(some, lit(0)) + more)

    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    return let(
        regexp_replace(text, "[a-z ]+", ""),
        lambda rest: let(n_spaces, lambda spaces: counts(rest, spaces)),
    )


def _find_nearest_profile(
    words: Column,
    classes: Column,
    references: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Column:
    def beyond(distance: Column, limit: float) -> Column:
        return greatest(distance**2 - limit**2, lit(0.0))

    def word_shares(common: Column) -> Column:
        def shares(found: Column) -> Column:
            each = transform(
                common, lambda word: size(found) - size(array_remove(found, word))
            )
            return let(
                each,
                lambda counts: _normalize_counts(
                    concat(counts, array(size(words) - _array_sum(counts)))
                ),
            )

        of_any_language = sorted(
            {word for reference in references for word in reference.words}
        )
        return let(F.filter(words, lambda word: word.isin(of_any_language)), shares)

    def compared(reference: Column) -> Column:
        def result(distances: Column) -> Column:
            over = beyond(distances[0], rules.max_class_distance) + beyond(
                distances[1], rules.max_word_distance
            )
            return struct(
                (over - rules.short_text_allowance / size(words)).alias("excess"),
                distances[1].alias("word_distance"),
                distances[0].alias("class_distance"),
                reference["lang"].alias("reference_lang"),
            )

        of_classes = jensen_shannon_distance(
            _normalize_counts(classes), reference["classes"]
        )
        of_words = jensen_shannon_distance(
            word_shares(reference["words"]), reference["shares"]
        )
        return let(array(of_classes, of_words), result)

    every = constant(
        [asdict(reference) for reference in references], _REFERENCES_SCHEMA
    )
    labelled = F.filter(
        every, lambda reference: reference["lang"] == coalesce("lang", lit(UNLABELLED))
    )
    return let(
        array_min(transform(labelled, compared)),
        lambda own: when(own["excess"] <= 0, own).otherwise(
            array_min(transform(every, compared))
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts), lambda total: transform(counts, lambda count: count / total)
    )
