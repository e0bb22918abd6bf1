"""Quality filters that compare each document with a per-language reference, using only built-in Spark functions.

Each document has two histograms: one over character classes and one over its language's most common words. The
references are the same histograms computed over the corpus. A document is rejected if either histogram is too far
from its reference by Jensen-Shannon distance, or if it fails the base rules on length and repetition.

Texts are read twice and never shuffled. Word counts and references use partial aggregation, so the corpus can be
heavily skewed towards one language.

Texts are never truncated. Each input row produces one output row, so duplicates are preserved and empty input produces
empty output. Only the columns in ``keep`` pass through, and a result column replaces one of the same name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tastemill.frames import with_sql_columns, aggregate_by
from tastemill.llm.blocks import ID_ONLY, packed, expand_passthrough
from tastemill.workspace import staged, staged_for_lookup

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each character is counted in the first class it matches. Whitespace and unmatched characters form two more classes.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "upper": r"\p{Lu}",
    "caseless": r"\p{L}\p{M}",
    "symbols": "#*$%&|<>",
    "digits": r"\p{N}",
    "stops": ".,",
    "punctuation": r"\p{P}",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    It needs at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in repeated trigrams.
    Distances range from 0 to 1 and their limits are asymptotic: a finite text is also allowed ``noise_margin`` times
    the divergence expected from sampling noise. References with fewer than ``min_reference_words`` words are ignored.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_common_words: int = 24
    max_character_distance: float = 0.18
    max_word_distance: float = 0.2
    noise_margin: float = 1.5
    min_reference_words: int = 2_000


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Score each ``text`` against the other documents with the same ``lang``.

    Returns the ``BASE_COUNTS``, ``base_failed``, ``kept``, ``character_distance`` and ``word_distance``. Words are
    split on ASCII whitespace, and a null text has none. A distance is null and ignored if the text or the reference
    is too short. Documents with no ``lang`` could be in any language, so only their characters are compared.
    """
    texts = documents.select(
        packed(keep),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("lang", "text")
        ),
    )
    texts = with_sql_columns(
        texts, spaced=r"' ' || regexp_replace(text, r'[\x09-\x0D]', ' ') || ' '"
    )
    texts = with_sql_columns(texts, words="array_remove(split(spaced, ' '), '')")
    with_common_words = texts.join(
        staged_for_lookup(_common_words(texts, rules)), "lang", "left"
    )
    features = _word_histogram(
        _character_histogram(_compute_repetition_stats(with_common_words)), rules
    )
    base_failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    profiles = staged(
        with_sql_columns(
            features, **{name: f"bigint({name})" for name in BASE_COUNTS}
        ).selectExpr(
            "passed",
            "lang",
            *BASE_COUNTS,
            f"{base_failed_sql} AS base_failed",
            "n_chars",
            "character_counts",
            "word_counts",
        )
    )
    scored = with_sql_columns(
        profiles.join(
            staged_for_lookup(_reference_distributions(profiles, rules)), "lang", "left"
        ),
        character_distance=_jensen_shannon_distance(
            "character_counts", "n_chars", "character_shares", rules
        ),
        word_distance=_jensen_shannon_distance(
            "word_counts", "n_words", "word_shares", rules
        ),
    )
    outlier_conditions = (
        _exceeds_distance_limit(
            "character_distance",
            rules.max_character_distance,
            "character_counts",
            "n_chars",
            rules,
        ),
        _exceeds_distance_limit(
            "word_distance", rules.max_word_distance, "word_counts", "n_words", rules
        ),
    )
    flagged = with_sql_columns(
        scored, kept=f"NOT (base_failed OR {' OR '.join(outlier_conditions)})"
    )
    return expand_passthrough(
        flagged,
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def _common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the most frequent alphabetic words per language, breaking ties in ascending lexicographic order."""
    # With a plain explode, Spark would infer a non-empty filter that splits each text two more times.
    counts = aggregate_by(
        texts.selectExpr("lang", "explode_outer(words) AS word"),
        ["lang", "word"],
        n="count(*)",
    )
    # Referencing the count prevents predicate pushdown below the aggregation, so the regex runs once per distinct word.
    alphabetic_words = counts.filter(r"IF(word RLIKE r'^\p{L}+\z', n, 0) > 0")
    ranked = with_sql_columns(
        alphabetic_words,
        place="row_number() OVER (PARTITION BY lang ORDER BY n DESC, word)",
    )
    top_words = ranked.filter(f"place <= {rules.n_common_words}")
    return aggregate_by(top_words, ["lang"], common="sort_array(collect_list(word))")


def _compute_repetition_stats(texts: DataFrame) -> DataFrame:
    """Count duplicate lines and the words covered by repeated trigrams. Sorting makes equal trigrams adjacent."""
    df = with_sql_columns(
        texts,
        n_words="size(words)",
        lines=r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
        second="slice(words, 2, size(words))",
        third="slice(words, 3, size(words))",
        at="sequence(0, size(words))",
    )
    df = with_sql_columns(df, runs="sort_array(arrays_zip(words, second, third, at))")
    same_trigram = "this.third = next.third AND this.second = next.second AND this.words = next.words"
    pair_positions = "sequence(this.at, this.at + 2) || sequence(next.at, next.at + 2)"
    repeated_positions = f"flatten(zip_with(runs, slice(runs, 2, n_words), (this, next) -> IF({same_trigram}, {pair_positions}, array())))"
    return with_sql_columns(
        df,
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_repeat_words=f"size(array_distinct({repeated_positions}))",
    )


def _character_histogram(texts: DataFrame) -> DataFrame:
    """Count characters per class by stripping each class in turn, most common first so later passes scan less."""
    df = with_sql_columns(texts, n_chars="length(text)", rest="array_join(words, '')")
    df = with_sql_columns(df, word_chars="length(rest)")
    for name, pattern in CHARACTER_CLASSES.items():
        df = with_sql_columns(
            df,
            n_before="length(rest)",
            rest=f"regexp_replace(rest, r'[{pattern}]+', '')",
        )
        df = with_sql_columns(df, **{f"n_{name}": "n_before - length(rest)"})
    counts = ", ".join(f"n_{name}" for name in CHARACTER_CLASSES)
    return with_sql_columns(
        df, character_counts=f"array({counts}, n_chars - word_chars, length(rest))"
    )


def _word_histogram(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Count each common word, with a final bin for all other words.

    A text's common words are concatenated, each padded with a space on both sides, and a word's count is derived from
    the change in length when it is removed. This is several times faster than evaluating a lambda per word.
    """
    pattern_sql = "' (?:' || concat_ws('|', common) || ')(?= )'"
    df = with_sql_columns(
        texts,
        hits=f"array_join(regexp_extract_all(spaced, {pattern_sql}, 0), ' ') || ' '",
    )
    count_sql = "(octet_length(hits) - octet_length(replace(hits, ' ' || word || ' '))) DIV (octet_length(word) + 2)"
    zeros_sql = f"array_repeat(0L, {rules.n_common_words})"
    df = with_sql_columns(
        df,
        each=f"zip_with(coalesce(common, array()), {zeros_sql}, (word, zero) -> coalesce({count_sql}, zero))",
    )
    return with_sql_columns(
        df,
        word_counts="array_append(each, aggregate(each, bigint(n_words), (rest, n) -> rest - n))",
    )


def _reference_distributions(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's mean distributions over its typical documents. Duplicate texts count once.

    Low-quality outliers would bias a plain mean. A document is therefore typical only if it passes the base rules and
    its character distance from an initial, untrimmed mean is at most the average for its language.
    """
    valid_profiles = staged(
        profiles.filter("NOT base_failed AND n_words > 0").drop("passed").distinct()
    )
    distance = _jensen_shannon_distance(
        "character_counts", "n_chars", "character_shares", rules
    )
    scored = with_sql_columns(
        valid_profiles.join(
            staged_for_lookup(_mean_distributions(valid_profiles, rules)), "lang"
        ),
        distance=distance,
    )
    mean_distances = staged_for_lookup(
        aggregate_by(scored, ["lang"], usual="round(avg(distance), 9)")
    )
    references = _mean_distributions(
        scored.join(mean_distances, "lang").filter("distance <= usual"), rules
    )
    return references.filter(f"reference_words >= {rules.min_reference_words}")


def _mean_distributions(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    def build_mean_sql(counts: str, n_bins: int, total: str) -> str:
        return f"array({', '.join(f'avg({counts}[{i}] / {total})' for i in range(n_bins))})"

    return aggregate_by(
        profiles,
        ["lang"],
        reference_words="sum(n_words)",
        character_shares=build_mean_sql(
            "character_counts", len(CHARACTER_CLASSES) + 2, "n_chars"
        ),
        word_shares=f"IF(lang = '', NULL, {build_mean_sql('word_counts', rules.n_common_words + 1, 'n_words')})",
    )


def _jensen_shannon_distance(
    counts: str, total: str, reference: str, rules: QualityRules
) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance, rounded so that summation order can't change the outcome."""
    observed = f"transform({counts}, n -> n / {total})"
    terms = "IF(p > 0, p * log2(2 * p / (p + q)), 0) + IF(q > 0, q * log2(2 * q / (p + q)), 0)"
    divergence = f"aggregate(zip_with({observed}, {reference}, (p, q) -> {terms}), 0D, (so_far, term) -> so_far + term) / 2"
    return f"IF(n_words >= {max(1, rules.min_words)}, round(sqrt(abs({divergence})), 9), NULL)"


def _exceeds_distance_limit(
    distance: str, limit: float, counts: str, total: str, rules: QualityRules
) -> str:
    """Build a SQL predicate for whether ``distance`` exceeds ``limit`` after allowing for sampling noise.

    A sample of size n over k bins diverges from its source distribution by about (k - 1) / (8 n ln 2) bits.
    """
    sampling_noise = f"try_divide(size({counts}) - 1, 8 * ln(2) * {total})"
    return f"coalesce(pow({distance}, 2) > {limit**2} + {rules.noise_margin} * {sampling_noise}, false)"
