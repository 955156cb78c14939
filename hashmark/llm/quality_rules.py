"""Rule-based text quality filtering using text statistics and distance to a language profile.

A language profile holds a character class histogram and a common word histogram. Each text is
compared with both using Jensen-Shannon distance, which ranges from 0 to 1. Evaluation takes a
single pass over the texts and needs no shuffle.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, expr

from hashmark.functions.quoting import text_literal
from hashmark.llm.exact_dedup import drop_exact_duplicates
from hashmark.llm.texts import (
    WORDS,
    with_columns_evaluated_once,
    collection_literal,
    select_id_and_text,
    with_original_row,
)
from hashmark.operators.frames import aggregate, with_columns, top_per_key
from hashmark.workspace import Stage, collect_bounded, temporary_tables

MAX_LANGUAGES = 2_000

# These four settings affect the cost of finding common words, but never the result.
OPENING_WORDS = 8
LONGEST_GUESS = 32
GUESSES_PER_WORD = 10
WORD_SLOTS = 4096

# Class order: a-z, whitespace, the classes below, then a catch-all for remaining symbols.
# Digits are grouped with punctuation so that dates and phone numbers do not look anomalous.
CHARACTER_CLASSES = {
    "capital": r"\p{Lu}",
    "other letter": r"\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}",
    "digit or punctuation": r"""\p{N}.,;:?'"()\p{Pd}\p{Pi}\p{Pf}""",
}
N_CLASSES = len(CHARACTER_CLASSES) + 3


@dataclass(frozen=True)
class LanguageProfile:
    """Character class and common word distributions for a language.

    `word_shares` has one extra entry that covers all words not in `words`.
    """

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by repeated 5-grams.
        max_class_distance: Maximum character class distance from the profile.
        max_word_distance: Maximum common word distance from the profile.
        class_guard: Minimum character count for the character class check to apply.
        word_guard: Minimum word count for the common word check to apply.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.17
    max_word_distance: float = 0.3
    class_guard: int = 64
    word_guard: int = 50


DEFAULT_LIMITS = QualityThresholds()


def _lang_expr(docs: DataFrame) -> str:
    return f"string({'lang' if 'lang' in docs.columns else 'NULL'}) AS lang"


def _array_sum(values: str, zero: str = "0D") -> str:
    return f"aggregate({values}, {zero}, (total, value) -> total + value)"


def _word_in(words: Iterable[str]) -> str:
    return f"word IN ({', '.join(map(text_literal, sorted(words) or ['']))})"


def _count_chars(characters: str) -> str:
    return f"length(regexp_replace(marks, {text_literal(f'[^{characters}]+')}, ''))"


def _with_char_class_ratios(df: DataFrame) -> DataFrame:
    """Add `class_shares` and character counts. `marks` is the text without spaces and a-z."""
    df = with_columns_evaluated_once(
        df,
        n_characters="length(text)",
        n_spaces="octet_length(text) - octet_length(replace(text, ' '))",
        marks="regexp_replace(text, '[a-z ]+', '')",
    )
    df = with_columns_evaluated_once(
        df,
        n_small="n_characters - n_spaces - length(marks)",
        word_chars=f"bigint(n_characters - n_spaces - {_count_chars(r'\s')})",
        listed=f"array({', '.join(map(_count_chars, CHARACTER_CLASSES.values()))})",
    )
    class_counts = f"""concat(array(n_small, n_characters - word_chars), listed,
        array(word_chars - n_small - {_array_sum("listed", "0")}))"""
    return with_columns_evaluated_once(
        df,
        class_shares=f"transform({class_counts}, n -> n / greatest(n_characters, 1))",
    )


def _hash_offset_pairs(first: str, second: str, ahead: int) -> str:
    """Build SQL that hashes each `first[i]` together with `second[i + ahead]`."""
    shifted = f"slice({second}, {ahead + 1}, size({second}))"
    return f"zip_with({first}, {shifted}, (a, b) -> xxhash64(a, b))"


def _with_repetition_counts(df: DataFrame) -> DataFrame:
    """Add `n_dup_lines` and `n_repeat_words`.

    N-grams are compared by 64-bit hash, and are only sorted for texts with a repeated 4-gram.
    """
    df = with_columns_evaluated_once(
        df,
        lines="filter(split(text, '\\n'), line -> line RLIKE r'\\S')",
        pairs=_hash_offset_pairs("words", "words", 1),
    )
    df = with_columns_evaluated_once(df, fours=_hash_offset_pairs("pairs", "pairs", 2))
    five_grams = f"slice({_hash_offset_pairs('fours', 'pairs', 3)}, 1, greatest(size(fours) - 4, 0))"
    df = with_columns_evaluated_once(
        df,
        hashes=f"if(size(array_distinct(fours)) < size(fours), {five_grams}, array())",
        low="shiftleft(1L, length(bin(size(fours)))) - 1",
    )
    # Integers sort much faster than structs, so pack each n-gram's position into its hash's low bits.
    sorted_keys = "sort_array(transform(hashes, (hash, at) -> hash & ~low | at))"
    df = with_columns_evaluated_once(
        df, places=f"transform({sorted_keys}, key -> int(key & low))"
    )
    duplicate_positions = """zip_with(places, slice(places, 2, size(places)),
        (at, next) -> if(hashes[at] = hashes[next], array(at, next), array()))"""
    df = with_columns_evaluated_once(
        df, starts=f"sort_array(flatten({duplicate_positions}))"
    )
    covered_word_counts = "zip_with(starts, slice(starts, 2, size(starts)), (at, next) -> least(next - at, 5))"
    return with_columns_evaluated_once(
        df,
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=_array_sum(covered_word_counts, "0L"),
    )


def jensen_shannon(first: str, second: str) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance between two arrays that each sum to 1."""
    overlap = "if(p > 0 AND q > 0, p * log2(p / (p + q)) + q * log2(q / (p + q)), 0D)"
    terms = f"zip_with({first}, {second}, (p, q) -> {overlap})"
    return f"sqrt(greatest(1 + {_array_sum(terms)} / 2, 0))"


def _with_word_frequencies(df: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `found`, which maps each vocabulary word in the text to its relative frequency."""
    df = with_columns_evaluated_once(
        df, common=f"filter(words, word -> {_word_in(vocabulary)})"
    )
    # After sorting and joining, each word forms a single run whose length gives its count.
    joined_words = "concat(' ', array_join(sort_array(common), '  '), ' ')"
    df = with_columns_evaluated_once(
        df, runs=f"regexp_extract_all({joined_words}, r'( [^ ]+ )\\1*+', 0)"
    )
    df = with_columns_evaluated_once(
        df, present="transform(runs, run -> ltrim(substring_index(run, ' ', 2)))"
    )
    frequency = "octet_length(run) / (octet_length(word) + 2) / n_words"
    frequencies = f"zip_with(present, runs, (word, run) -> {frequency})"
    return with_columns_evaluated_once(
        df, found=f"map_from_arrays(present, {frequencies})"
    )


def _with_nearest_profile(
    df: DataFrame, profiles: Sequence[LanguageProfile]
) -> DataFrame:
    """Add `nearest`, the profile with the lowest sum of both distances, or null if none exist."""
    df = _with_word_frequencies(
        df, {word for profile in profiles for word in profile.words}
    )
    profiles_literal = collection_literal(
        [
            {
                **asdict(profile),
                "places": {word: index for index, word in enumerate(profile.words)},
            }
            for profile in profiles
        ],
        "array<struct<lang string, class_shares array<double>, places map<string, int>,"
        " word_shares array<double>>>",
    )
    # map_zip_with returns the first map's keys in their original order, followed by any others.
    aligned_frequencies = "map_values(map_zip_with(known.places, found, (w, place, p) -> coalesce(p, 0D)))"
    histogram = f"slice({aligned_frequencies}, 1, size(known.places))"
    df = with_columns_evaluated_once(
        df, histograms=f"transform({profiles_literal}, known -> {histogram})"
    )
    full_histogram = f"concat(histogram, array(1 - {_array_sum('histogram')}))"
    distances = f"""zip_with({profiles_literal}, histograms, (known, histogram) -> struct(
        {jensen_shannon("class_shares", "known.class_shares")} AS class_distance,
        {jensen_shannon(full_histogram, "known.word_shares")} AS word_distance, known.lang AS lang))"""
    scored_profiles = f"transform({distances}, d -> struct(d.class_distance + d.word_distance, d AS d))"
    return with_columns_evaluated_once(df, nearest=f"array_min({scored_profiles}).d")


def _exceeds_threshold(
    distance: str, threshold: float, n_bins: int, sample_size: str, min_sample_size: int
) -> str:
    """Build a SQL predicate that checks whether `distance` exceeds `threshold`.

    To avoid penalizing short texts, allow twice the divergence expected from sampling noise.
    """
    sampling_noise = (
        f"{(n_bins - 1) / (8 * math.log(2))!r}D / greatest({sample_size}, 1)"
    )
    return f"{sample_size} >= {min_sample_size} AND pow({distance}, 2) > {threshold**2!r}D + 2 * {sampling_noise}"


def _with_quality_verdict(
    df: DataFrame, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
) -> DataFrame:
    df = with_columns(
        with_columns_evaluated_once(_with_char_class_ratios(df), words=WORDS),
        n_words="bigint(size(words))",
    )
    df = _with_nearest_profile(_with_repetition_counts(df), profiles)
    n_bins = max((len(profile.word_shares) for profile in profiles), default=1)
    languages = collection_literal(
        [profile.lang for profile in profiles], "array<string>"
    )
    is_too_short = f"n_words < {thresholds.min_words}"
    is_repetitive = f"100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    is_class_outlier = _exceeds_threshold(
        "nearest.class_distance",
        thresholds.max_class_distance,
        N_CLASSES,
        "n_characters",
        thresholds.class_guard,
    )
    is_word_outlier = _exceeds_threshold(
        "nearest.word_distance",
        thresholds.max_word_distance,
        n_bins,
        "n_words",
        thresholds.word_guard,
    )
    return with_columns(
        df,
        base_failed=f"{is_too_short} OR {is_repetitive}",
        reason=f"""CASE WHEN {is_too_short} THEN 'too_short' WHEN {is_repetitive} THEN 'repetitive'
            WHEN {is_class_outlier} THEN 'character_classes'
            WHEN {is_word_outlier} AND (lang IS NULL OR array_contains({languages}, lang))
            THEN 'common_words' END""",
    )


def _fit_char_class_profiles(texts: DataFrame, min_documents: int) -> list[Row]:
    """Collect median character class `shares` for languages with at least `min_documents` texts."""
    # Rounding limits the number of distinct values, which bounds the exact median's memory use.
    medians = (f"median(round(class_shares[{index}], 3))" for index in range(N_CLASSES))
    language_stats = aggregate(
        _with_char_class_ratios(texts).filter("word_chars > 0"),
        ["lang"],
        n_documents="count(*)",
        shares=f"array({', '.join(medians)})",
    ).filter(f"n_documents >= {min_documents:d}")
    return collect_bounded(language_stats, MAX_LANGUAGES, "languages")


def _explode_words(texts: DataFrame, langs: Sequence[str | None]) -> DataFrame:
    filtered_texts = texts.filter(
        f"exists({collection_literal(langs, 'array<string>')}, one -> one <=> lang)"
    )
    return filtered_texts.selectExpr("lang", f"explode({WORDS}) AS word")


def _get_top_words(counts: DataFrame, n_common: int) -> DataFrame:
    alphabetic_words = counts.filter(r"n > 1 AND word RLIKE '^[\\p{L}\\p{M}]+$'")
    return top_per_key(alphabetic_words, ["lang"], [desc("n"), "word"], n_common)


def _find_candidate_words(
    texts: DataFrame, langs: Sequence[str | None], n_per_lang: int, keep: Stage
) -> set[str]:
    """Return each language's most frequent words in text prefixes, including non-alphabetic ones."""
    prefixes = with_columns(texts, text=f"substring_index(text, ' ', {OPENING_WORDS})")
    counts = aggregate(_explode_words(prefixes, langs), ["lang", "word"], n="count(*)")
    repeated_words = keep(counts.filter(f"n > 1 AND length(word) <= {LONGEST_GUESS}"))
    candidates = top_per_key(repeated_words, ["lang"], [desc("n"), "word"], n_per_lang)
    return {row.word for row in candidates.collect()}


def _count_common_words(
    texts: DataFrame, langs: Sequence[str | None], n_common: int, keep: Stage
) -> tuple[dict[str | None, int], list[Row]]:
    """Return each language's total word count and its exact top words with their counts.

    Most of a vocabulary is rare words, so only candidates are counted individually and the rest
    are counted by hash bucket. A bucket's count is an upper bound for each of its words, so any top
    word missing from the candidates must be in a bucket whose count reaches the top-N cutoff. The
    words in those buckets are then recounted individually.
    """
    candidates = _find_candidate_words(texts, langs, GUESSES_PER_WORD * n_common, keep)
    bucket_expr = f"if({_word_in(candidates)}, NULL, pmod(hash(word), {WORD_SLOTS}))"
    words = with_columns(
        with_columns(_explode_words(texts, langs), slot=bucket_expr),
        word="if(slot IS NULL, word, NULL)",
    )
    counts = keep(aggregate(words, ["lang", "word", "slot"], n="count(*)"))
    word_totals = dict(aggregate(counts, ["lang"], n="sum(n)").collect())

    cutoff_words = _get_top_words(counts, n_common).filter(f"rank_no = {n_common:d}")
    cutoffs = cutoff_words.selectExpr("lang AS bar_lang", "n AS bar")
    buckets = counts.filter("slot IS NOT NULL").join(
        cutoffs, expr("lang <=> bar_lang"), "left"
    )
    heavy_buckets = aggregate(
        buckets.filter("n > 1 AND n >= coalesce(bar, 0)"),
        [],
        langs="collect_set(struct(lang)).lang",
        slots="collect_set(slot)",
    ).first()
    if heavy_buckets.slots:
        words_to_recount = with_columns(
            _explode_words(texts, heavy_buckets.langs), slot=bucket_expr
        )
        words_to_recount = words_to_recount.filter(
            col("slot").isin(heavy_buckets.slots)
        )
        counts = counts.union(
            aggregate(words_to_recount, ["lang", "word", "slot"], n="count(*)")
        )
    return word_totals, _get_top_words(counts, n_common).collect()


def fit_language_profiles(
    docs: DataFrame, n_common: int = 20, min_documents: int = 10
) -> list[LanguageProfile]:
    """Fit a profile for each `lang` with at least `min_documents` distinct, non-blank texts.

    The input may be noisy: texts are deduplicated and character class ratios are medians. Common
    words are alphabetic and case-sensitive. A null or missing `lang` is treated as its own
    language. Empty input returns no profiles.
    """
    with temporary_tables(docs.sparkSession) as stage_temp:
        texts = drop_exact_duplicates(
            select_id_and_text(docs, _lang_expr(docs)), stage_temp
        )
        class_profiles = _fit_char_class_profiles(texts, min_documents)
        word_totals, top_words = _count_common_words(
            texts, [row.lang for row in class_profiles], n_common, stage_temp
        )

    def build_profile(lang: str | None, class_shares: list[float]) -> LanguageProfile:
        ranked_words = sorted(
            (row.rank_no, row.word, row.n) for row in top_words if row.lang == lang
        )
        word_shares = [n / word_totals[lang] for _, _, n in ranked_words]
        return LanguageProfile(
            lang,
            [share / (sum(class_shares) or 1) for share in class_shares],
            [word for _, word, _ in ranked_words],
            [*word_shares, 1 - sum(word_shares)],
        )

    sorted_profiles = sorted(
        class_profiles, key=lambda row: (row.lang is None, row.lang)
    )
    return [build_profile(row.lang, row.shares) for row in sorted_profiles]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each row's counts, distances, `kept` flag and first rejection `reason`, if any.

    Each text is compared with its nearest profile regardless of its `lang`, with ties broken by
    language name. The common word check is skipped if the declared language has no profile. With no
    profiles, only the count-based rules apply. Null and empty texts are rejected as too short, and
    long texts are not truncated. Rows with null or duplicate IDs are each evaluated, and empty
    input returns no rows. Columns other than `doc_id`, `text` and `lang` are ignored.
    """
    return _with_quality_verdict(
        select_id_and_text(docs, _lang_expr(docs)), profiles, thresholds
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            f"bigint({_count_chars('#*$%&|<>')}) AS n_symbols",
        ),
        *(
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "reason IS NULL AS kept",
            "reason",
        ),
        *(
            "nearest.lang AS nearest_lang",
            "nearest.class_distance",
            "nearest.word_distance",
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality` unchanged, regardless of their column names."""
    evaluated_docs = _with_quality_verdict(
        with_original_row(docs, _lang_expr(docs)), profiles, thresholds
    )
    return evaluated_docs.filter("reason IS NULL").select("original.*")
