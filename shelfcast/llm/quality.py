"""Filter out documents that are too short, too repetitive, or match no language profile.

A language profile consists of a character class histogram and a histogram of its most common
words. Document histograms are compared with these by Jensen-Shannon distance. Languages with too
little text for a profile fall back to script-neutral character classes pooled over the corpus.
"""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    percentile,
    pmod,
    reduce,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from shelfcast.llm.arrays import SLICE_BYTES, byte_lengths, split_batches
from shelfcast.llm.documents import doc_id, valid_utf8_text
from shelfcast.llm.text_statistics import CHARACTER_CLASSES, TextStatistics
from shelfcast.operators.skew import salted_join
from shelfcast.sources.scratch import Scratch, materialize

# Maximum number of profiles shipped in the UDF closure. Larger sets use an equivalent join.
CARRIED_PROFILES = 1_000
_PROFILES_PER_PAGE = 32

_FIT_METRICS = ("strain", "class_distance", "word_distance")
_FIT_SCHEMA = ", ".join(f"{name} double" for name in _FIT_METRICS)
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"base_failed boolean, kept boolean, {_FIT_SCHEMA}"
)
_COUNTS_SCHEMA = "lang string, kind string, item string, count long"
_WORD, _ALL_WORDS = "word", "all words"

# Scripts differ in whether they have case, and in whether spaces or punctuation separate words.
_NEUTRAL_CLASSES = (
    "lower letter",
    "space punctuation",
    "upper",
    "digit",
    "symbol",
    "other",
)
_TO_NEUTRAL = np.int64(
    [[c in n.split() for n in _NEUTRAL_CLASSES] for c in CHARACTER_CLASSES]
)
# In a cased script, a common-word share below this threshold suggests random letters.
_MIN_COMMON_SHARE = 0.03


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Attributes:
        min_words: Base rule: minimum word count.
        max_repeat_percent: Base rule: maximum percentage of words in repeated 5-grams.
        max_class_distance: Maximum distance for the character class histogram.
        max_word_distance: Maximum distance for the common-word histogram.
        min_characters_to_compare: Minimum character count for the character class check to apply.
        min_words_to_compare: Minimum word count for the common-word check to apply.
        noise_allowance: Tolerance for sampling noise in short texts. Each squared threshold is
            raised by this multiple of the divergence expected at the document's length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.18
    max_word_distance: float = 0.27
    min_characters_to_compare: int = 300
    min_words_to_compare: int = 50
    noise_allowance: float = 2.0

    def base_failed(self, stats: TextStatistics) -> np.ndarray:
        """Return a boolean mask of the texts that fail a base rule."""
        is_repetitive = (
            100 * stats.n_repeat_words > self.max_repeat_percent * stats.n_words
        )
        return (stats.n_words < self.min_words) | is_repetitive


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of ``CHARACTER_CLASSES`` and ``common_words`` in a language.

    The last entry of ``word_shares`` covers all other words.
    """

    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


Profiles = Mapping[str, LanguageProfile]


@dataclass(frozen=True, eq=False)
class ProfileTable(Profiles):
    """Mapping from language to profile, backed by a DataFrame because its size is unbounded.

    Attributes:
        table: ``lang`` and its ``profile``, a struct with the fields of ``LanguageProfile``.
        pooled: Shares of ``CHARACTER_CLASSES`` across all languages, or None if there was no text.
    """

    table: DataFrame
    pooled: list[float] | None

    def __getitem__(self, lang: str) -> LanguageProfile:
        row = self.table.where(col("lang") == lang).first()
        if row is None:
            raise KeyError(lang)
        return LanguageProfile(*row["profile"])

    def __iter__(self) -> Iterator[str]:
        return (
            row["lang"]
            for row in self.table.select("lang").sort("lang").toLocalIterator()
        )

    def __len__(self) -> int:
        return self.table.count()


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the distance, in [0, 1], from each row of counts to a shared or per-row histogram."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(shares / shares.sum(axis=-1, keepdims=True), p.shape)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=1)

    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def fit_language_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    common_words: int = 16,
    min_language_words: int = 2_000,
) -> ProfileTable:
    """Fit one profile per ``lang`` on all documents that pass the base rules.

    Class shares are medians across documents, making them robust to outliers. A language tag with
    mostly junk text gets no profile, since that junk would otherwise match its own profile.
    Documents with a null language contribute only to the pooled shares. See ``materialize`` for
    the lifetime of the table.

    Args:
        common_words: Number of top words in each histogram; ties are broken lexicographically.
        min_language_words: Minimum word count required to fit a language's profile.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=8 * SLICE_BYTES):
            partial_counts = [
                table
                for chunk in split_batches([batch])
                for table in _count_by_language(chunk, rules)
            ]
            if partial_counts:
                grouped = pa.concat_tables(partial_counts).group_by(
                    ["lang", "kind", "item"], False
                )
                summed = grouped.aggregate([("count", "sum")])
                yield from summed.rename_columns(
                    partial_counts[0].column_names
                ).to_batches()

    texts = docs.select(_lang(), valid_utf8_text())
    grouped_counts = texts.mapInArrow(count_batches, _COUNTS_SCHEMA).groupBy(
        "lang", "kind", "item"
    )
    kind = col("kind")
    count = col("count")
    total = col("total")
    with Scratch() as scratch:
        counts = scratch.store(grouped_counts.agg(F.sum(count).alias("count")))
        class_histograms = counts.where(kind.isin(*CHARACTER_CLASSES))
        permille = (
            when(kind == c, col("item").try_cast("int")) for c in CHARACTER_CLASSES
        )
        medians = array(*(percentile(value, 0.5, count) / 1000 for value in permille))
        pooled = class_histograms.agg(medians).first()[0]
        pooled = None if None in pooled else pooled

        word_totals = counts.where((kind == _ALL_WORDS) & (count >= min_language_words))
        word_rank = row_number().over(
            Window.partitionBy("lang").orderBy(count.desc(), "item")
        )
        ranked_words = counts.where(kind == _WORD).withColumn("place", word_rank)
        top_words = sort_array(collect_list(struct("place", "item", "count"))).alias(
            "top"
        )
        languages = (
            word_totals.select("lang", count.alias("total"))
            .join(
                class_histograms.groupBy("lang").agg(medians.alias("class_shares")),
                "lang",
            )
            .join(
                ranked_words.where(col("place") <= common_words)
                .groupBy("lang")
                .agg(top_words),
                "lang",
            )
        )
        word_counts = array_append(
            "top.count", reduce("top.count", total, lambda acc, x: acc - x)
        )
        profile = struct(
            "class_shares",
            col("top.item").alias("common_words"),
            transform(word_counts, lambda word_count: word_count / total).alias(
                "word_shares"
            ),
        )
        table = languages.select("lang", profile.alias("profile"))
        return ProfileTable(
            materialize(_filter_valid_profiles(table, pooled, rules)), pooled
        )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Profiles | None = None,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for every row, without shuffling the texts.

    A document is kept if it passes the base rules and matches the profile of its ``lang``. If its
    language is null or the profile does not match, any other profile is accepted, so mislabelled
    text is not rejected. Languages without a profile fall back to the pooled character classes, as
    do all texts when there are no profiles. Null and empty texts fail the base rules.
    Duplicate rows and rows with a null id are evaluated like any other row.

    Args:
        profiles: Defaults to profiles fitted on ``docs``.

    Returns:
        ``doc_id``, the counts described in ``TextStatistics``, ``base_failed``, ``kept``,
        and the ``class_distance`` and ``word_distance`` to the best profile evaluated. A distance
        is null if the text was not compared or is too short to compare.
    """
    verdicts = _compute_verdicts(docs.select(doc_id(), "text", "lang"), rules, profiles)
    return verdicts.select("row.doc_id", "verdict.*").drop("strain")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Profiles | None = None,
) -> DataFrame:
    """Return the rows kept by ``judge_quality``, with all their columns."""
    return (
        _compute_verdicts(docs, rules, profiles).where("verdict.kept").select("row.*")
    )


def _lang() -> Column:
    return col("lang").cast("string").alias("lang")


def _count_by_language(
    batch: pa.RecordBatch, rules: QualityRules
) -> Iterator[pa.Table]:
    """Yield each language's word counts and its document counts by character class share."""
    stats = TextStatistics(batch["text"])
    languages = batch["lang"].to_numpy(False)
    words = stats.folded_words
    is_valid = ~rules.base_failed(stats) & (stats.n_words > 0)

    def build_counts_table(
        lang: str | None, kind: str, items: pa.Array, counts: np.ndarray
    ) -> pa.Table:
        lang_tag = pa.scalar(lang, pa.string())
        key_columns = {
            "lang": pa.repeat(lang_tag, len(items)),
            "kind": pa.repeat(kind, len(items)),
        }
        return pa.table(
            {**key_columns, "item": items.cast(pa.string()), "count": counts}
        )

    for lang in set(languages[is_valid]):
        lang_mask = is_valid & (languages == lang)
        if lang is not None:
            word_ids = words.ids[lang_mask[stats.text_of_word]]
            counts = np.bincount(word_ids, minlength=len(words.spellings))
            observed_ids = np.flatnonzero(counts * byte_lengths(words.spellings))
            yield build_counts_table(
                lang, _WORD, words.spellings.take(observed_ids), counts[observed_ids]
            )
            yield build_counts_table(
                lang, _ALL_WORDS, pa.array([""]), counts.sum(keepdims=True)
            )
        class_counts = stats.class_counts[lang_mask]
        permille = 1000 * class_counts // class_counts.sum(axis=1, keepdims=True)
        for name, shares in zip(CHARACTER_CLASSES, permille.T, strict=True):
            values, doc_counts = np.unique(shares, return_counts=True)
            yield build_counts_table(lang, name, pa.array(values), doc_counts)


def _filter_valid_profiles(
    table: DataFrame, pooled: list[float] | None, rules: QualityRules
) -> DataFrame:
    """Keep profiles that match the pooled shares and do not look like random letters."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            profiles = [LanguageProfile(**row) for row in batch["profile"].to_pylist()]
            shares = np.array([profile.class_shares for profile in profiles])
            common_share = np.array(
                [1 - profile.word_shares[-1] for profile in profiles]
            )
            shares_by_class = dict(zip(CHARACTER_CLASSES, shares.T, strict=True))
            passes_word_check = (common_share >= _MIN_COMMON_SHARE) | (
                shares_by_class["letter"] > shares_by_class["lower"]
            )
            distance = jensen_shannon_distance(
                *_to_script_neutral(1000 * shares, pooled)
            )
            yield batch.filter(
                pa.array(passes_word_check & (distance <= rules.max_class_distance))
            )

    return table.mapInArrow(filter_batches, table.schema.toNullable())


def _compute_verdicts(
    docs: DataFrame, rules: QualityRules, profiles: Profiles | None
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``verdict``."""
    profiles = fit_language_profiles(docs, rules) if profiles is None else profiles
    if isinstance(profiles, ProfileTable):
        profile_rows = profiles.table.take(CARRIED_PROFILES + 1)
        if len(profile_rows) > CARRIED_PROFILES:
            return _compute_verdicts_by_join(docs, rules, profiles)
        profiles_by_lang = {
            lang: LanguageProfile(*profile) for lang, profile in sorted(profile_rows)
        }
        pooled = profiles.pooled
    else:
        profiles_by_lang = dict(profiles)
        shares = [profile.class_shares for profile in profiles_by_lang.values()]
        pooled = np.median(shares, axis=0).tolist() if profiles_by_lang else None

    @arrow_udf(_VERDICT_SCHEMA)
    def evaluate_quality(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch(list(pair), ["text", "lang"]) for pair in batches
        ):
            yield _evaluate_batch(
                batch, rules, pooled, profiles_by_lang, list(profiles_by_lang.values())
            )

    # With no profiles, treat a null language as unknown so it falls back to the pooled shares.
    lang = _lang() if profiles_by_lang else coalesce(_lang(), lit(""))
    return docs.select(
        struct("*").alias("row"),
        evaluate_quality(valid_utf8_text(), lang).alias("verdict"),
    )


def _compute_verdicts_by_join(
    docs: DataFrame, rules: QualityRules, profiles: ProfileTable
) -> DataFrame:
    """Compute the same result as ``_compute_verdicts`` using joins.

    Join each text to its language's profile, then cross join mismatched texts with all profiles.
    """
    pooled = profiles.pooled
    verdict = col("verdict")
    fallback_fit = col("other")

    @arrow_udf(_VERDICT_SCHEMA)
    def evaluate_quality(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        names = ["text", "lang", "profile"]
        for batch in split_batches(
            pa.record_batch(list(columns), names) for columns in batches
        ):
            pairs = set(
                zip(
                    batch["lang"].to_pylist(), batch["profile"].to_pylist(), strict=True
                )
            )
            profiles_by_lang = {
                lang: LanguageProfile(**json.loads(profile_json))
                for lang, profile_json in pairs
                if profile_json
            }
            yield _evaluate_batch(batch, rules, pooled, profiles_by_lang, [])

    @arrow_udf(_FIT_SCHEMA)
    def find_best_fit_in_page(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch(list(pair), ["text", "page"]) for pair in batches
        ):
            pages = batch["page"].dictionary_encode()
            fits = np.empty((len(batch), len(_FIT_METRICS)))
            for page_index, page in enumerate(pages.dictionary.to_pylist()):
                row_indices = np.flatnonzero(pages.indices.to_numpy() == page_index)
                candidate_profiles = (
                    LanguageProfile(**profile) for profile in json.loads(page)
                )
                fits[row_indices] = _find_best_fits(
                    batch["text"].take(row_indices), candidate_profiles, rules
                )
            yield _to_struct_array(dict(zip(_FIT_METRICS, fits.T, strict=True)))

    row_id = monotonically_increasing_id().alias("number")
    indexed_docs = materialize(docs.select(row_id, struct("*").alias("row")))
    texts = indexed_docs.select("number", "row.text", "row.lang").select(
        "number", valid_utf8_text(), _lang()
    )
    lookup = profiles.table.select("lang", to_json("profile").alias("profile"))
    joined = salted_join(texts, lookup, ["lang"], "left")
    initial_verdicts = materialize(
        joined.select(
            "number", evaluate_quality("text", "lang", "profile").alias("verdict")
        )
    )

    failed_verdicts = initial_verdicts.where(~verdict["kept"] & ~verdict["base_failed"])
    mismatched_texts = texts.join(
        failed_verdicts.hint("shuffle_hash"), "number", "left_semi"
    )
    page_number = pmod(
        F.hash("lang"), lit(math.ceil(len(profiles) / _PROFILES_PER_PAGE))
    )
    page = to_json(sort_array(collect_list("profile"))).alias("page")
    candidates = mismatched_texts.crossJoin(
        profiles.table.groupBy(page_number).agg(page)
    )
    fits = candidates.select(
        "number", find_best_fit_in_page("text", "page").alias("other")
    )
    best_fits = fits.groupBy("number").agg(F.min(fallback_fit).alias("other"))

    revised_verdict = verdict.withField("kept", fallback_fit["strain"] <= 1)
    for name in _FIT_METRICS:
        revised_verdict = revised_verdict.withField(name, fallback_fit[name])
    final_verdict = when(
        fallback_fit["strain"] < verdict["strain"], revised_verdict
    ).otherwise(verdict)
    verdicts = initial_verdicts.join(best_fits, "number", "left").select(
        "number", final_verdict.alias("verdict")
    )
    return indexed_docs.join(verdicts.hint("shuffle_hash"), "number").select(
        "row", "verdict"
    )


def _evaluate_batch(
    batch: pa.RecordBatch,
    rules: QualityRules,
    pooled: list[float] | None,
    profiles_by_lang: Profiles,
    fallback_profiles: list[LanguageProfile],
) -> pa.StructArray:
    """Evaluate each text against its language's profile, or the pooled shares if there is none.

    Texts that pass the base rules but do not match are then compared with ``fallback_profiles``.
    """
    stats = TextStatistics(batch["text"])
    languages = batch["lang"].to_numpy(False)
    base_failed = rules.base_failed(stats)
    best_fits = _init_fits(len(batch))
    missing_profile = np.array(
        [lang is not None and lang not in profiles_by_lang for lang in languages]
    )
    if pooled is None:
        best_fits[:, 0] = 0.0
    elif missing_profile.any():
        counts, shares = _to_script_neutral(stats.class_counts[missing_profile], pooled)
        best_fits[missing_profile, :2] = _score_character_classes(
            counts, shares, rules
        ).T
    for lang in profiles_by_lang.keys() & set(languages):
        lang_mask = languages == lang
        best_fits[lang_mask] = _compare_to_profile(
            stats, profiles_by_lang[lang], rules
        )[lang_mask]
    mismatched = np.flatnonzero((best_fits[:, 0] > 1) & ~base_failed)
    if fallback_profiles and len(mismatched):
        best_fits[mismatched] = _select_better_fits(
            best_fits[mismatched],
            _find_best_fits(batch["text"].take(mismatched), fallback_profiles, rules),
        )

    columns = {
        "n_words": stats.n_words,
        "word_chars": stats.word_chars,
        "n_symbols": stats.n_symbols,
        "n_dup_lines": stats.n_dup_lines,
        "n_repeat_words": stats.n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (best_fits[:, 0] <= 1),
    }
    return _to_struct_array(columns | dict(zip(_FIT_METRICS, best_fits.T, strict=True)))


def _to_struct_array(columns: dict[str, np.ndarray]) -> pa.StructArray:
    arrays = [pa.array(values, from_pandas=True) for values in columns.values()]
    return pa.StructArray.from_arrays(arrays, list(columns))


def _init_fits(num_texts: int) -> np.ndarray:
    return np.tile([np.inf, np.nan, np.nan], (num_texts, 1))


def _select_better_fits(current_fits: np.ndarray, new_fits: np.ndarray) -> np.ndarray:
    return np.where(new_fits[:, :1] < current_fits[:, :1], new_fits, current_fits)


def _find_best_fits(
    texts: pa.Array, candidate_profiles: Iterable[LanguageProfile], rules: QualityRules
) -> np.ndarray:
    """Return the ``_compare_to_profile`` result with the lowest ``strain`` for each text."""
    stats = TextStatistics(texts)
    best_fits = _init_fits(len(texts))
    for profile in candidate_profiles:
        best_fits = _select_better_fits(
            best_fits, _compare_to_profile(stats, profile, rules)
        )
    return best_fits


def _to_script_neutral(
    class_counts: np.ndarray, pooled: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return class counts mapped to ``_NEUTRAL_CLASSES`` and the expected shares for each row.

    Many scripts have no uppercase or spaces, so only an excess over the pooled shares is penalized.
    """
    counts = class_counts @ _TO_NEUTRAL
    observed_shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected_shares = np.minimum(observed_shares, np.array(pooled) @ _TO_NEUTRAL)
    expected_shares[:, 0] = np.maximum(1 - expected_shares[:, 1:].sum(axis=1), 0)
    return counts, expected_shares


def _compare_to_profile(
    stats: TextStatistics, profile: LanguageProfile, rules: QualityRules
) -> np.ndarray:
    """Return ``strain``, ``class_distance`` and ``word_distance`` for each text.

    ``strain`` is the largest ratio of a distance to its noise-adjusted threshold, so a value
    above 1 means that a threshold is exceeded.
    """
    word_counts = stats.word_counts(profile.common_words)
    shares = np.array(profile.word_shares)
    class_scores = _score_character_classes(
        stats.class_counts, np.array(profile.class_shares), rules
    )
    word_scores = _score_distribution(
        word_counts, shares, rules.max_word_distance, rules.min_words_to_compare, rules
    )
    return np.column_stack(
        [np.maximum(class_scores[0], word_scores[0]), class_scores[1], word_scores[1]]
    )


def _score_character_classes(
    counts: np.ndarray, shares: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return _score_distribution(
        counts, shares, rules.max_class_distance, rules.min_characters_to_compare, rules
    )


def _score_distribution(
    counts: np.ndarray,
    shares: np.ndarray,
    max_distance: float,
    min_sample_size: int,
    rules: QualityRules,
) -> np.ndarray:
    sample_size = counts.sum(axis=1)
    distance = jensen_shannon_distance(counts, shares)
    distance[sample_size < max(min_sample_size, 1)] = np.nan
    expected_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(sample_size, 1)
    )
    normalized_distance = np.nan_to_num(distance) / np.sqrt(
        max_distance**2 + rules.noise_allowance * expected_divergence
    )
    return np.stack([normalized_distance, distance])
