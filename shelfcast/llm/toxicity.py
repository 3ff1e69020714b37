"""Toxicity scoring based on a learned lexicon, fuzzy matching and the context of each match.

The lexicon contains words that are far more common in documents labelled toxic than in clean
ones. A logistic regression then weights the match types distinguished by ``abuse_evidence``.
Training features are computed out of fold: each example uses a lexicon variant learned without
its fold. This avoids target leakage, so the model reflects how the lexicon does on unseen text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    desc,
    length,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.abuse_evidence import (
    FEATURES,
    AbuseFeatureExtractor,
    Lexicon,
    TokenizedTexts,
)
from shelfcast.llm.arrays import SLICE_BYTES, parent_indices, split_batches
from shelfcast.llm.documents import doc_id, valid_utf8_text
from shelfcast.sources.scratch import Scratch

# Prior for the intercept and the FEATURES coefficients. Fitting regularizes towards these values.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 2.0, 2.0, 1.5, 0.0, 2.0, 0.0)

_NUM_FOLDS = 4
_MIN_TOXIC_DOCUMENTS = 3
_MIN_WEIGHT = 0.5
_MIN_LOOKALIKE_DOCUMENTS = 2
_MAX_TERM_LETTERS = 40
# Pseudo-count, in documents, that shrinks a word's toxic rate towards the base rate.
_SMOOTHING = 2.0
_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 50

_TOXIC_COUNT_COLUMNS = [f"toxic_{fold}" for fold in range(_NUM_FOLDS)]
_CLEAN_COUNT_COLUMNS = [f"clean_{fold}" for fold in range(_NUM_FOLDS)]


@dataclass(frozen=True)
class ToxicityModel:
    """A single-variant lexicon and the logistic regression coefficients for its features."""

    lexicon: Lexicon
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS

    @classmethod
    def of_terms(cls, terms: Sequence[str], max_edits: int = 2) -> "ToxicityModel":
        """Build a model from ``terms`` and the prior coefficients, for use without labels."""
        unique_terms = sorted({term.lower() for term in terms})
        return cls(
            Lexicon(unique_terms, np.ones((1, len(unique_terms))), max_edits=max_edits)
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        max_terms: int = 2_000,
        max_edits: int = 2,
    ) -> "ToxicityModel":
        """Fit a model on ``docs`` joined to ``labels`` by ``doc_id``, with ``toxic`` as 1 or 0.

        Null labels are ignored, and conflicting labels resolve to toxic. If there are no toxic
        examples, the lexicon is empty and every text gets a low score.

        Args:
            max_examples: Maximum number of labelled documents to train on, sampled by id hash.
            max_terms: Maximum number of terms. Up to ten times as many lookalikes are kept.
            max_edits: Maximum edit distance between a misspelling and its term.
        """
        valid_labels = labels.select(doc_id(), col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        train_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        train_labels = train_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        fold = pmod(F.hash("doc_id"), lit(_NUM_FOLDS)).alias("fold")
        with Scratch() as scratch:
            labelled_docs = docs.select(doc_id(), valid_utf8_text()).join(
                broadcast(train_labels), "doc_id"
            )
            examples = scratch.store(
                labelled_docs.select("doc_id", "text", "toxic", fold)
            )
            doc_counts = scratch.store(_count_documents_per_word(examples))
            base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
            lexicon = replace(
                _learn_lexicon(doc_counts, base_rate, max_terms), max_edits=max_edits
            )
            lexicon = replace(
                lexicon, lookalikes=_lookalikes(doc_counts, lexicon, 10 * max_terms)
            )
            train_data = _compute_out_of_fold_features(examples, lexicon)
        coefficients = _fit_logistic(train_data[:, 1:], train_data[:, 0])
        return cls(
            replace(lexicon, weights=lexicon.weights[-1:]), tuple(coefficients.tolist())
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for each row, based only on its full text.

        Null and empty texts get the same score as a text with no matches. Duplicate rows and
        rows with a null id are scored as usual.
        """
        lexicon, (intercept, *feature_weights) = self.lexicon, self.coefficients

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            extractor = AbuseFeatureExtractor(lexicon)
            for batch in split_batches(batches, limit=2 * SLICE_BYTES):
                features = extractor.features(batch["text"], np.zeros(len(batch), int))
                scores = _sigmoid(intercept + features @ feature_weights)
                yield pa.record_batch([batch["doc_id"], scores], ["doc_id", "score"])

        return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def _count_documents_per_word(examples: DataFrame) -> DataFrame:
    """Count the clean and toxic documents containing each ``word``, per fold."""
    count_cols = [*_CLEAN_COUNT_COLUMNS, *_TOXIC_COUNT_COLUMNS]

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=2 * SLICE_BYTES):
            words = TokenizedTexts(batch["text"]).words
            word_doc_keys = pa.array(
                words.ids.astype(np.int64) * len(batch) + parent_indices(words.counts)
            )
            word_ids, doc_indices = np.divmod(
                word_doc_keys.unique().to_numpy(), len(batch)
            )
            col_indices = (
                batch["toxic"].to_numpy() * _NUM_FOLDS + batch["fold"].to_numpy()
            )
            vocab_size = len(words.spellings)
            counts = np.bincount(
                col_indices[doc_indices] * vocab_size + word_ids,
                minlength=len(count_cols) * vocab_size,
            )
            columns = [words.spellings, *counts.reshape(len(count_cols), vocab_size)]
            yield pa.record_batch(columns, ["word", *count_cols])

    schema = ", ".join(["word string", *(f"{name} long" for name in count_cols)])
    batch_counts = examples.mapInArrow(count_documents, schema).filter(
        length("word").between(1, _MAX_TERM_LETTERS)
    )
    return batch_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _learn_lexicon(doc_counts: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Learn a lexicon with one variant per held-out fold and a final variant using all folds."""
    total_toxic, total_clean = (
        sum(map(col, cols)) for cols in (_TOXIC_COUNT_COLUMNS, _CLEAN_COUNT_COLUMNS)
    )
    weights = []
    for held_out in [
        *zip(
            map(col, _TOXIC_COUNT_COLUMNS), map(col, _CLEAN_COUNT_COLUMNS), strict=True
        ),
        (0, 0),
    ]:
        train_toxic = total_toxic - held_out[0]
        train_clean = total_clean - held_out[1]
        precision = (train_toxic + _SMOOTHING * base_rate) / (
            train_toxic + train_clean + _SMOOTHING
        )
        weight = try_divide(precision - base_rate, lit(1 - base_rate))
        is_term = (train_toxic >= _MIN_TOXIC_DOCUMENTS) & (weight >= _MIN_WEIGHT)
        weights.append(when(is_term, weight).otherwise(0.0))
    scored_words = doc_counts.select(
        "word", total_toxic.alias("toxic"), array(*weights).alias("weights")
    )
    max_weight = array_max("weights")
    rows = (
        scored_words.filter(max_weight > 0)
        .orderBy(-max_weight * col("toxic"), "word")
        .limit(max_terms)
        .collect()
    )
    weight_matrix = np.array([row["weights"] for row in rows]).reshape(
        -1, _NUM_FOLDS + 1
    )
    return Lexicon([row["word"] for row in rows], weight_matrix.T)


def _lookalikes(doc_counts: DataFrame, lexicon: Lexicon, limit: int) -> list[str]:
    """Return words that fuzzy-match a term but occur mostly in clean texts, most frequent first."""

    def filter_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            yield batch.take(np.unique(matcher.match_disguised(batch["word"])[0]))

    total_toxic, total_clean = (
        sum(map(col, cols)) for cols in (_TOXIC_COUNT_COLUMNS, _CLEAN_COUNT_COLUMNS)
    )
    clean_words = doc_counts.filter(
        (total_clean >= _MIN_LOOKALIKE_DOCUMENTS) & (total_clean > total_toxic)
    )
    clean_words = clean_words.select("word", total_clean.alias("clean"))
    matches = clean_words.mapInArrow(filter_fuzzy_matches, "word string, clean long")
    return [
        row["word"]
        for row in matches.orderBy(desc("clean"), "word").limit(limit).collect()
    ]


def _compute_out_of_fold_features(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Return the label and out-of-fold features for each labelled ``doc_id``, sorted by id."""
    value_cols = ["toxic", *FEATURES]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = AbuseFeatureExtractor(lexicon)
        for batch in split_batches(batches, limit=2 * SLICE_BYTES):
            features = extractor.features(batch["text"], batch["fold"].to_numpy())
            columns = [batch["doc_id"], batch["toxic"].cast(pa.float64()), *features.T]
            yield pa.record_batch(columns, ["doc_id", *value_cols])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in value_cols)])
    doc_features = (
        examples.mapInArrow(extract_features, schema).groupBy("doc_id").max(*value_cols)
    )
    return np.column_stack(doc_features.toArrow().sort_by("doc_id").columns[1:])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, regularized towards ``PRIOR_COEFFICIENTS``."""
    design = np.column_stack([np.ones(len(labels)), features])
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)

    def compute_loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (design @ candidate)).sum()
        return log_loss + _PRIOR_STRENGTH / 2 * np.square(candidate - prior).sum()

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ coefficients)
        gradient = design.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = design.T * (probs * (1 - probs)) @ design + _PRIOR_STRENGTH * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if abs(step).max() < 1e-8:
            break
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
