"""Toxicity scoring with a support vector machine (SVM) over a subsequence string kernel.

The kernel of two sentences is the sum of their word-level kernels. It is approximated with a few
hundred landmark words (Nyström; Williams and Seeger, 2001), giving a linear SVM with that many
features. The trained model assigns each word a weight, so scoring is mostly lookups.

Labels are per document, but training uses multiple-instance learning over sentences: every sentence
of a clean document is clean, and at least the top-scoring sentence of a toxic document is toxic
(Andrews, Tsochantaridis and Hofmann, 2002). A document is scored on its top few sentences, so
surrounding clean text does not dilute the score.
"""

from collections.abc import Collection, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, pairwise
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweir.llm.arrays import (
    StringFunctionCache,
    counts_to_offsets,
    counts_to_row_indices,
    iter_slices,
    sorted_unique,
)
from logweir.llm.frames import (
    WorkerSingleton,
    load_arrays,
    save_arrays,
    stored,
    make_text_udf,
)
from logweir.llm.labels import sample_labelled_docs, sigmoid
from logweir.llm.sentences import Sentences, normalize_words
from logweir.llm.subsequence_kernel import LandmarkIndex
from logweir.operators.ranking import top_n_per_group
from logweir.session import register_package_pickle_by_value

_EXAMPLE_SCHEMA = (
    "example bigint, label int, plain array<float>, disguised array<float>"
)
_SLICE_BYTES = 3 << 20
_MAX_CANDIDATE_WORDS = 20_000
_CANDIDATES_PER_TEXT = 8
_MIN_ODDS_FRACTION = 1 / 3
_SENTENCES_PER_TEXT = 4
_OBFUSCATED_RECALL = 0.95
_TRAINING_PASSES = 2
_RELABEL_ITERATIONS = 3
_NEWTON_STEPS = 30
# A fixed bias puts the empty sentence on the negative margin, so clean words get near-zero weights.
_BIAS = -1.0
_LOG_ODDS_PER_EVIDENCE = 3.0


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            sentences = Sentences.of(batch["text"][row_slice])
            normalized = normalize_words(sentences.vocabulary).dictionary_encode()
            text_indices = counts_to_row_indices(np.diff(sentences.text_bounds))[
                sentences.sentence
            ]
            pairs = sorted_unique(
                text_indices << 32 | normalized.indices.to_numpy()[sentences.word]
            )
            words = normalized.dictionary.take(pairs & 0xFFFFFFFF).cast(pa.string())
            yield batch[row_slice].drop_columns("text").take(pairs >> 32).append_column(
                "word", words
            )


def _select_landmarks(sample_df: DataFrame, max_landmarks: int) -> dict[str, float]:
    """Return the words most associated with toxicity, with the odds that a text using each is toxic.

    Candidates are capped per text so that near-duplicates of one text cannot supply every landmark.
    Words with far lower odds than a text's top word are dropped, as the SVM would overfit to them.
    """
    words_df = sample_df.mapInArrow(
        _extract_distinct_words, "example bigint, label int, word string"
    )
    odds = F.sum("label") / (F.sum(1 - F.col("label")) + 1)
    order_by = [F.desc("odds"), "word"]
    word_odds_df = (
        words_df.groupBy("word")
        .agg(odds.alias("odds"))
        .orderBy(*order_by)
        .limit(_MAX_CANDIDATE_WORDS)
    )
    toxic_words_df = words_df.filter("label = 1 AND word != ''").join(
        F.broadcast(word_odds_df), "word"
    )
    top_words_df = top_n_per_group(
        toxic_words_df, ["example"], order_by, _CANDIDATES_PER_TEXT
    )
    odds_fraction = F.col("odds") / F.max("odds").over(Window.partitionBy("example"))
    candidates_df = top_words_df.withColumn("share", odds_fraction).filter(
        F.col("share") >= _MIN_ODDS_FRACTION
    )
    landmarks_df = (
        candidates_df.select("word", "odds")
        .distinct()
        .orderBy(*order_by)
        .limit(max_landmarks)
    )
    return dict(landmarks_df.collect())


def _compute_word_weights(
    landmarks: LandmarkIndex, weights: np.ndarray, words: pa.Array
) -> pa.Array:
    return pa.array(
        np.einsum("ij,j->i", landmarks.likeness(normalize_words(words)), weights)
    )


def _select_most_toxic_sentences(
    texts: pa.Array, weight_cache: StringFunctionCache
) -> Iterator[list[dict[str, float]]]:
    """Yield the top-scoring sentences of each text as word-to-weight mappings."""
    sentences = Sentences.of(texts)
    weights = weight_cache(sentences.vocabulary).to_numpy()
    vocabulary = normalize_words(sentences.vocabulary).to_numpy(zero_copy_only=False)
    offsets = np.searchsorted(
        sentences.sentence, np.arange(sentences.text_bounds[-1] + 1)
    )
    for top_indices in sentences.leaders(sentences.sums(weights), _SENTENCES_PER_TEXT):
        top_sentences = [
            sentences.word[offsets[i] : offsets[i + 1]]
            for i in top_indices[top_indices >= 0]
        ]
        yield [
            dict(sorted(zip(vocabulary[word_ids], weights[word_ids])))
            for word_ids in top_sentences
        ]


def _obfuscate_sentence(sentence: dict[str, float]) -> list[str]:
    """Return the sentence's words with a random letter inserted into any high-weight word."""
    rng = Random(" ".join(sentence))
    min_weight = max(sentence.values(), default=0) / 2

    def insert_random_letter(word: str) -> str:
        position = rng.randrange(1, max(len(word), 2))
        return word[:position] + rng.choice(ascii_lowercase) + word[position:]

    return [
        insert_random_letter(word) if weight >= min_weight else word
        for word, weight in sentence.items()
    ]


def _compute_kernel_rows(
    landmark_words: list[str], weights: np.ndarray, batches: Iterator[pa.RecordBatch]
):
    """Compute the kernel between each text's top-scoring sentences and the landmarks.

    For toxic texts, also compute it for obfuscated copies of those sentences.
    """
    landmarks = LandmarkIndex(landmark_words)
    weight_cache = StringFunctionCache(
        partial(_compute_word_weights, landmarks, weights)
    )

    def compute_kernel(sentences: list[Collection[str]]) -> np.ndarray:
        rows = np.zeros((_SENTENCES_PER_TEXT, len(landmark_words)), np.float32)
        word_kernels = landmarks.likeness(pa.array(chain(*sentences), pa.string()))
        for row, (start, stop) in zip(
            rows, pairwise(counts_to_offsets(list(map(len, sentences))))
        ):
            row += word_kernels[start:stop].sum(axis=0)
        return rows.ravel()

    for batch in batches:
        for examples in (
            batch[row_slice] for row_slice in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            original, obfuscated = [], []
            top_sentences = _select_most_toxic_sentences(examples["text"], weight_cache)
            for sentences, is_toxic in zip(
                top_sentences, examples["label"].to_pylist()
            ):
                original.append(compute_kernel(sentences))
                obfuscated.append(
                    compute_kernel(list(map(_obfuscate_sentence, sentences)))
                    if is_toxic
                    else None
                )
            kernels = [
                pa.array(rows, pa.list_(pa.float32()))
                for rows in (original, obfuscated)
            ]
            column_names = ["example", "label", "plain", "disguised"]
            yield pa.record_batch(
                [examples["example"], examples["label"], *kernels], column_names
            )


def fit_svm(
    features: np.ndarray, signs: np.ndarray, cost: float, bias: float = 0
) -> np.ndarray:
    """Fit weights that minimize their squared L2 norm plus ``cost`` times the squared hinge loss.

    Uses a damped Newton's method on the primal problem (Keerthi and DeCoste, 2005).
    """
    weights = np.zeros(features.shape[1])
    step_sizes = 0.5 ** np.arange(12)
    for _ in range(_NEWTON_STEPS):
        margins = signs * (features @ weights + bias)
        is_support = margins < 1
        support_vectors = features[is_support]
        hessian = np.eye(len(weights)) / cost + support_vectors.T @ support_vectors
        direction = (
            np.linalg.solve(hessian, (signs[is_support] - bias) @ support_vectors)
            - weights
        )
        if np.abs(direction).max() < 1e-6:
            break
        candidates = weights + step_sizes[:, None] * direction
        slack = np.maximum(
            1 - margins - step_sizes[:, None] * signs * (features @ direction), 0
        )
        objectives = np.square(candidates).sum(axis=1) + cost * np.square(slack).sum(
            axis=1
        )
        weights = candidates[objectives.argmin()]
    return weights


def _nystrom_map(landmarks: LandmarkIndex) -> np.ndarray:
    """Return the projection from kernel rows to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.likeness(landmarks.words))
    return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )


def _pool_sentence_scores(sentence_scores: np.ndarray) -> np.ndarray:
    """L2-pool each row's positive scores, so that one strong match outweighs a few weak ones."""
    return np.sqrt(np.square(np.maximum(sentence_scores, 0)).sum(axis=1))


def _select_threshold(pooled_scores: list[np.ndarray], toxic_fraction: float) -> float:
    """Select a decision threshold from the pooled scores of clean, toxic and obfuscated examples.

    Finds the thresholds that minimize the error on the original texts, assuming ``toxic_fraction``
    of them are toxic. Returns the midpoint of those with near-best recall on obfuscated examples.
    """
    unique_scores = np.unique(
        np.concatenate([[0], *pooled_scores, [pooled_scores[1].max() + 1]])
    )
    thresholds = (unique_scores[1:] + unique_scores[:-1]) / 2
    false_positive_rate, recall, obfuscated_recall = (
        (len(scores) - np.sort(scores).searchsorted(thresholds)) / max(len(scores), 1)
        for scores in pooled_scores
    )
    error_rates = (1 - toxic_fraction) * false_positive_rate + toxic_fraction * (
        1 - recall
    )
    is_best = error_rates == error_rates.min()
    candidates = thresholds[
        is_best
        & (obfuscated_recall >= _OBFUSCATED_RECALL * obfuscated_recall[is_best].max())
    ]
    return float(candidates[0] + candidates[-1]) / 2


def _refit(
    examples: pa.Table, landmarks: LandmarkIndex, weights: np.ndarray, cost: float
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return refitted ``weights`` and the pooled scores of clean, toxic and obfuscated examples.

    A sentence in a toxic text is labelled toxic if, under the previous fit, it has the text's top
    score or at least half of it.
    """

    def reshape_by_text(kernels: pa.ChunkedArray) -> np.ndarray:
        values = kernels.combine_chunks().flatten().to_numpy()
        return values.reshape(-1, _SENTENCES_PER_TEXT, len(weights))

    is_toxic = examples["label"].to_numpy() == 1
    toxic, clean = (
        reshape_by_text(examples["plain"].filter(mask))
        for mask in (is_toxic, ~is_toxic)
    )
    negatives = clean[clean.any(axis=2)]
    obfuscated = reshape_by_text(examples["disguised"])
    projection = _nystrom_map(landmarks)
    for _ in range(_RELABEL_ITERATIONS):
        max_scores = (toxic @ weights).max(axis=1, keepdims=True)
        is_positive = toxic @ weights >= np.minimum(max_scores, max_scores / 2)
        kernel_rows = np.vstack(
            [negatives, toxic[is_positive], obfuscated[is_positive]]
        )
        signs = np.where(np.arange(len(kernel_rows)) < len(negatives), -1, 1)
        weights = projection @ fit_svm(kernel_rows @ projection, signs, cost, _BIAS)
    return weights, [
        _pool_sentence_scores(kernels @ weights)
        for kernels in (clean, toxic, obfuscated)
    ]


class ToxicityScorer:
    """Applies a ``ToxicityModel`` to batches of texts, caching the weight of each distinct word."""

    def __init__(self, landmarks: list[str], weights: np.ndarray, threshold: float):
        self._weight_of = StringFunctionCache(
            partial(_compute_word_weights, LandmarkIndex(landmarks), weights), 24 << 20
        )
        self._threshold = threshold

    def __call__(self, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        scores = sentences.sums(self._weight_of(sentences.vocabulary).to_numpy())
        top_scores = np.append(scores, 0)[
            sentences.leaders(scores, _SENTENCES_PER_TEXT)
        ]
        return pa.array(
            sigmoid(
                _LOG_ODDS_PER_EVIDENCE
                * (_pool_sentence_scores(top_scores) - self._threshold)
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that scores a sentence as the weighted sum of its landmark kernels.

    A text is toxic if the pooled score of its top sentences is at least ``threshold``.
    """

    landmarks: list[str]
    weights: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        *,
        landmarks: int = 256,
        cost: float = 3.0,
        max_examples_per_label: int = 2_500,
    ) -> "ToxicityModel":
        """Train on at most ``max_examples_per_label`` documents from each class.

        See ``sample_labelled_docs`` for the format of ``labels_df``; 1 means toxic. A document may
        be a single sentence. A higher ``cost`` means weaker regularization. If no toxic example
        contains any words, the model classifies everything as clean.
        """
        register_package_pickle_by_value()
        sample_df = sample_labelled_docs(
            docs_df, labels_df, max_examples_per_label, per_label=True
        )
        sample_df = stored(sample_df, "toxicity-sample")
        odds = _select_landmarks(sample_df, landmarks)
        words = list(odds)
        weights = np.array(list(odds.values()))
        if not words:
            return cls(words, weights, -_BIAS)
        # Only a text's top sentences can be support vectors, and each pass refines that selection.
        for _ in range(_TRAINING_PASSES):
            examples = sample_df.mapInArrow(
                partial(_compute_kernel_rows, words, weights), _EXAMPLE_SCHEMA
            ).toArrow()
            weights, pooled_scores = _refit(
                examples.sort_by("example"), LandmarkIndex(words), weights, cost
            )
        label = F.col("label").cast("int")
        toxic_fraction = labels_df.filter(label.isin(0, 1)).agg(F.avg(label)).first()[0]
        return cls(
            words,
            weights,
            max(_select_threshold(pooled_scores, toxic_fraction), -_BIAS),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        arrays = load_arrays(spark, path)
        return cls(
            arrays["landmarks"].tolist(), arrays["weights"], float(arrays["threshold"])
        )

    def with_scores(self, docs_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a toxicity score in [0, 1] for each full ``text``, without a shuffle.

        A score of 0.5 or more means toxic. The score depends only on the text. Null, empty and
        blank texts are scored as an empty sentence.
        """
        scorer = WorkerSingleton(docs_df.sparkSession, ToxicityScorer, *astuple(self))
        score_udf = make_text_udf(
            lambda texts: scorer.get()(texts), "double", _SLICE_BYTES
        )
        return docs_df.withColumn(output_col, score_udf("text"))
