"""Tests for the quality and toxicity classifiers.

Models are evaluated on held-out rows, and their components against reference implementations.
The low-quality text and insults in this module are synthetic test data.
"""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm import recipe, reports
from logweir.llm.labels import sample_labelled_docs, sigmoid
from logweir.llm.network import fit_temperature, fit_calibrated_mlp
from logweir.llm.quality import QualityModel
from logweir.llm.random_indexing import RandomIndexing, embed_texts
from logweir.llm.sentences import Sentences, normalize_words
from logweir.llm.subsequence_kernel import DECAY, MAX_GAP, LandmarkIndex
from logweir.llm.toxicity import ToxicityModel, fit_svm
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
)
from tests.support import collect_sorted_rows

INSULTS = ["nitwit", "buffoon", "dimwit", "oafish"]
LABELS_SCHEMA = "doc_id bigint, label int"


# The labels are noisy: about 5% of the sample documents labelled toxic contain no insult.
@pytest.mark.parametrize(
    "report, label, threshold, least_f1",
    [
        (reports.quality_scores, "quality", 0.3, 0.975),
        (reports.toxicity_scores, "toxic", 0.5, 0.9),
    ],
)
def test_meets_minimum_f1_on_held_out_rows(
    spark, large_dir, report, label, threshold, least_f1
):
    true_labels = dict(read_stored_rows(large_dir, "labels", "doc_id", label))
    confusion = Counter()
    scored = collect_sorted_rows(report(spark, large_dir))
    assert [row[:1] for row in scored] == sorted(
        read_stored_rows(large_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        confusion[true_labels.get(doc_id), predicted] += held_out
    for class_label in (0, 1):
        true_positives = confusion[class_label, class_label]
        assert (
            true_positives / (true_positives + (confusion[0, 1] + confusion[1, 0]) / 2)
            >= least_f1
        )


def test_training_labels_exclude_held_out_rows(spark, sample_dir):
    training_ids = {
        row.doc_id
        for row in recipe.read_training_labels(spark, sample_dir, "toxic").collect()
    }
    labelled_ids = [
        doc_id for doc_id, in read_stored_rows(sample_dir, "labels", "doc_id")
    ]
    assert training_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_sample_respects_limit_and_handles_conflicting_and_invalid_labels(spark):
    rows = [(0, None), (1, "b"), (1, "a"), (2, "c"), (3, "c"), (4, "d"), (None, "e")]
    label_rows = [
        (0, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (None, 1),
        (99, 1),
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    sample = sample_labelled_docs(docs, labels, 9)
    assert collect_sorted_rows(sample, "text", "label") == [("", 0), ("a", 1), ("c", 1)]
    assert sample_labelled_docs(docs, labels, 1).count() == 1


@pytest.mark.parametrize(
    "model, accepted", [(QualityModel, True), (ToxicityModel, False)]
)
@pytest.mark.parametrize("labelled", [[], [(1, 1)]], ids=["none", "an-empty-text"])
def test_all_edge_case_rows_pass_without_usable_training_data(
    spark, model, accepted, labelled
):
    docs = documents(spark, make_edge_case_rows(), "score", "label")
    scored = model.fit(
        docs, spark.createDataFrame(labelled, LABELS_SCHEMA)
    ).with_scores(docs)
    ((score,),) = set(collect_sorted_rows(scored, "score"))
    assert (score >= 0.5) == accepted
    assert extra_columns_preserved(scored, "label")


def score_with_reloaded_model(spark, model, directory, texts: list) -> list[float]:
    """Save and reload the model, then return its scores for ``texts``."""
    model.save(spark, str(directory / "model"))
    loaded = type(model).load(spark, str(directory / "model"))
    scored = loaded.with_scores(documents(spark, list(enumerate(texts))))
    return [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]


def test_quality_score_depends_only_on_full_text(spark, tmp_path):
    def make_low_quality_text(seed: int, num_words: int) -> str:
        return make_random_text(seed, num_words, 300).replace(" ", " | ")

    rows = [
        (n, make_random_text(n, 80, 300) if n % 3 else make_low_quality_text(n, 80))
        for n in range(100, 400)
    ]
    labels = spark.createDataFrame([(n, min(n % 3, 1)) for n, _ in rows], LABELS_SCHEMA)
    model = QualityModel.fit(documents(spark, [*rows, *make_edge_case_rows()]), labels)
    clean = make_random_text(1, 5_000, 300)
    scores = score_with_reloaded_model(
        spark,
        model,
        tmp_path,
        [clean, f"{clean} {make_low_quality_text(2, 60_000)}", None, " ", clean],
    )
    assert scores[0] == scores[4] > 0.9 and scores[1] < 0.3
    assert 0 <= scores[2] == scores[3] <= 1


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    texts = ["the cat purrs", "the kitten purrs", "a lorry rumbles"] * 20
    docs = documents(spark, list(enumerate(texts)))
    indexing = RandomIndexing(1_000, 256)
    vectors = indexing.word_vectors(docs.repartition(5))
    assert np.array_equal(vectors, indexing.word_vectors(docs.coalesce(1)))
    cat, kitten, lorry = embed_texts(pa.array(["cat", "kitten", "lorry"]), vectors)[
        :, :256
    ]
    assert cat @ kitten > 0.5 > abs(cat @ lorry)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1_500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_calibrated_mlp(points[:1_000], labels[:1_000], 16)
    assert (
        np.mean((network.probabilities(points[1_000:]) > 0.5) == labels[1_000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < sigmoid(log_odds)
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.06)


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}^", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if max(b - a, c - b) <= MAX_GAP + 1:
                weights[padded[a] + padded[b] + padded[c]] += DECAY ** (c - a)
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[key]
            for key, weight in extract_features(left).items()
        )

    landmarks = ["nitwit", "a", "aaaaaa", "\xe9t\xe9\U0001d49c"]
    words = [*landmarks, "nitxwit", "twit", "aa", "\xe9t\xe9", "zzz"]
    expected = [
        [
            dot_product(a, b) ** 4 / (dot_product(a, a) * dot_product(b, b)) ** 2
            for b in landmarks
        ]
        for a in words
    ]
    similarities = LandmarkIndex(landmarks).likeness(pa.array(["", *words]))
    assert similarities == pytest.approx(np.array([[0] * 4, *expected]))


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 8))
    signs = np.sign(features[:, 0] + rng.normal(0, 0.3, 300))
    weights = fit_svm(features, signs, cost=7)
    slack = np.maximum(1 - signs * (features @ weights), 0)
    assert weights == pytest.approx(7 * slack * signs @ features, abs=1e-4)


def test_splits_sentences_on_punctuation_and_newlines_and_joins_spelled_out_words():
    texts = ["No no, o a f! It is\na B-u.f\u200bfoon a", "", "b c", "la " * 70]
    tokenized = Sentences.of(pa.array(texts))
    words = normalize_words(tokenized.vocabulary).take(tokenized.word).to_pylist()
    sentences = [
        {w for w, sentence_id in zip(words, tokenized.sentence) if sentence_id == i}
        for i in range(4)
    ]
    assert sentences == [{"no", "oaf"}, {"it", "is"}, {"a", "buffoon"}, {"b", "c"}]
    assert tokenized.text_bounds.tolist() == [0, 3, 3, 4, 7]


def test_detects_obfuscated_insults_anywhere_in_text(spark, tmp_path):
    def make_text(seed: int, insult: str = "", sentences: int = 6) -> str:
        parts = [make_random_text(1_000 * seed + n, 9) for n in range(sentences)]
        return f"{'. '.join(parts)} {insult} {make_random_text(seed, 4)}."

    rows = [
        (n, make_text(n, "" if n % 4 else random.Random(n).choice(INSULTS)))
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, rows), labels)
    with_separators = ["b.u.f.f.o.o.n", "d i m w i t", "nit-wit"]
    obfuscated = ["NITWIT!", *with_separators, "bufffoon", "dimxwit", "oaf1ish"]
    toxic = [make_text(500, insult) for insult in obfuscated] + [
        make_text(501, "oafish", sentences=5_000)
    ]
    clean = [make_text(n) for n in range(500, 600)] + [
        text for _, text in make_edge_case_rows()
    ]
    scores = score_with_reloaded_model(spark, model, tmp_path, toxic + clean)
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


@pytest.mark.parametrize("ending", ["J. R. R.", "\no\na\nf"], ids=["initials", "lines"])
def test_toxicity_training_handles_words_spelled_across_sentence_boundaries(
    spark, tmp_path, ending
):
    def make_text(seed: int, insult: str) -> str:
        return f"{make_random_text(seed, 9)} {insult}. {ending}"

    rows = [(n, make_text(n, "" if n % 4 else "nitwit")) for n in range(80)]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, rows), labels)
    scores = score_with_reloaded_model(
        spark, model, tmp_path, [make_text(100, "nitwit"), make_text(101, ""), ending]
    )
    assert [score >= 0.5 for score in scores] == [True, False, False]
