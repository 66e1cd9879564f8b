import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from adfunnel.llm import jobs
from adfunnel.llm.kernels.text_features import all_features, extract_feature_indices
from adfunnel.llm.kernels.text_statistics import compute_text_statistics
from adfunnel.llm.labelled import load_model, save_model, sample_training_examples
from adfunnel.llm.quality import MIN_VARIANCE, fit_quality_model
from adfunnel.llm.toxicity import fit_toxicity_model
from adfunnel.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    make_labeled_examples,
    generate_text,
)
from tests.support import collect_sorted_rows

# Synthetic data: clean prose, two kinds of low-quality text, and prose with an insult.
HIGH_QUALITY_TEXTS = [generate_text(seed, 40 + seed) for seed in range(60)]
LOW_QUALITY_TEXTS = [x.upper().replace(" ", "!! ") for x in HIGH_QUALITY_TEXTS[:15]] + [
    f"{x[:6]} " * 50 for x in HIGH_QUALITY_TEXTS[:15]
]
TOXIC_TEXTS = [f"{text} You blockhead." for text in HIGH_QUALITY_TEXTS[:20]]


def score_texts(spark, model, texts) -> list[float]:
    return collect_column(
        documents(spark, texts).withColumn("score", model.score()), "score"
    )


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_training_sample_respects_limit_and_excludes_held_out_docs(spark):
    docs = documents(spark, [str(n) for n in range(60)])
    rows = [(n, n % 2) for n in range(50)] + [
        (1, 1),
        (2, 1),
        (50, None),
        (51, 7),
        (None, 1),
    ]
    labels = create_small_df(spark, rows, "doc_id long, good int")
    expected = sorted((str(n), n % 2) for n in range(50) if n != 2 and not held_out(n))
    assert (
        collect_sorted_rows(
            sample_training_examples(docs.union(docs), labels, "good", 100)
        )
        == expected
    )
    assert sample_training_examples(docs, labels, "good", 10).count() == 10


@pytest.mark.parametrize(
    ("job", "label", "threshold", "accuracy"),
    [
        (jobs.quality_scores, "quality", 0.3, 0.97),
        (jobs.toxicity_scores, "toxic", 0.5, 0.9),
    ],
)
def test_held_out_accuracy(spark, medium_data, job, label, threshold, accuracy):
    scored = job(spark, medium_data).toArrow().to_pandas()
    assert len(scored) == len(pd.read_parquet(f"{medium_data}/documents.parquet"))
    assert scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= threshold)).all()
    assert (scored.held_out == scored.doc_id.map(held_out)).all()
    test_set = scored[scored.held_out].merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    assert (test_set.predicted == test_set[label]).mean() >= accuracy
    assert test_set.predicted.nunique() == 2


@pytest.mark.parametrize(
    ("fit", "positive", "negative"),
    [
        (fit_quality_model, HIGH_QUALITY_TEXTS, LOW_QUALITY_TEXTS),
        (fit_toxicity_model, TOXIC_TEXTS, HIGH_QUALITY_TEXTS),
    ],
)
def test_models_round_trip_and_score_edge_case_texts(
    spark, tmp_path, fit, positive, negative
):
    model = fit(make_labeled_examples(spark, [*positive, None], [*negative, ""]))
    save_model(spark, f"{tmp_path}/model.json", model)
    assert load_model(spark, f"{tmp_path}/model.json", type(model)) == model
    scores = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, "x" * 3_000_000, positive[3], negative[-3]]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-2] > 0.5 > scores[-1]
    assert score_texts(spark, model, [None]) == scores[:1]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_are_constant_when_a_class_is_missing(spark, fit):
    for positive in ([], HIGH_QUALITY_TEXTS[:3]):
        model = fit(make_labeled_examples(spark, positive, []))
        assert (
            np.ptp(
                score_texts(
                    spark, model, [None, HIGH_QUALITY_TEXTS[0], LOW_QUALITY_TEXTS[0]]
                )
            )
            < 1e-9
        )
    assert score_texts(spark, model, []) == []


def test_text_features_are_independent_of_batching():
    texts = pa.array(
        [text or "" for text in EDGE_CASE_TEXTS]
        + ["a a a", "a a a", *HIGH_QUALITY_TEXTS[:3]]
    )
    single_row_batches = [texts[n : n + 1] for n in range(len(texts))]
    assert np.array_equal(
        compute_text_statistics(texts),
        np.vstack([compute_text_statistics(batch) for batch in single_row_batches]),
    )
    features = all_features(texts).to_pylist()
    assert features == [all_features(batch)[0].as_py() for batch in single_row_batches]
    vocabulary = sorted(
        {feature for text_features in features for feature in text_features}
    )
    feature_indices = extract_feature_indices(texts, vocabulary).to_pylist()
    assert [[vocabulary[n] for n in indices] for indices in feature_indices] == list(
        map(sorted, features)
    )


def test_quality_log_odds_match_regularized_discriminant_formula(spark):
    model = fit_quality_model(
        make_labeled_examples(spark, HIGH_QUALITY_TEXTS, LOW_QUALITY_TEXTS),
        pooling=0.25,
        shrinkage=0.1,
    )
    features_by_class = [
        compute_text_statistics(pa.array(texts))
        for texts in (LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS)
    ]
    features = np.vstack(features_by_class)
    pooled_cov = sum(len(x) * np.cov(x.T, bias=True) for x in features_by_class) / len(
        features
    )

    def log_density(class_features: np.ndarray) -> np.ndarray:
        blended_cov = 0.75 * np.cov(class_features.T, bias=True) + 0.25 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(
            np.maximum(features.var(axis=0), MIN_VARIANCE)
        )
        centred = features - class_features.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return (
            np.log(len(class_features) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )

    assert np.allclose(
        model.log_odds(features),
        log_density(features_by_class[1]) - log_density(features_by_class[0]),
    )


def test_identity_term_swapping_prevents_false_positives_on_neutral_mentions(spark):
    # Deliberately biased synthetic data: one identity term appears only in toxic examples.
    insults = ["blockhead", "nitwit", "dimwit", "numbskull"]
    toxic_texts = [f"{generate_text(n, 6)} Deaf {insults[n % 4]}." for n in range(80)]
    biased_examples = make_labeled_examples(
        spark, toxic_texts, [generate_text(n, 8) for n in range(100, 300)]
    )
    texts = ["My neighbour is deaf.", "My neighbour is young.", "What a nitwit."]
    baseline_scores = score_texts(
        spark, fit_toxicity_model(biased_examples, fairness=0), texts
    )
    debiased_scores = score_texts(spark, fit_toxicity_model(biased_examples), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.01)
        and debiased_scores[0] < 0.1
        and debiased_scores[2] > 0.5
    )


def test_detects_toxicity_at_end_of_long_text(spark):
    model = fit_toxicity_model(
        make_labeled_examples(spark, TOXIC_TEXTS, HIGH_QUALITY_TEXTS)
    )
    long_text = generate_text(7, 30_000)
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, f"{long_text} YOU, BLOCKHEAD!"]
    )
    assert clean_score < 0.5 < toxic_score
    with pytest.raises(ValueError, match="max_examples"):
        fit_toxicity_model(
            make_labeled_examples(spark, TOXIC_TEXTS, HIGH_QUALITY_TEXTS),
            max_examples=10,
        )
