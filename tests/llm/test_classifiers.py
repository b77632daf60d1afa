import random

import numpy as np
import pytest

from orderloom.llm import quality, toxicity
from orderloom.llm.additive_model import BoostingConfig, fit_additive_model
from orderloom.llm.labelled import sample_labelled_documents
from orderloom.llm.recurrent import ForwardPass, Weights
from tests.llm.corpora import (
    TOXIC_WORDS,
    apply_random_edits,
    make_dataframe,
    edge_case_texts,
    random_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = make_dataframe(
        spark, [(n, "x" * n) for n in range(100)] * 2 + [(None, "no id"), (100, None)]
    )
    labels = make_dataframe(
        spark,
        [(n, n % 2, None) for n in range(101)] + [(2, 1, 7), (None, 1, 1)],
        LABELS_SCHEMA,
    )
    texts, targets = sample_labelled_documents(docs, labels, "quality", 1000, 10**6)
    assert sorted(zip(map(len, texts.to_pylist()), targets)) == [
        (0, 0),
        *((n, n % 2 or n == 2) for n in range(100)),
    ]
    small_sample = sample_labelled_documents(docs, labels, "quality", 10, 10**6).texts
    assert (
        len(small_sample) == 10
        and small_sample
        == sample_labelled_documents(
            docs.repartition(5), labels, "quality", 10, 10**6
        ).texts
    )
    assert (
        400
        < sum(
            map(
                len,
                sample_labelled_documents(
                    docs, labels, "quality", 1000, 500
                ).texts.to_pylist(),
            )
        )
        <= 500
    )
    assert len(sample_labelled_documents(docs, labels, "toxic", 1000, 10**6).texts) == 0


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(4).normal(size=(3000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    accuracies = []
    for num_pairs in (0, 1):
        model = fit_additive_model(
            features[:2000], labels[:2000], BoostingConfig(pairs=num_pairs)
        )
        accuracies.append(
            ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).mean()
        )
    assert accuracies[0] < 0.6 and accuracies[1] > 0.97 and (1, 3) in model.terms


def test_rnn_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    weights = Weights(
        *(array.astype(np.float64) for array in Weights.random(3, 2, rng))
    )
    inputs = rng.normal(size=(5, 2, 3))
    logit_grads = np.array([1.0, -0.5])
    sequence_mask = np.arange(5)[:, None] < [5, 3]
    weight_grads, input_grads = ForwardPass(weights, inputs, sequence_mask).gradients(
        logit_grads
    )
    for array, gradient in zip([*weights, inputs], [*weight_grads, input_grads]):
        for index in np.ndindex(array.shape):
            baseline_logits = ForwardPass(weights, inputs, sequence_mask).logits
            array[index] += 1e-6
            numerical_grad = (
                (ForwardPass(weights, inputs, sequence_mask).logits - baseline_logits)
                @ logit_grads
                / 1e-6
            )
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-4)


def test_quality_model_generalizes_and_scores_edge_case_rows(spark):
    rng = random.Random(14)
    low_quality_formatters = [
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(words[:3] * 20),
        " | ".join,
    ]
    texts = [
        (rng.choice(low_quality_formatters) if n % 4 == 0 else " ".join)(
            random_words(rng, rng.randint(10, 200))
        )
        for n in range(400)
    ]
    labels = make_dataframe(
        spark, [(n, int(n % 4 > 0), 0) for n in range(300)], LABELS_SCHEMA
    )
    docs = make_dataframe(
        spark, [*enumerate(texts), *[(None, text) for text in edge_case_texts() * 2]]
    )
    score_col = quality.quality_score("text", quality.fit_quality_model(docs, labels))
    scores = [row[0] for row in docs.select(score_col).collect()]
    assert [score >= 0.7 for score in scores[300:400]] == [
        n % 4 > 0 for n in range(300, 400)
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[400:408] == scores[408:]
        and scores[400] == scores[401]
    )


def test_toxicity_model_detects_toxic_words_at_any_position(spark):
    rng = random.Random(15)
    texts = [
        " ".join(
            apply_random_edits(
                rng,
                random_words(rng, rng.randint(5, 300)),
                2 * (n % 5 == 0),
                TOXIC_WORDS,
            )
        )
        for n in range(400)
    ]
    long_text = edge_case_texts()[5]
    toxic_texts = [
        f"{long_text} GROBNIX, vuzzwig!",
        f"{long_text[:400_000]} blorphead grobnix {long_text[400_000:]}",
        "grobnixes vuzzwigs",
    ]
    docs = make_dataframe(
        spark,
        [
            *enumerate(texts),
            *[(None, text) for text in edge_case_texts() * 2 + toxic_texts],
        ],
    )
    model = toxicity.fit_toxicity_model(
        docs,
        make_dataframe(
            spark, [(n, 1, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
        ),
    )

    scores = [
        row[0] for row in docs.select(toxicity.toxicity_score("text", model)).collect()
    ]
    assert [score >= 0.5 for score in scores[300:]] == [
        n % 5 == 0 for n in range(300, 400)
    ] + [False] * 16 + [True] * 3
    assert scores[400:408] == pytest.approx(scores[408:416], abs=1e-5) and scores[
        400
    ] == pytest.approx(scores[401])
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 320 + 16


@pytest.mark.parametrize(
    "rows", [[], [(1, "fine"), (2, None)]], ids=["no documents", "one kind of label"]
)
def test_handles_empty_or_single_class_training_data(spark, rows):
    docs = make_dataframe(spark, rows)
    labels = make_dataframe(spark, [(1, 1, 0), (2, 1, 0)], LABELS_SCHEMA)
    assert toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, labels)
    ).count() == len(rows)
    assert docs.filter(
        quality.quality_score("text", quality.fit_quality_model(docs, labels)) > 0.7
    ).count() == len(rows)
