import math
import random

import numpy as np
import pytest

from crosstally.llm.lm_scoring import (
    NUM_WORD_TOKENS,
    score_documents,
    train_language_model,
)
from crosstally.llm.window_network import (
    PADDING_TOKEN,
    VOCABULARY_SIZE,
    ForwardPass,
    build_contexts,
    init_parameters,
)
from tests.llm import brute_force
from tests.llm.making import (
    as_corpus,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def parameters():
    initial_parameters = init_parameters(np.arange(VOCABULARY_SIZE), seed=0)
    return initial_parameters + np.random.default_rng(1).normal(
        0, 0.3, len(initial_parameters)
    )


def generate_markov_words(seed: int) -> list[str]:
    """Generate words from a Markov chain in which each word has two possible successors."""
    rng, state = random.Random(seed), seed % 50
    return [f"w{(state := (7 * state + rng.choice([1, 2])) % 50)}" for _ in range(300)]


def test_contexts_exclude_target_token_and_stop_at_document_boundaries():
    assert build_contexts(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4])).tolist() == [
        [PADDING_TOKEN, PADDING_TOKEN, 2, 3],
        [PADDING_TOKEN, 1, 3, PADDING_TOKEN],
        [1, 2, PADDING_TOKEN, PADDING_TOKEN],
        [PADDING_TOKEN] * 4,
    ]


def test_probabilities_sum_to_one(parameters):
    prediction = ForwardPass(
        parameters,
        np.tile([5, PADDING_TOKEN, 7, 9], (VOCABULARY_SIZE, 1)),
        np.arange(VOCABULARY_SIZE)[::-1],
    )
    assert np.exp(prediction.log_probabilities()).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(2)
    examples = rng.integers(0, 30, (200, 4)), rng.integers(0, VOCABULARY_SIZE, 200)
    step = rng.normal(0, 1e-6, len(parameters))
    loss_plus, loss_minus = (
        -ForwardPass(parameters + sign * step, *examples).log_probabilities().mean()
        for sign in (1, -1)
    )
    assert ForwardPass(parameters, *examples).gradient() @ step == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-4
    )


def test_held_out_texts_have_lower_perplexity_than_shuffled_texts(spark):
    train_df = make_documents(
        spark,
        [(i, " ".join(generate_markov_words(i))) for i in range(1000)]
        + make_edge_case_rows(),
    )
    model = train_language_model(train_df, parts=2, masked_share=1.0)
    rows = [
        (i, " ".join(generate_markov_words(5000 + i))) for i in range(20)
    ] + make_edge_case_rows()
    rows += [
        (
            100 + i,
            " ".join(random.Random(i).sample(generate_markov_words(5000 + i), 300)),
        )
        for i in range(20)
    ]
    result = collect_by_id(score_documents(make_documents(spark, rows), model))

    # A unigram model would have a perplexity of about 50.
    assert max(result[i].perplexity for i in range(20)) < 5
    assert min(result[100 + i].perplexity for i in range(20)) > 50
    assert {i: row.n_words for i, row in result.items()} == {
        i: len(brute_force.words(text)) for i, text in as_corpus(rows).items()
    }
    assert result[10_000][1:] == result[10_003][1:] == (0, 0.0, None)
    assert result[10_004].log_likelihood == pytest.approx(
        result[10_005].log_likelihood, rel=1e-5
    )
    assert all(math.isfinite(row.log_likelihood) for row in result.values())


def test_out_of_vocabulary_words_are_weighted_by_frequency(spark):
    frequent_words = " ".join(f"w{number}" for number in range(NUM_WORD_TOKENS))
    train_df = make_documents(
        spark,
        [
            *((i, frequent_words) for i in range(6)),
            (6, "often often often often often olden"),
        ],
    )
    rows = [(1, "w1 often w2"), (2, "w1 olden w2"), (3, "w1 oaken w2")]
    result = collect_by_id(
        score_documents(
            make_documents(spark, rows), train_language_model(train_df, parts=1)
        )
    )
    likelihood_ratios = [
        math.exp(result[doc_id].log_likelihood - result[3].log_likelihood)
        for doc_id in (1, 2)
    ]
    assert likelihood_ratios == pytest.approx([5 + 1, 1 + 1], rel=1e-4)


def test_empty_table(spark):
    model = train_language_model(make_documents(spark, []), parts=1)
    assert score_documents(make_documents(spark, []), model).collect() == []
    assert score_documents(
        make_documents(spark, [(1, "a b")]), model
    ).first().perplexity == pytest.approx(VOCABULARY_SIZE, 1e-4)
