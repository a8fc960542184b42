"""Tests for pseudo-likelihood scoring with the masked window model."""

import math
import random

import numpy as np
import pytest

from spokework.llm.pseudo_likelihood import Shape, score_documents, train_window_model
from tests.llm.support import collect_by_id, documents
from tests.support import collect_sorted_rows

WORDS = [f"w{n}" for n in range(12)]
MODEL_SHAPE = Shape(vocabulary=11, embedded=8, classes=6, hidden=8, radius=2)


def make_cyclic_text(start, length):
    """Build a text that cycles through WORDS, so each word determines its neighbours."""
    return " ".join(WORDS[(start + n) % len(WORDS)] for n in range(length))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [None, "", *(make_cyclic_text(n, 600) for n in range(120))]
    )
    return train_window_model(docs_df.repartition(3), MODEL_SHAPE, epochs=2)


def reference_distribution(network, tokens, pos):
    """Compute the distribution over the vocabulary at one position with an unbatched forward pass."""
    embeddings, output_weights, bias = network._layers()
    hidden = np.zeros(MODEL_SHAPE.hidden)
    for slot, context_pos in enumerate((pos - 2, pos - 1, pos + 1, pos + 2)):
        input_id = (
            network.input_of[tokens[context_pos]]
            if 0 <= context_pos < len(tokens)
            else MODEL_SHAPE.inputs - 1
        )
        hidden += embeddings[slot * MODEL_SHAPE.inputs + input_id]
    exp_logits = np.exp(output_weights @ np.tanh(hidden) + bias[:, 0])
    return (exp_logits / exp_logits.sum())[network.class_of] * np.exp(network.log_share)


def test_score_is_sum_of_conditional_log_probabilities(spark, model):
    texts = ["W1, (w2) w3.", "w5", "unseen w0 w9 w9 w11 w4"]
    word_to_id = {word: n for n, word in enumerate(model.network.words.to_pylist())}
    rare_counts = {"w9": 6000}
    assert set(WORDS) - set(word_to_id) == set(rare_counts)
    scores = collect_by_id(score_documents(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        words = [word.strip(",().") for word in text.lower().split()]
        tokens = [word_to_id.get(word, len(word_to_id)) for word in words]
        distributions = [
            reference_distribution(model.network, tokens, pos)
            for pos in range(len(tokens))
        ]
        # The last entry is the probability of an unseen word; a rare word scales it by its count.
        assert all(
            probs.sum() + probs[-1] * rare_counts["w9"] == pytest.approx(1)
            for probs in distributions
        )
        log_likelihood = sum(
            math.log(probs[token]) for probs, token in zip(distributions, tokens)
        )
        log_likelihood += sum(math.log(rare_counts.get(word, 1)) for word in words)
        assert scores[doc_id][1:3] == (
            len(tokens),
            pytest.approx(log_likelihood, rel=1e-4),
        )


def test_rare_word_probability_is_proportional_to_count(spark):
    corpus_df = documents(
        spark, [make_cyclic_text(0, 1200), "often " * 40 + "seldom " * 5 + "once"]
    )
    words = ["often", "seldom", "once", "never"]
    scores = collect_by_id(
        score_documents(
            documents(spark, words), train_window_model(corpus_df, MODEL_SHAPE)
        )
    )
    likelihood_ratios = [
        math.exp(scores[n].log_likelihood - scores[3].log_likelihood) for n in range(4)
    ]
    assert likelihood_ratios == pytest.approx([40, 5, 1, 1], rel=1e-4)


def test_model_learns_word_order(spark, model):
    shuffled = " ".join(random.Random(0).sample(make_cyclic_text(5, 240).split(), 240))
    scores = collect_by_id(
        score_documents(documents(spark, [make_cyclic_text(5, 240), shuffled]), model)
    )
    assert scores[0].pseudo_perplexity < 3 and scores[1].pseudo_perplexity > len(WORDS)


def test_handles_edge_case_rows(spark, model):
    docs_df = documents(
        spark,
        [None, " . ", make_cyclic_text(0, 600_000), "w1", "w1"],
        [0, 1, 2, None, None],
    )
    scores = collect_sorted_rows(score_documents(docs_df, model))
    assert scores[:2] == [(0, 0, 0.0, None), (1, 0, 0.0, None)]
    assert scores[2][1] == 600_000 and scores[3] == scores[4]


def test_handles_empty_inputs(spark, model):
    assert score_documents(documents(spark, []), model).isEmpty()
    untrained_model = train_window_model(documents(spark, []), MODEL_SHAPE)
    row = score_documents(documents(spark, ["any words"]), untrained_model).first()
    assert (row.n_tokens, row.pseudo_perplexity) == (2, pytest.approx(1))
