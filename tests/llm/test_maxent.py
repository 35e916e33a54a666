import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from creaseline.llm import maxent
from creaseline.llm.maxent import train_maxent
from creaseline.llm.parcels import pack
from creaseline.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    numbered_documents,
    with_conflicting_columns,
    split_words,
)


def make_bracketed_texts(generator, count):
    """Generate texts of matching left/right bracket tokens, each pair enclosing one random word."""

    def make_phrase():
        bracket_type = generator.random.randrange(8)
        return f"left{bracket_type} {generator.text(1)} right{bracket_type}"

    return [" ".join(make_phrase() for _ in range(20)) for _ in range(count)]


TRAINING_TEXTS = [*make_bracketed_texts(TextGenerator(1), 400), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return train_maxent(
        numbered_documents(spark, TRAINING_TEXTS), epochs=2, steps_per_epoch=3
    )


def tokenize_text(text):
    return [*split_words(text, lower=True), None]


def test_counts_and_base_score_are_exact_for_every_row(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize_text(text))
    total = counts.total() + len(counts) + 1
    texts = [
        *EDGE_CASE_TEXTS,
        *TRAINING_TEXTS[:5],
        TextGenerator(2).text(50_000),
        "never seen before",
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "other words"), (None, "one more")]
    scored = model.score(
        with_conflicting_columns(documents(spark, rows), "score", "rare")
    ).collect()

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = sum(math.log10((count + 1) / total) for count in token_counts)
        return (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            round(base_score, 5),
        )

    actual = [(*row[:4], round(row.base_score, 5)) for row in scored]
    assert Counter(actual) == Counter(build_expected_row(*row) for row in rows)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_non_adjacent_dependency_improves_held_out_score(spark, model):
    matched_text = make_bracketed_texts(TextGenerator(3), 1)[0]
    mismatched_text = re.sub(
        r"right(\d)", lambda match: f"right{(int(match[1]) + 1) % 8}", matched_text
    )
    matched, mismatched = (
        model.score(numbered_documents(spark, [matched_text, mismatched_text]))
        .orderBy("doc_id")
        .collect()
    )
    assert (matched.score - matched.base_score) / matched.n_tokens > 0.4
    assert (matched.score - mismatched.score) / matched.n_tokens > 0.2


def total_probability(model, training_texts, context):
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    outcomes = [*counts, "unknown"]
    words = Words(pa.array([f"{context} {token or ''}" for token in outcomes]))
    ranks, levels = model.network.choices(words)
    gain = np.ones(len(ranks))
    for choices in levels:
        for batch, odds, sums in model.network.softmaxes(choices):
            targets = choices.outcomes[batch]
            prior = np.exp(model.network.biases[choices.biases[batch], targets])
            gain[choices.tokens[batch]] *= (
                odds[np.arange(len(odds)), targets] / sums / prior
            )
    positions = words.offsets[:-1] + np.arange(len(outcomes)) + len(context.split())
    base_probs = np.array([counts[token] + 1 for token in outcomes]) / (
        counts.total() + len(outcomes)
    )
    return (base_probs * gain[positions]).sum()


@pytest.mark.parametrize("context", ["", "left3 ka", "never seen"])
def test_next_token_probabilities_sum_to_one(model, context):
    assert total_probability(model, TRAINING_TEXTS, context) == pytest.approx(
        1, abs=1e-4
    )


def test_words_without_a_class_are_predicted_by_suffix(spark):
    generators = [
        TextGenerator(1, size=8000),
        TextGenerator(2, "ber gend isch ung ät heit", size=8000),
    ]
    training_texts = [
        generator.text(1000) for generator in generators for _ in range(300)
    ]
    bilingual_model = train_maxent(numbered_documents(spark, training_texts))
    for context in ("", "ka to", "unseen ungisch"):
        assert total_probability(
            bilingual_model, training_texts, context
        ) == pytest.approx(1, abs=1e-4)

    counts = Counter(" ".join(training_texts).split())
    words_without_class = {word for word, _ in counts.most_common()[1500:3000]}
    words_a, words_b = (
        sorted(words_without_class.intersection(generator.vocabulary))[:100]
        for generator in generators
    )
    alternating_words = [
        word for pair in zip(words_a, words_b, strict=True) for word in pair
    ]
    texts = [" ".join(words_a + words_b), " ".join(alternating_words)]
    grouped, alternating = (
        bilingual_model.score(numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert grouped.base_score == pytest.approx(alternating.base_score)
    assert (grouped.score - alternating.score) / grouped.n_tokens > 0.2


@pytest.mark.parametrize("gap", [" ", " and "])
def test_learns_collocations_of_rare_words_with_same_suffix(spark, gap):
    def make_pairs(shift):
        return [f"a{n}xx{gap}b{(n + shift) % 100}xx" for n in range(100)]

    common_words = " ".join(f"common{n}" for n in range(1100))
    training_texts = [
        " ".join([common_words, common_words, *make_pairs(0), str(n)])
        for n in range(60)
    ]
    trained_model = train_maxent(numbered_documents(spark, training_texts))
    texts = [" common7 ".join(make_pairs(shift)) for shift in (0, 37)]
    matched, mismatched = (
        trained_model.score(numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert (matched.score - mismatched.score) / 100 > 0.5


def test_large_vocabulary_gets_larger_weight_table_and_one_leaf_per_word(spark):
    texts = [" ".join(f"w{n}-{k}xx" for k in range(1000)) for n in range(270)]
    network = train_maxent(
        numbered_documents(spark, texts + texts[:33] * 8), epochs=0
    ).network
    assert len(network.weights) > 33_000
    assert len(set(network.leaves)) == 270_002
    log_probs = np.zeros(len(network.leaves))
    nodes = network.leaves.copy()
    while (below_root := nodes >= 0).any():
        log_probs[below_root] += network.biases.flat[nodes[below_root]]
        nodes[below_root] = network.parents[
            nodes[below_root] // network.biases.shape[1]
        ]
    assert np.allclose(
        log_probs, np.log((network.counts + 1) / (network.counts + 1).sum())
    )


def test_empty_training_set_treats_all_words_as_unknown(spark):
    empty_model = train_maxent(numbered_documents(spark, []), steps_per_epoch=1)
    assert tuple(empty_model.score(numbered_documents(spark, ["a b"])).first()) == (
        0,
        3,
        0,
        0,
        0.0,
        0.0,
    )


@pytest.fixture
def small_shards(monkeypatch):
    for name, size in {
        "SHARED_WORDS": 20,
        "SHARD_TOKENS": 2000,
        "LANE_BYTES": 5000,
    }.items():
        monkeypatch.setattr(maxent, name, size)


def test_shared_network_does_not_grow_with_vocabulary(spark):
    texts = [" ".join(f"w{n}-{k}" for k in range(1000)) for n in range(600)]
    trained_model = train_maxent(numbered_documents(spark, texts + texts[:2]), epochs=0)
    assert (trained_model.tokens, trained_model.distinct) == (602_602, 600_001)
    assert len(trained_model.network.vocabulary) < 3000
    row = trained_model.score(
        numbered_documents(spark, ["w0-0 w599-999 w600-999"])
    ).first()
    assert (row.n_tokens, row.n_known) == (4, 3)
    assert row.base_score == pytest.approx(math.log10(3 * 2 * 1 * 603 / 1_202_604**4))


def test_sharding_preserves_counts_and_normalized_probabilities(
    spark, model, small_shards
):
    sharded_model = train_maxent(
        numbered_documents(spark, TRAINING_TEXTS), steps_per_epoch=2
    )
    assert sharded_model.shards.count() > 2
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TRAINING_TEXTS[:99], "never seen"]),
        *[(None, TRAINING_TEXTS[0])] * 2,
    ]
    docs = documents(spark, rows + rows[-5:]).repartition(3)
    actual, expected = (
        Counter(
            (*row[:4], round(row.base_score, 5)) for row in scorer.score(docs).collect()
        )
        for scorer in (sharded_model, model)
    )
    assert actual == expected

    outcomes = [
        *{token for text in TRAINING_TEXTS for token in split_words(text, lower=True)},
        "unknown",
    ]
    texts = pa.array([f"left3 ka {token}" for token in outcomes])
    history = maxent._build_history(Words(texts)).take(
        4 * np.arange(len(texts)) + 2, axis=1
    )
    history = np.column_stack([history, [0, *history[1:, 0]]])
    shared_network = sharded_model.network
    vocab_indices = shared_network.places(history[0])
    vocab_indices[-2] = len(shared_network.vocabulary)
    counts = shared_network.counts[vocab_indices]
    gains = shared_network.gains(history, vocab_indices)
    shards = sharded_model.shards.toArrow()
    for shard_index, route in enumerate(shards["route"].to_pylist()):
        shard_rows = np.flatnonzero(shared_network.routes[vocab_indices] == route)
        fields = {"row": shard_rows, "gain_if_known": gains[shard_rows]}
        requests = maxent._history_to_records(
            maxent._REQUEST_DTYPE, history[:, shard_rows], **fields
        )
        packed_requests = pa.table(pack(np.full(len(shard_rows), route), requests))
        responses = maxent._score_shard_requests(
            shared_network.splits,
            packed_requests,
            shards[shard_index : shard_index + 1],
        )
        counts[shard_rows], gains[shard_rows] = (
            np.rint(10 ** responses["log_counts"]) - 1,
            responses["gain"],
        )
    total = ((counts + 1) * 10**gains).sum() / (
        sharded_model.tokens + sharded_model.distinct + 1
    )
    assert total == pytest.approx(1, abs=1e-4)


def test_learns_collocations_of_sharded_words(spark, small_shards):
    def make_pairs(shift):
        return " ".join(f"a{n}xx b{(n + shift) % 30}yy" for n in range(30))

    trained_model = train_maxent(
        numbered_documents(spark, [f"{make_pairs(0)} {n}" for n in range(60)])
    )
    assert (trained_model.network.routes[:-1] >= 0).all()
    scored = trained_model.score(
        numbered_documents(spark, [make_pairs(0), make_pairs(7)])
    )
    matched, mismatched = scored.orderBy("doc_id").collect()
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert (matched.score - mismatched.score) / 30 > 0.5


def test_shard_responses_are_batched_across_documents(spark, small_shards, monkeypatch):
    responses = []
    original_map_cogroups = maxent.map_cogroups

    def map_cogroups_spy(*args):
        responses.append(original_map_cogroups(*args))
        return responses[-1]

    monkeypatch.setattr(maxent, "LANE_BYTES", 2**30)
    monkeypatch.setattr(maxent, "map_cogroups", map_cogroups_spy)
    trained_model = train_maxent(numbered_documents(spark, TRAINING_TEXTS), epochs=0)
    assert (
        trained_model.score(numbered_documents(spark, TRAINING_TEXTS))
        .filter("n_known < n_tokens")
        .count()
        == 0
    )
    assert responses[0].count() == trained_model.shards.count()


def test_small_training_set_uses_one_partition_to_limit_table_transfers(
    spark, monkeypatch
):
    partition_counts = []

    def step_stub(network, texts, *_):
        partition_counts.append(texts.rdd.getNumPartitions())
        return network

    monkeypatch.setattr(maxent, "_step", step_stub)
    train_maxent(
        numbered_documents(spark, TRAINING_TEXTS).repartition(6), steps_per_epoch=1
    )
    assert partition_counts == [1]


def test_exponentials_are_computed_per_weight_not_per_token(model, monkeypatch):
    input_sizes, original_exp = [], np.exp

    def exp_spy(values, **kwargs):
        input_sizes.append(values.size)
        return original_exp(values, **kwargs)

    network = replace(model.network)
    history = maxent._build_history(Words(pa.array(TRAINING_TEXTS[:400] * 3)))
    monkeypatch.setattr(np, "exp", exp_spy)
    network.gains(history, network.places(history[0]))
    assert sum(input_sizes) == network.weights.size + network.biases.size


def test_outcome_counts_match_reference_softmax(model):
    network = replace(model.network)
    levels = list(network.choices(Words(pa.array(TRAINING_TEXTS), lower=True))[1])
    reference_observed, reference_expected = np.zeros((2, *network.weights.shape))
    for choices in levels:
        logits = network.biases[choices.biases].astype(np.float64)
        odds = np.exp(sum((network.weights[rows] for rows in choices.rows), logits))
        for rows in choices.rows:
            np.add.at(reference_observed, (rows, choices.outcomes), 1)
            np.add.at(reference_expected, rows, odds / odds.sum(axis=1, keepdims=True))
    observed_counts, expected_counts = network.outcomes(levels)
    assert np.array_equal(observed_counts, reference_observed.ravel())
    assert np.allclose(expected_counts, reference_expected.ravel(), rtol=1e-5, atol=0)
