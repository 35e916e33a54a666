from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creaseline.llm import near_duplicates
from creaseline.llm.minhash import SimilarityTest, shingle_sets, compute_signatures
from creaseline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    spy_on_group_sizes,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows


def brute_force(rows, shingle_length):
    def get_shingles(text):
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_length + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_length]) for start in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            shingles_a
            and 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap)
            and b not in components[a]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(components[n]), min(components[n]) == n)
        for n in shingles
    ]


def make_word_sequence(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def make_corpus(shingle_length):
    generator = TextGenerator(shingle_length)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generator.text(generator.random.randint(1, 90)) for _ in range(60)),
    ]
    # A large group with similarities above and below the threshold, plus many exact duplicates.
    base_text = generator.text(40 * shingle_length)
    long_text = generator.text(30_000)
    texts += [
        generator.edited(base_text, generator.random.randint(1, 6)) for _ in range(200)
    ]
    texts += [texts[30]] * 150 + [long_text, generator.edited(long_text, 100)]
    # A transitive chain with disjoint endpoints, plus pairs exactly at and just below the threshold.
    texts += [
        make_word_sequence("chain", start, start + 100) for start in range(0, 300, 10)
    ]
    texts += [
        make_word_sequence("at", 0, size + shingle_length - 1) for size in (40, 50)
    ]
    texts += [
        make_word_sequence("below", 0, size + shingle_length - 1) for size in (399, 500)
    ]
    return list(
        zip(generator.random.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts)
    )


@pytest.mark.parametrize(("length", "block_bytes"), [(2, 45_000), (5, 2**21)])
def test_groups_match_brute_force(spark, monkeypatch, length, block_bytes):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_PART", 20)
    rows = make_corpus(length)
    groups = near_duplicate_groups(
        documents(spark, rows), length, block_bytes=block_bytes
    )
    assert_rows(
        groups, "doc_id n_shingles component_id kept", brute_force(rows, length)
    )


@pytest.mark.parametrize(("shared", "least", "most"), [(80, 1.0, 1.0), (50, 0.0, 0.01)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    texts = [
        make_word_sequence(f"p{pair}w", 0, size)
        for pair in range(500)
        for size in (100, shared)
    ]
    signatures = compute_signatures(*shingle_sets(pa.array(texts), 1))
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    similarity_test = SimilarityTest.tuned(0.8, 1e-5)
    candidate_counts = [
        len(similarity_test.survivors(signatures, i, np.array([i + 1])))
        for i in range(0, 1000, 2)
    ]
    assert least <= np.mean(candidate_counts) <= most


def test_deduplication_keeps_one_row_per_group(spark, without_broadcasts):
    rows = [(7, "a b"), (3, "A  b"), (3, "A  b"), (None, "a b"), (4, None), (5, None)]
    rows += [(8, "x"), (8, "y"), (9, "x"), (10, "y")]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "signature"
    )
    groups = near_duplicate_groups(docs)
    expected = [(7, 3), (3, 3), (3, 3), (None, None), (4, 4), (5, 5)]
    expected += [(8, 8), (8, 8), (9, 8), (10, 8)]
    assert_rows(groups, "doc_id component_id", expected)
    deduplicated_df = drop_near_duplicates(docs, groups)
    assert_rows(
        deduplicated_df,
        "doc_id text",
        [(3, "A  b"), (None, "a b"), (4, None), (5, None), (8, "y")],
    )
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        deduplicated_df
    )


def test_skewed_doc_id_is_split_across_tiles(spark, monkeypatch):
    group_sizes = spy_on_group_sizes(monkeypatch, near_duplicates)
    generator = TextGenerator()
    base_text = generator.text(200)
    rows = [(1, base_text), (2, generator.text(200))]
    rows += [(5, generator.edited(base_text, 1)) for _ in range(300)]
    groups = near_duplicate_groups(documents(spark, rows), block_bytes=60_000)
    assert_rows(groups, "doc_id component_id", [(1, 1), (2, 2), *[(5, 1)] * 300])
    assert 0 < max(group_sizes) < 50
