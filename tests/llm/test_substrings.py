from collections import Counter
from itertools import groupby

import pytest

from creaseline.llm import substrings
from creaseline.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    spy_on_group_sizes,
    preserves_conflicting_columns,
    numbered_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows


def brute_force(rows, length):
    def ngrams(doc_id, words):
        starts = range(len(words) - length + 1) if doc_id is not None else ()
        return [(start, tuple(words[start : start + length])) for start in starts]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in ngrams(doc_id, split_words(text)):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in ngrams(doc_id, words)
            if min_doc_ids[ngram] < doc_id
        ]
        removed = {pos for start in starts for pos in range(start, start + length)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining = tuple(word for pos, word in enumerate(words) if pos not in removed)
        yield doc_id, len(words), len(removed), remaining, tuple(
            (span[0], len(span)) for span in spans
        )


def make_corpus(length):
    generator = TextGenerator(length)
    source = generator.words(6 * length + 20)
    texts = [" ".join(source), generator.text(60_000), *EDGE_CASE_TEXTS * 2]
    # Passages below, at and above the minimum length, at every block alignment.
    for start in range(length + 2):
        for size in (length - 1, length, 2 * length + 1):
            passage = source[start : start + size]
            texts.append(
                " ".join(
                    [*generator.words(start % 5), *passage, *generator.words(start % 3)]
                )
            )
    texts += [" ".join(generator.random.choices("ab", k=150)) for _ in range(20)]
    texts += [generator.text(70)] * 100 + [texts[1][-900:], "la " * 300, "la " * 90]
    ids = generator.random.sample(range(-500, 500), len(texts))
    rows = list(zip(ids, texts))
    return [
        *rows,
        rows[0],
        (ids[0], texts[-4]),
        (None, texts[0]),
        (2**63 - 1, texts[0]),
    ]


@pytest.mark.parametrize(
    ("length", "chunk_bytes"),
    [(1, 40_000), (4, 40_000), (13, 40_000), (13, 4_000), (50, 40_000)],
)
def test_duplicate_spans_match_brute_force(spark, length, chunk_bytes):
    rows = make_corpus(length)
    result = remove_duplicate_substrings(
        documents(spark, rows), length, chunk_bytes
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(split_words(r.text)),
            tuple(map(tuple, r.repeats)),
        )
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


def test_shuffle_count_is_independent_of_chunk_count(spark):
    docs = numbered_documents(spark, ["a b c d", "x a b c d", "y" * 70_000])
    few_chunks, many_chunks = (
        remove_duplicate_substrings(docs, 3, chunk_bytes) for chunk_bytes in (40_000, 1)
    )
    plans = [
        result._jdf.queryExecution().executedPlan().toString()
        for result in (few_chunks, many_chunks)
    ]
    assert plans[0].count("Exchange") == plans[1].count("Exchange")
    assert_rows(many_chunks, "doc_id n_removed", [(0, 0), (1, 4), (2, 0)])


def test_preserves_non_duplicate_text_byte_for_byte(spark):
    unchanged = ["a b c", "A b c", "p q r p q r", None, ""]
    texts = [*unchanged, " É\tx  a\nb  c \n y\r\n", "a b c", "z a b c "]
    expected = [*unchanged, " É\tx  y\r\n", "", "z "]
    result = remove_duplicate_substrings(
        with_conflicting_columns(
            numbered_documents(spark, texts), "n_words", "repeats"
        ),
        3,
    )
    assert_rows(result, "doc_id text", list(enumerate(expected)))
    assert preserves_conflicting_columns(result)


def test_detects_duplicates_against_original_text(spark):
    texts = ["a b c", "a b c d", "b c d", "x y a b c z", "x y z"]
    result = remove_duplicate_substrings(numbered_documents(spark, texts), 3)
    assert_rows(result, "doc_id n_removed", [(0, 0), (1, 3), (2, 3), (3, 3), (4, 0)])


def test_heavily_duplicated_rows_do_not_skew_chunks(spark, monkeypatch):
    sizes = spy_on_group_sizes(monkeypatch, substrings)
    rows = [(1, "a b c"), (9, "x y z w"), *[(5, "a b c x y z"), (None, "a b c")] * 1000]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), 3, chunk_bytes=400
    )
    expected = [(1, "a b c"), (9, "w"), *[(5, "x y z"), (None, "a b c")] * 1000]
    assert_rows(result, "doc_id text", expected)
    assert 0 < sizes[0] < 100
