import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import avg

from creaseline.llm.fingerprints import (
    MIN_TERMS,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from creaseline.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    numbered_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import collect_rows

TEXT_GENERATOR = TextGenerator(size=6000)
TEXTS = [
    *(TEXT_GENERATOR.text(400) for _ in range(200)),
    TEXT_GENERATOR.text(50_000),
    *EDGE_CASE_TEXTS,
]
BAND = (1.5, 5.0)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(numbered_documents(spark, TEXTS), *BAND)


def test_first_signature_hashes_sorted_distinct_terms_in_idf_range(spark, lexicon):
    terms_per_doc = [set(split_words(text, lower=True)) for text in TEXTS]
    doc_frequencies = Counter(term for doc_terms in terms_per_doc for term in doc_terms)
    lexicon_terms = {
        t
        for t, n in doc_frequencies.items()
        if BAND[0] <= math.log(len(TEXTS) / n) <= BAND[1]
    }
    assert lexicon.count() == len(lexicon_terms)

    def compute_signature(doc_terms):
        selected_terms = (
            doc_terms & lexicon_terms
            if len(doc_terms & lexicon_terms) >= MIN_TERMS
            else doc_terms
        )
        hashes = Words(pa.array([" ".join(selected_terms)])).hashes.view(np.int64)
        return xxhash.xxh3_64_hexdigest(np.sort(hashes).tobytes())

    rows = (
        with_fingerprints(numbered_documents(spark, TEXTS), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint.split(":")[0] for row in rows] == [
        compute_signature(doc_terms) for doc_terms in terms_per_doc
    ]


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, lexicon):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "found", "marked"
    )
    joined_df = with_fingerprints(docs, lexicon, max_broadcast_terms=0)
    assert collect_rows(joined_df) == collect_rows(with_fingerprints(docs, lexicon))
    assert joined_df.count() == len(rows) and preserves_conflicting_columns(joined_df)


def test_similarity_decreases_with_edit_size(spark, lexicon):
    edits = {
        "reordered": lambda text: " ".join(sorted(text.upper().split() * 2))
        + " serial4711",
        "word added": lambda text: f"{text} {TEXT_GENERATOR.random.choice(TEXT_GENERATOR.vocabulary[200:900])}",
        "third replaced": lambda text: " ".join(
            text.split()[133:] + TEXT_GENERATOR.words(133)
        ),
        "unrelated": lambda text: TEXT_GENERATOR.text(400),
    }
    rows = [
        (name, text, edit(text)) for name, edit in edits.items() for text in TEXTS[:40]
    ]
    rows += [("empty", None, " "), ("short", "ka", "to")]
    pairs = spark.createDataFrame(rows, "edit string, one string, other string")
    fingerprinted_df = with_fingerprints(pairs, lexicon, {"a": "one", "b": "other"})
    mean_similarity = dict(
        fingerprinted_df.groupBy("edit")
        .agg(avg(fingerprint_similarity("a", "b")))
        .collect()
    )
    assert (
        mean_similarity["reordered"],
        mean_similarity["empty"],
        mean_similarity["short"],
    ) == (1, 1, 0)
    assert (
        1
        > mean_similarity["word added"]
        > 0.6
        > mean_similarity["third replaced"]
        > 0.05
        > 0.01
        > mean_similarity["unrelated"]
    )


def test_empty_input_produces_no_fingerprints(spark):
    docs = numbered_documents(spark, [])
    assert with_fingerprints(docs, build_lexicon(docs)).collect() == []
