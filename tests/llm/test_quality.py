import math
from collections import Counter, defaultdict

import pytest

from creaseline.llm import kneser_ney, quality
from creaseline.llm.kneser_ney import (
    DEFAULT_DISCOUNTS,
    UNKNOWN_VOCAB_SIZE,
    train_kneser_ney,
)
from creaseline.llm.quality import drop_rejected, evaluate_quality, trusted_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    numbered_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        word_counts = Counter(
            word for text in texts for word in split_words(text, lower=True)
        )
        self.order = order
        self.vocabulary = {word for word in word_counts if word_counts[word] > 1}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length], lower_order_counts = (
                self.estimate(Counter(counts.values())),
                Counter(),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == ("<s>",) else 1
            counts = lower_order_counts

    @staticmethod
    def estimate(n):
        if not all(n[count] for count in range(1, 5)):
            return DEFAULT_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        return [0, *discounts] if min(discounts) > 0 else DEFAULT_DISCOUNTS

    def grams(self, text):
        words = split_words(text, lower=True)
        word_tokens = [
            (
                word
                if word in self.vocabulary and words[max(n - 2, 0) : n] != [word] * 2
                else "<unk>"
            )
            for n, word in enumerate(words)
        ]
        tokens = ["<s>"] * (self.order - 1) + word_tokens + ["</s>"]
        return [tuple(tokens[n : n + self.order]) for n in range(len(words) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 2)
        lower_order_prob = self.probability(ngram[1:])
        next_word_counts = self.followers[ngram[:-1]]
        if not next_word_counts:
            return lower_order_prob
        discounts = {
            word: self.discounts[len(ngram)][min(n, 3)]
            for word, n in next_word_counts.items()
        }
        discounted_count = next_word_counts.get(ngram[-1], 0) - discounts.get(
            ngram[-1], 0
        )
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            next_word_counts.values()
        )

    def perplexity(self, text):
        log_probs = [
            math.log10(
                self.probability(ngram)
                / (UNKNOWN_VOCAB_SIZE if ngram[-1] == "<unk>" else 1)
            )
            for ngram in self.grams(text)
        ]
        return 10 ** -(sum(log_probs) / len(log_probs))


@pytest.mark.parametrize(("order", "size"), [(2, 60), (3, 120), (4, 60), (3, 0)])
def test_sharded_perplexities_match_reference(spark, order, size):
    generator = TextGenerator(size=700)
    training_texts = [generator.text(40) for _ in range(size)] + EDGE_CASE_TEXTS * bool(
        size
    )
    texts = [
        *training_texts[:5],
        *EDGE_CASE_TEXTS,
        "ka ka ka ka to",
        *(generator.text(30) for _ in range(10)),
    ]
    reference = ReferenceKneserNey(training_texts, order)
    context = reference.grams(texts[-1])[1][:-1]
    outcomes = [*reference.vocabulary, "<unk>", "</s>"]
    assert sum(
        reference.probability((*context, word)) for word in outcomes
    ) == pytest.approx(1)

    model = train_kneser_ney(numbered_documents(spark, training_texts), order, shards=5)
    scored = model.perplexities(
        numbered_documents(spark, texts).repartition(3), lane_bytes=400
    )
    actual = [row.perplexity for row in scored.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-6
    )


def test_large_vocabulary_includes_every_repeated_word(spark):
    training_texts = [" ".join(f"w{n}-{k}" for k in range(1000)) for n in range(70)] * 2
    texts = [
        "w0-0 w0-1 w0-2 w0-3",
        "w69-997 w69-998 w69-999",
        "w1-1 w50-9 unseen w3-4 w3-5",
    ]
    model = train_kneser_ney(numbered_documents(spark, training_texts))
    reference = ReferenceKneserNey(training_texts, 3)
    assert len(model.vocabulary) == 70_000
    scored = (
        model.perplexities(numbered_documents(spark, texts)).orderBy("doc_id").collect()
    )
    expected = [reference.perplexity(text) for text in texts]
    assert [row.perplexity for row in scored] == pytest.approx(expected, rel=1e-6)


def test_drops_low_quality_text_and_keeps_clean_text_in_every_language(spark):
    plain_generator = TextGenerator(1, size=60)
    rich_generator = TextGenerator(2, "sch ung er ein ä keit st ber", size=900)
    languages = [("plain", plain_generator), (None, rich_generator)]
    clean_rows = [
        (generator.text(150), lang) for _ in range(300) for lang, generator in languages
    ]
    clean_rows.append((rich_generator.text(50_000), None))
    # Synthetic text, deliberately corrupted for this test.
    corrupted_rows = [
        ("### ".join(generator.words(99)), lang) for lang, generator in languages
    ]
    corrupted_rows += [
        (f"{generator.vocabulary[0]} " * 99, lang) for lang, generator in languages
    ]
    corrupted_rows += [
        (rich_generator.text(150), "plain"),
        (None, None),
        ("", "plain"),
        (" ", "unseen"),
    ]
    rows = [(n, *row) for n, row in enumerate(clean_rows)] + [
        (~n, *row) for n, row in enumerate(corrupted_rows)
    ]
    rows += [(None, "?"), (None, clean_rows[-1][0])]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[600], rows[-3]]), "keep", "step", "row_key"
    )

    quality_df = evaluate_quality(
        docs, docs.filter("doc_id BETWEEN 0 AND 399"), max_training_docs=150
    )
    assert quality_df.count() == len(rows)
    thresholds = dict(quality_df.select("lang", "max_perplexity").distinct().collect())
    assert 2 * thresholds["plain"] < thresholds[None]
    filtered_df = drop_rejected(docs, quality_df)
    assert filtered_df.filter(
        "doc_id < 0"
    ).isEmpty() and filtered_df.count() > 0.97 * len(clean_rows)
    assert_rows(
        filtered_df.filter("doc_id = 600 OR doc_id IS NULL"),
        "doc_id",
        [(600,), (600,), (None,)],
    )
    assert preserves_conflicting_columns(filtered_df)


def test_rejects_low_quality_text_in_languages_with_few_or_no_trusted_texts(spark):
    generator = TextGenerator(size=60)
    rows = [(n, generator.text(150), "few" if n < 6 else "many") for n in range(200)]
    # Synthetic text, deliberately corrupted for this test.
    clean_text, corrupted_text = generator.text(3000), "### ".join(generator.words(150))
    calibration_by_lang = {"many": "language", "few": "pooled", None: "pooled"}
    rows += [
        (*doc, lang)
        for lang in calibration_by_lang
        for doc in [(500, clean_text), (501, corrupted_text)]
    ]
    docs = documents(spark, rows)
    quality_df = evaluate_quality(docs, docs.filter("doc_id < 200")).filter(
        "doc_id >= 500"
    )
    expected = [(n, lang, n == 500) for n in (500, 501) for lang in calibration_by_lang]
    assert_rows(quality_df, "doc_id lang keep", expected)
    assert_rows(quality_df, "lang calibration", [*calibration_by_lang.items()] * 2)


def test_texts_with_duplicate_or_null_ids_are_evaluated_separately(spark):
    generator = TextGenerator(size=60)
    # Synthetic text, deliberately corrupted for this test.
    clean_text, corrupted_text = generator.text(3000), "### ".join(
        generator.words(3000)
    )
    edge_case_rows = [
        (doc_id, text)
        for doc_id in (500, None)
        for text in (clean_text, clean_text, corrupted_text, None)
    ]
    docs = documents(
        spark, [*((n, generator.text(150)) for n in range(200)), *edge_case_rows]
    )
    quality_df = evaluate_quality(docs, docs.filter("doc_id < 200"))
    is_edge_case = "doc_id = 500 OR doc_id IS NULL"
    expected_per_id = [(3001, 2, True), (3001, 1, False), (1, 1, False)]
    expected = [
        (doc_id, *result) for doc_id in (500, None) for result in expected_per_id
    ]
    assert_rows(
        quality_df.filter(is_edge_case), "doc_id n_tokens n_rows keep", expected
    )
    filtered_df = drop_rejected(docs, quality_df).filter(is_edge_case)
    assert_rows(filtered_df, "doc_id text", [(500, clean_text), (None, clean_text)] * 2)


def test_duplicate_rows_and_ids_do_not_inflate_training_sample(spark, monkeypatch):
    sample_sizes = []

    def train_spy(training_df, order):
        sample_sizes.append(training_df.count())
        return train_kneser_ney(training_df, order)

    monkeypatch.setattr(quality, "train_kneser_ney", train_spy)
    docs = documents(spark, [(n % 10, f"a b {n}") for n in range(200)] * 5)
    assert evaluate_quality(docs, docs, max_training_docs=7).count() == 200
    assert sample_sizes == [7, 7]


def test_trains_on_all_trusted_texts_and_scales_shard_count_with_input(
    spark, monkeypatch
):
    models = []

    def train_spy(training_df, order):
        models.append(train_kneser_ney(training_df, order))
        return models[-1]

    monkeypatch.setattr(quality, "train_kneser_ney", train_spy)
    monkeypatch.setattr(kneser_ney, "SHARD_WORDS", 1000)
    docs = numbered_documents(spark, [f"w{n} w{n}" for n in range(21_000)])
    assert evaluate_quality(docs, docs).filter("keep").count() == 21_000
    assert sum(len(model.vocabulary) for model in models) == 21_000
    assert all(
        len(model.loads) == 2 * len(model.vocabulary) // 1000 for model in models
    )


def test_keeps_texts_with_equal_perplexity_when_trusted_set_is_empty(spark):
    docs = numbered_documents(spark, ["a b", "c d", "e f", None])
    quality_df = evaluate_quality(docs, docs.limit(0))
    assert_rows(
        quality_df, "doc_id keep", [(0, True), (1, True), (2, True), (3, False)]
    )
    assert_rows(quality_df, "calibration", [("none",)] * 4)


def test_only_high_quality_non_toxic_texts_are_trusted(spark):
    rows = [(1, 1, 0), (2, 1, None), (3, 1, 1), (4, 0, 0), (5, None, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    assert_rows(trusted_ids(labels), "doc_id", [(1,), (2,)])
