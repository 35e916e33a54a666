import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm.pieces import (
    PieceModel,
    decode_documents,
    encode_documents,
    read_pieces,
)
from creaseline.llm.queries import PIECE_MODEL_FILE
from creaseline.llm.trie import DoubleArrayTrie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def model(vocabulary):
    return PieceModel(*vocabulary)


def build_unigram_file(pieces, byte_ids):
    """Serialize a SentencePiece unigram model with byte fallback and no normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = {0: ("<unk>", 0, 2), 1: ("<s>", 0, 3), 2: ("</s>", 0, 3)}
    entries |= {
        piece_id: (f"<0x{value:02X}>", 0, 6) for value, piece_id in enumerate(byte_ids)
    }
    entries |= {piece_id: (*entry, 1) for piece_id, entry in pieces.items()}
    serialized_pieces = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for _, (text, score, piece_type) in sorted(entries.items())
    ]
    return b"".join(
        [
            *serialized_pieces,
            encode_field(2, b"\x18\x01\x98\x02\x01"),
            encode_field(3, b"\x18\x01\x20\x00"),
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4)), st.text("ab\x00é", max_size=20)
)
def test_trie_finds_all_key_occurrences(keys, text):
    entries = {key.encode(): n for n, key in enumerate(keys)}
    data = text.encode()
    offsets = np.arange(len(data) + 1)
    matches = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(data, np.uint8), offsets[:-1], offsets == len(data)
    )
    expected = [
        [a, b, entries[data[a:b]]]
        for a in offsets
        for b in offsets
        if data[a:b] in entries
    ]
    assert sorted(matches.T.tolist()) == expected


def test_segmentation_scores_match_sentencepiece(vocabulary, model, samples, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_file(*vocabulary))
    assert read_pieces(str(path)) == vocabulary

    texts = pq.read_table(samples / "sf0.001" / "documents.parquet")["text"].to_pylist()
    lines = [line for text in texts for line in text.splitlines(True)] + [
        "  a   b ",
        "😀𐍈ጀ\x00",
    ]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
        lines, num_threads=1
    )
    actual = model.encode(pa.array(lines)).to_pylist()

    def score_segmentation(ids):
        return sum(vocabulary[0].get(piece_id, ("", 0))[1] for piece_id in ids)

    # SentencePiece sums scores in single precision, so it may break near ties differently.
    assert [score_segmentation(ids) for ids in actual] == pytest.approx(
        [score_segmentation(ids) for ids in expected], rel=1e-5
    )
    assert (
        np.mean(
            [
                actual_ids == expected_ids
                for actual_ids, expected_ids in zip(actual, expected)
            ]
        )
        > 0.9
    )


def test_optimal_segmentation_is_not_greedy_and_can_span_words():
    scores = {"▁": -1, "a": -1, "ab": -2, "c": -9, "bc": -2, "c▁a": -1}
    tiny_model = PieceModel(dict(enumerate(scores.items(), 256)), range(256))
    encoded = tiny_model.encode(pa.array(["abc", "c a", "bé"])).to_pylist()
    assert encoded == [[256, 257, 260], [256, 261], [256, *"bé".encode()]]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.sampled_from(EDGE_CASE_TEXTS) | st.text(" ▁a\n"), max_size=8
    )
)
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_documents_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator().text(60_000),
        "a" * 20_000,
        "你好世界" * 20_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    encoded_df = encode_documents(docs, model, verify=True)
    assert_rows(
        decode_documents(encoded_df.filter("round_trip"), model), "doc_id text", rows
    )
    empty_rows = encoded_df.filter("n_tokens = 0").orderBy("doc_id").collect()
    assert [row.token_ids for row in empty_rows] == [None, []]


def test_decode_skips_invalid_ids_and_replaces_malformed_utf8(vocabulary, model):
    # Synthetic token IDs, deliberately corrupted for this test.
    ids = [
        1,
        *model.encode(pa.array(["ok"]))[0].as_py(),
        None,
        -7,
        10**6,
        vocabulary[1][0xC3],
        2,
    ]
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        "ok\ufffd"
    ]
