import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm.batches import map_groups, map_slices
from creaseline.llm.parcels import PARCEL_SCHEMA, pack, to_records, unpack, unpack_all
from creaseline.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, numbered_documents, split_words

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.text("aAzZ@[é😀\x00\x08\x0e \t\r", max_size=90)
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_tokens_match_regex_and_map_one_to_one_to_hashes(texts, lower):
    tokenized = Words(pa.array(["sliced off", *texts], pa.string())[1:], lower)
    expected = [split_words(text, lower) for text in texts]
    decoded = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert decoded == sum(expected, [])
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert (
        len(set(decoded))
        == len(set(tokenized.hashes))
        == len(set(zip(decoded, tokenized.hashes)))
    )


def test_word_hash_depends_on_every_byte():
    texts = [
        "x" * pos + "y" + "x" * (size - pos)
        for size in range(80)
        for pos in range(size + 1)
    ]
    assert len(set(Words(pa.array(texts)).hashes)) == len(texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 3, 300, 2**40]), st.integers(-(2**63), 2**63 - 1))
    )
)
def test_pack_preserves_record_order_within_each_route(entries):
    dtype = np.dtype([("route", "<i8"), ("value", "<i8")])
    routes, values = np.array(entries, np.int64).reshape(-1, 2).T
    packed = pack(routes, to_records(dtype, route=routes, value=values))
    table = pa.table(packed, pa.schema({"route": pa.int64(), "parcel": pa.binary()}))
    assert unpack_all(table, dtype).tolist() == sorted(
        entries, key=lambda entry: entry[0]
    )
    routes_per_parcel = [
        set(unpack(parcel, dtype)["route"]) for parcel in table["parcel"]
    ]
    assert routes_per_parcel == [{route} for route in packed["route"]]


def test_packs_all_records_into_one_parcel_per_sender_and_route(spark):
    dtype = np.dtype([("sender", "<u4"), ("receiver", "<u4")])

    def fan_out(group):
        receivers = np.arange(100) % 50
        return pack(
            receivers,
            to_records(dtype, sender=group["id"][0].as_py(), receiver=receivers),
        )

    parcels = map_groups(
        spark.range(50).groupBy("id"), fan_out, PARCEL_SCHEMA
    ).toArrow()
    assert len(parcels) == 50 * 50
    for route in range(50):
        records = unpack_all(
            parcels.filter(parcels["route"].to_numpy() == route), dtype
        )
        assert sorted(records.tolist()) == sorted(
            [(sender, route) for sender in range(50)] * 2
        )


def test_slices_are_bounded_without_splitting_texts(spark):
    docs = (
        numbered_documents(spark, ["x" * 30] * 20 + ["y" * 1000, None])
        .select("text")
        .coalesce(1)
    )

    def get_text_lengths(batch):
        return {"sizes": [[len(text or "") for text in batch["text"].to_pylist()]]}

    slices = [
        row.sizes
        for row in map_slices(
            docs, get_text_lengths, "sizes array<long>", 100
        ).collect()
    ]
    assert sum(slices, []) == [30] * 20 + [1000, 0]
    assert max(sum(sizes[:-1]) for sizes in slices) <= 100
