"""I-Match fingerprints (Chowdhury et al., 2002) over randomised lexicons (Kołcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) lies within a given range,
which excludes both stop words and rare terms such as typos and serial numbers. A text's signature
for a lexicon is the hash of its sorted distinct terms in that lexicon.

A fingerprint concatenates the signatures for the full lexicon and for random subsets of it. An edit
changes only the signatures whose subset contains an edited term, so large subsets detect
near-duplicates, while smaller subsets still match between texts with less overlap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructField, StructType

from creaseline.llm.arrays import (
    kept,
    mix64,
    odd_constants,
    lengths_to_offsets,
    unique_per_row,
    row_sums,
)
from creaseline.llm.batches import Columns, lists, map_slices, numbers
from creaseline.llm.word_counts import count_hashes
from creaseline.llm.words import Words
from creaseline.sources.scratch import materialize

# Each random draw over the lexicon yields one subset per fraction.
NUM_DRAWS = 8
SUBSET_FRACTIONS = (1 / 2, 1 / 8, 1 / 32, 1 / 128, 1 / 512)
# Fewer lexicon terms than this cannot identify a text, so fall back to all of its terms.
MIN_TERMS = 10
# Each term takes eight bytes. Larger lexicons are joined instead of broadcast.
MAX_BROADCAST_TERMS = 2**21


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    return unique_per_row(words.hashes.view(np.int64), words.offsets)


def build_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 10.0
) -> DataFrame:
    """Return the `word` hashes whose IDF, ln(rows / rows with the word), is in [min_idf, max_idf]."""
    doc_frequencies = count_hashes(docs, lambda texts: _extract_terms(texts)[0])
    idf = math.log(max(docs.count(), 1)) - log("count")
    return materialize(
        doc_frequencies.where(idf.between(min_idf, max_idf)).select("word")
    )


def _compute_fingerprints(
    terms: np.ndarray, offsets: np.ndarray, in_lexicon: np.ndarray
) -> list[str]:
    """Return colon-separated signatures for each row of sorted terms; empty subsets are blank."""
    too_few_terms = row_sums(in_lexicon.astype(np.int64), offsets) < MIN_TERMS
    term_indices, offsets = kept(
        in_lexicon | np.repeat(too_few_terms, np.diff(offsets)), offsets
    )
    terms = terms[term_indices].view(np.uint64)

    def hash_rows(
        values: np.ndarray, bounds: np.ndarray, if_empty: str = ""
    ) -> list[str]:
        view = memoryview(values)
        digest = xxhash.xxh3_64_hexdigest
        return [
            digest(view[a:b]) if b > a else if_empty
            for a, b in pairwise(bounds.tolist())
        ]

    signatures = [hash_rows(terms, offsets, xxhash.xxh3_64_hexdigest(b""))]
    for salt in odd_constants(NUM_DRAWS, seed=3):
        subset, bounds, draws = terms, offsets, mix64(terms ^ salt)
        for fraction in SUBSET_FRACTIONS:
            sampled_indices, bounds = kept(draws < int(fraction * 2**64), bounds)
            subset = subset[sampled_indices]
            draws = draws[sampled_indices]
            signatures.append(hash_rows(subset, bounds))
    return [":".join(row) for row in zip(*signatures, strict=True)]


def _with_derived_columns(
    df: DataFrame,
    source_cols: Mapping[str, str],
    ddl_type: str,
    transform: Callable[[pa.Array], object],
) -> DataFrame:
    """Append one column of type `ddl_type` per source column, computed by `transform`."""
    # Refer to columns by position, since not every column name can be passed to a task.
    source_indices = {
        name: df.columns.index(source) for name, source in source_cols.items()
    }
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    new_fields = [
        StructField(f"new_{i}", DataType.fromDDL(ddl_type))
        for i in range(len(source_indices))
    ]
    schema = StructType([*positional_df.schema, *new_fields])

    def append_columns(batch: pa.RecordBatch) -> Columns:
        derived = [transform(batch[i]) for i in source_indices.values()]
        return dict(zip(schema.names, [*batch.columns, *derived], strict=True))

    return map_slices(positional_df, append_columns, schema).toDF(
        *df.columns, *source_cols
    )


def _tag_terms(terms: Column, in_lexicon: bool) -> Column:
    return F.transform(terms, lambda term: struct(term.alias("term"), lit(in_lexicon)))


def _fingerprint_via_join(
    df: DataFrame, lexicon: DataFrame, output_col: str, source_col: str
) -> DataFrame:
    """Fingerprint one column by joining a lexicon of any size. Its IDF range excludes hot keys."""

    def to_term_lists(texts: pa.Array) -> pa.Array:
        terms, offsets = _extract_terms(texts)
        return lists(offsets, terms)

    def fingerprint_batch(tagged: pa.Array) -> list[str]:
        terms, in_lexicon = map(np.asarray, tagged.flatten().flatten())
        return _compute_fingerprints(
            terms, lengths_to_offsets(tagged.value_lengths().to_numpy()), in_lexicon
        )

    texts = df.select(struct("*").alias("row"), col(source_col).alias("text"))
    terms_df = _with_derived_columns(
        texts, {"terms": "text"}, "array<long>", to_term_lists
    ).drop("text")
    terms_df = materialize(terms_df.withColumn("key", monotonically_increasing_id()))
    matches_df = terms_df.select("key", explode("terms").alias("word")).join(
        lexicon, "word"
    )
    matches_df = matches_df.groupBy("key").agg(collect_list("word").alias("found"))
    matched = coalesce("found", array())
    tagged = concat(
        _tag_terms(matched, True), _tag_terms(array_except("terms", matched), False)
    )
    joined_df = terms_df.join(matches_df, "key", "left").select(
        "row", sort_array(tagged).alias("marked")
    )
    fingerprinted_df = _with_derived_columns(
        joined_df, {"signed": "marked"}, "string", fingerprint_batch
    )
    return fingerprinted_df.select("row.*", col("signed").alias(output_col))


def with_fingerprints(
    df: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a `fingerprint` column for `text`, or one per output-to-source entry in `columns`.

    Terms are ASCII-lowercased words. Identical texts have identical fingerprints, and null text is
    treated as empty. All rows and other columns pass through; existing columns with the output
    names are replaced. The result is the same whether the lexicon is broadcast or joined.
    """
    columns = columns or {"fingerprint": "text"}
    df = df.drop(*columns)
    if lexicon.count() > max_broadcast_terms:
        return reduce(
            lambda acc, col_pair: _fingerprint_via_join(acc, lexicon, *col_pair),
            columns.items(),
            df,
        )
    lexicon_index = pd.Index(numbers(lexicon.toArrow(), "word"))

    def fingerprint_batch(texts: pa.Array) -> list[str]:
        terms, offsets = _extract_terms(texts)
        return _compute_fingerprints(
            terms, offsets, lexicon_index.get_indexer(terms) >= 0
        )

    return _with_derived_columns(df, columns, "string", fingerprint_batch)


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching signatures, ignoring subsets empty in both texts."""

    def signatures_match(left: Column, right: Column) -> Column:
        return when(concat(left, right) != "", left == right)

    matches = array_compact(
        zip_with(split(left_col, ":"), split(right_col, ":"), signatures_match)
    )
    return try_divide(array_size(array_remove(matches, False)), array_size(matches))
