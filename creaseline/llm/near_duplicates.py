"""Near-duplicate document clustering with MinHash LSH and sequential Bayesian verification.

Documents with identical shingle sets are deduplicated first. Documents that share a signature band
are candidates. Candidates are compared within tasks, in tiles of bounded size, and each task skips
pairs it already knows are connected. The list of candidate pairs is never materialized:

1. Each candidate is assigned to a hub: the best-connected document in any of its buckets.
   Candidates with the same hub are compared with each other, split into blocks if there are many.
   The most central one is replicated to each block, so even a huge group gets a single label.
2. Buckets whose members now differ in both block and label are unresolved. Their members are
   assigned to new blocks, and each is compared against every block that contains a candidate with
   a different label.

Every pair that shares a band is therefore either compared or already connected. A bucket, hub or
group may contain much of the corpus, so joins on these skewed keys spread rows over many tasks.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from creaseline.llm.batches import (
    Columns,
    select_id_and_text,
    map_groups,
    map_slices,
    numbers,
)
from creaseline.llm.minhash import (
    NUM_HASHES,
    SimilarityTest,
    shingle_sets,
    compute_signatures,
)
from creaseline.operators.components import connected_components
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate
from creaseline.sources.scratch import materialize

BLOCK_BYTES = 2 * 2**20
# Larger buckets are salted into parts of about this many members for joins.
MEMBERS_PER_PART = 200

# Computing signatures scans the shingles hundreds of times, so a slice should fit in CPU cache.
_SKETCH_SLICE_BYTES = 2**19
# Per-document overhead added to the text size, which bounds the number of documents per block.
_DOCUMENT_BYTES = 2048
_BUCKET_KEY = ("bucket", "size")
_SKETCH_SCHEMA = "doc_id long, text_key long, n_shingles long, load long, digest binary, signature binary"
_MERGES_SCHEMA = "label long, merged long, one_id long, other_id long"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and `kept` per row.

    Documents are linked if their shingle sets, after ASCII lowercasing, have a Jaccard similarity
    of at least `threshold`. Every link is verified against the full sets of 64-bit shingle hashes.
    Banding and pruning are each tuned to `miss_probability`. A task compares two blocks of about
    `block_bytes` of text at a time.

    A text shorter than `shingle_words` is a single shingle; a text that is null or has no words is
    never linked. Rows that share an id belong to the same group. A row with a null id is never
    linked, has a null `component_id` and is kept. Other columns are ignored.
    """
    test = SimilarityTest.tuned(threshold, miss_probability)
    texts = select_id_and_text(docs).withColumn("text_key", xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, shingle_words))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sketches = _deduplicate_sketches(valid_sketches)
    duplicate_digests = unique_sketches.filter("copies > 1").select(
        "digest", col("doc_id").alias("original")
    )
    exact_pairs = (
        Lookup(duplicate_digests, ["digest"])
        .join(valid_sketches, "inner")
        .select("doc_id", "original")
    )
    similar_pairs = _find_similar_pairs(
        unique_sketches, texts, test, shingle_words, block_bytes
    )

    nodes = materialize(
        connected_components(
            similar_pairs.union(exact_pairs).toDF("a", "b").filter("a <> b")
        )
    )
    min_id_lookup = Lookup(
        aggregate(nodes, ["component"], smallest=F.min("node")), ["component"]
    )
    doc_components = min_id_lookup.join(nodes, "inner").select(
        col("node").alias("doc_id"), "smallest"
    )
    component_id = coalesce("smallest", "doc_id")
    labelled = Lookup(doc_components, ["doc_id"]).join(sketches, "left")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged row per group from `near_duplicate_groups`, plus all rows with a null id.

    If several rows share a group's minimum id, the one whose text sorts last is kept.
    """
    id_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    affected_ids = Lookup(
        id_counts.filter("NOT kept OR count > 1").drop("count"), ["doc_id"]
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    # Only texts with a duplicate id need to be shuffled.
    duplicate_id_rows = Lookup(affected_ids.entries.filter("kept"), ["doc_id"]).join(
        rows, "left_semi"
    )
    id_window = Window.partitionBy("doc_id").orderBy(desc("row.text"))
    deduplicated = duplicate_id_rows.withColumn(
        "place", row_number().over(id_window)
    ).filter("place = 1")
    return (
        affected_ids.join(rows, "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "n_shingles": np.diff(offsets),
            "load": pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _DOCUMENT_BYTES,
            "digest": [
                xxhash.xxh3_128_digest(row) for row in np.split(shingles, offsets[1:-1])
            ],
            "signature": [
                row.tobytes() for row in compute_signatures(shingles, offsets)
            ],
        }

    return map_slices(texts, sketch_batch, _SKETCH_SCHEMA, _SKETCH_SLICE_BYTES)


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, with surrogate key `number` as an id may have many texts."""
    unique_sketches = aggregate(
        sketches,
        ["digest", "signature"],
        doc_id=F.min("doc_id"),
        text_key=min_by("text_key", "doc_id"),
        load=F.max("load"),
        copies=count("*"),
    )
    return materialize(
        unique_sketches.withColumn("number", monotonically_increasing_id())
    )


def _find_similar_pairs(
    unique_sketches: DataFrame,
    texts: DataFrame,
    test: SimilarityTest,
    shingle_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return id pairs that connect all similar documents, at most one per document and tile."""
    members = _find_candidate_buckets(unique_sketches, test)
    candidates = _rank_candidates(members, unique_sketches)
    candidate_keys = unique_sketches.join(candidates, "number", "left_semi").select(
        "number", "doc_id", "text_key"
    )
    candidate_texts = (
        Lookup(candidate_keys, ["doc_id", "text_key"])
        .join(texts, "inner")
        .drop("text_key")
        .distinct()
    )
    candidate_docs = materialize(
        candidate_texts.join(unique_sketches.select("number", "signature"), "number")
    )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        compare_fn = partial(_compare_tile, test, shingle_words)
        tile_docs = tiles.select("tile", "number", "label", "leads").join(
            candidate_docs, "number"
        )
        return map_groups(tile_docs.groupBy("tile"), compare_fn, _MERGES_SCHEMA)

    blocked = materialize(_assign_blocks(candidates, "hub", block_bytes))
    block_tiles = blocked.select(col("block").alias("tile"), "number", "centre")
    tiles = block_tiles.withColumn(
        "number", explode(array("number", "centre"))
    ).distinct()
    label_columns = {"label": col("number"), "leads": col("number") == col("centre")}
    intra_block_merges = materialize(compare_tiles(tiles.withColumns(label_columns)))

    labelled = blocked.join(
        intra_block_merges.selectExpr("label AS number", "merged"), "number", "left"
    )
    labelled = labelled.withColumn("label", coalesce("merged", "number"))
    cross_block_merges = compare_tiles(
        _find_pending_tiles(members, materialize(labelled), block_bytes)
    )
    return intra_block_merges.union(cross_block_merges).select("one_id", "other_id")


def _find_candidate_buckets(
    unique_sketches: DataFrame, test: SimilarityTest
) -> DataFrame:
    """Return a row per member (`number`) of each multi-member LSH `bucket`, with its `size`."""
    width = test.band_width
    band_keys = [
        xxhash64(lit(band), substring("signature", 1 + band * width, width))
        for band in range(test.bands)
    ]
    entries = unique_sketches.select(
        explode(array(*band_keys)).alias("bucket"), "number"
    )
    bucket_sizes = materialize(
        aggregate(entries, ["bucket"], size=count("*")).filter("size > 1")
    )
    hot_buckets = Lookup(
        bucket_sizes.filter(col("size") > MEMBERS_PER_PART), ["bucket"]
    )
    return materialize(
        _join_on_bucket(
            hot_buckets.join(entries, "left").fillna({"size": 1}), bucket_sizes
        )
    )


def _join_on_bucket(members: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    """Join members to bucket stats on a salted key. Both need `size`, which sets the salt count."""
    num_salts = ceil(col("size") / MEMBERS_PER_PART)
    salted = members.withColumn("part", pmod(xxhash64("number"), num_salts)).drop(
        "size"
    )
    replicated = bucket_stats.withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, ["bucket", "part"]).drop("part")


def _rank_candidates(members: DataFrame, unique_sketches: DataFrame) -> DataFrame:
    """Return each candidate's `standing` (total bucket size, then `number`), `hub` and `load`."""
    bucket_totals = aggregate(members, ["number"], reach=F.sum("size"))
    ranks = materialize(
        bucket_totals.select("number", struct("reach", "number").alias("standing"))
    )
    max_ranks = aggregate(
        members.join(ranks, "number"), _BUCKET_KEY, leader=F.max("standing")
    )
    hubs = aggregate(
        _join_on_bucket(members, max_ranks), ["number"], hub=F.max("leader")["number"]
    )
    doc_sizes = unique_sketches.select("number", "load")
    return materialize(ranks.join(hubs, "number").join(doc_sizes, "number"))


def _assign_blocks(rows: DataFrame, family: str, block_bytes: int) -> DataFrame:
    """Split each `family` group by size, adding `block` and its most central member as `centre`."""
    group_stats = aggregate(
        rows,
        [family],
        parts=ceil(F.sum("load") / block_bytes),
        centre=F.max("standing")["number"],
    )
    block = xxhash64(family, pmod(xxhash64("number"), col("parts")))
    return (
        Lookup(group_stats, [family])
        .join(rows, "inner")
        .withColumn("block", block)
        .drop("parts")
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _find_pending_tiles(
    members: DataFrame, labelled: DataFrame, block_bytes: int
) -> DataFrame:
    """Build the tiles for candidate pairs that are not yet compared or connected."""
    labelled_members = members.join(labelled, "number")
    buckets = aggregate(
        labelled_members,
        _BUCKET_KEY,
        is_open=_has_multiple_values("block") & _has_multiple_values("label"),
    )
    pending = _join_on_bucket(members, buckets.filter("is_open"))

    # Large groups get dedicated blocks, which need not be compared with each other.
    groups = aggregate(labelled, ["label"], is_large=F.sum("load") > block_bytes)
    blocking_key = xxhash64("hub", when(col("is_large"), col("label")))
    flagged = Lookup(groups.filter("is_large"), ["label"]).join(labelled, "left")
    regrouped = flagged.drop("block", "centre").withColumn("family", blocking_key)
    blocks = _assign_blocks(regrouped, "family", block_bytes).select(
        "number", "label", "block"
    )
    pending = materialize(pending.join(blocks, "number"))

    label_ranges = aggregate(
        pending, [*_BUCKET_KEY, "block"], low=F.min("label"), high=F.max("label")
    )
    comparisons = _join_on_bucket(
        pending, label_ranges.withColumnRenamed("block", "other")
    )
    unresolved = comparisons.filter("label <> low OR label <> high")
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    tiles = unresolved.select(tile.alias("tile"), "number", "label").distinct()
    return tiles.withColumn("leads", lit(False))


def _compare_tile(test: SimilarityTest, shingle_words: int, tile: pa.Table) -> Columns:
    """Compare a tile's documents and map each `label` merged into another to its `merged` label.

    A component takes the label of the row flagged `leads` if it contains that row, and otherwise
    its smallest label. `one_id` and `other_id` identify one document from each of the two labels.
    """
    tile = tile.sort_by([("leads", "descending"), ("label", "ascending")])
    labels = numbers(tile, "label")
    ids = numbers(tile, "doc_id")
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(-1, NUM_HASHES)
    bands = test.band_keys(signatures)
    _, first_rows, inverse = np.unique(labels, return_index=True, return_inverse=True)
    roots = first_rows[inverse]

    @cache
    def get_shingle_sets() -> list[np.ndarray]:
        shingles, offsets = shingle_sets(tile["text"], shingle_words)
        return np.split(shingles, offsets[1:-1])

    for i in range(len(tile) - 1):
        unconnected = i + np.flatnonzero(roots[i:] != roots[i])
        candidates = unconnected[(bands[unconnected] == bands[i]).any(axis=1)]
        for j in test.survivors(signatures, i, candidates).tolist():
            low, high = sorted((roots[i], roots[j]))
            if low != high and test.confirms(
                get_shingle_sets()[i], get_shingle_sets()[j]
            ):
                roots[roots == high] = low
    src = first_rows[roots[first_rows] != first_rows]
    dst = roots[src]
    return {
        "label": labels[src],
        "merged": labels[dst],
        "one_id": ids[src],
        "other_id": ids[dst],
    }
