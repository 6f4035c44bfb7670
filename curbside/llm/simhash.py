"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

However the bits are split into blocks, fingerprints within Hamming distance d differ in at most d
blocks. Each distinct fingerprint is therefore assigned to one bucket per combination of all but d
blocks, and distances are checked only within buckets. Exact duplicates share a fingerprint and are
processed once. Each bucket emits a spanning forest rather than all matching pairs, and skewed
buckets are split into tiles of bounded size.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from curbside.llm.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
    rebatch_by_group,
)
from curbside.llm.frames import (
    Stage,
    document_key,
    map_batches,
    pack_rows,
    unpack_rows,
    workspace,
)
from curbside.llm.text_arrays import map_texts
from curbside.sources.scratch import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
# Bucket keys are sized so that at most about this many unrelated fingerprints collide in a bucket.
EXPECTED_BUCKET_SIZE = 4


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. A null or blank text has fingerprint 0.
    """
    return map_texts(
        lambda texts: [_fingerprint(text_bytes, shingle_words) for text_bytes in texts],
        pa.int64(),
        text,
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2048,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits, so all null and blank
    texts fall into one group. Duplicate rows are preserved. Rows with a null id are matched like any
    other, and a group of only such rows has a null `component_id`. `tile_size` limits each pairwise
    comparison to about twice that many fingerprints and does not affect the result.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 2048,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the smallest id from each of the `near_duplicate_groups`."""
    keys_to_keep = (
        _assign_components(docs, shingle_words, max_distance, tile_size)
        .filter("key = first_key")
        .select("key")
        .distinct()
    )
    unique_rows = pack_rows(docs, document_key().alias("key")).dropDuplicates(["key"])
    return unpack_rows(unique_rows.join(keys_to_keep, "key", "left_semi"))


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` are equal under at least one.

    The number and width of the masks grow with `n_fingerprints`.
    """
    key_bits = math.log2(max(n_fingerprints / EXPECTED_BUCKET_SIZE, 1))
    n_blocks = min(
        FINGERPRINT_BITS,
        max(
            max_distance + 2,
            math.ceil(max_distance * FINGERPRINT_BITS / (FINGERPRINT_BITS - key_bits)),
        ),
    )
    blocks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(combination)
        for combination in itertools.combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int, stage: Stage
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all near-duplicate pairs."""
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in block_masks(fingerprints.count(), max_distance)
        )
    )
    bucket_entries = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
    )
    skewed_buckets = stage(
        bucket_entries.groupBy("bucket").count().filter(col("count") > tile_size)
    )
    n_splits = coalesce(ceil(col("count") / tile_size), lit(1))
    salted_entries = bucket_entries.join(skewed_buckets, "bucket", "left").select(
        "bucket",
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_splits).alias("own"),
        explode(sequence(lit(0), n_splits - 1)).alias("other"),
    )
    tile_id = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    tiles = (
        salted_entries.select(tile_id.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(
        tiles, partial(_link_within_tiles, max_distance=max_distance), EDGE_SCHEMA
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {FINGERPRINT_BITS - 1}"
        )
    with workspace(docs.sparkSession) as stage:
        fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
        rows = stage(
            docs.select("doc_id", document_key().alias("key"), fingerprint_col)
        )
        nodes = stage(
            rows.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"), F.min("key").alias("key")
            )
        )
        components = connected_components(
            find_near_duplicate_edges(nodes, max_distance, tile_size, stage), stage
        )
        members = nodes.join(components, col("fingerprint") == col("node"), "left")
        members = members.withColumn("group", coalesce("parent", "fingerprint"))
        representatives = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id"), F.min("key").alias("first_key")
        )
        labels = members.select("fingerprint", "group").join(
            stage(representatives), "group"
        )
        return materialize(rows.join(labels.drop("group"), "fingerprint"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _link_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link near-duplicates within each tile by comparing rows at increasing offsets, vectorized across tiles."""
    for tile_ids, fingerprints in rebatch_by_group(batches):
        union_find = UnionFind(fingerprints)
        bits = fingerprints.view(np.uint64)
        tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
        rows, offset = np.arange(len(tile_ids)), 1
        while len(rows := rows[rows + offset < tile_ends[rows]]):
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
            ]
            union_find.link(matches, matches + offset)
            offset += 1
        yield union_find.stars()
