"""Weighted mixing of sources into shuffled, equal-sized shards.

Each source's documents are concatenated in pseudo-random order and split into blocks with a fixed
word count, so a target word count maps to an exact block quota. A binary tree allocates the quotas
to shards: each node splits its blocks between its children with a multivariate hypergeometric
sample, as a global shuffle would. Each shard then reads its allocation of each source from its
own range of a permutation of that source's blocks, and shuffles the result.

Every random choice depends only on the seed and on where it is made. Each shard can therefore
compute its path through the tree independently, and reruns and task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from curbside.llm.frames import (
    NON_SPACE,
    SPACE,
    Stage,
    document_key,
    let,
    map_batches,
    workspace,
)
from curbside.sources.scratch import materialize, create_small_df

Source = str | None
Weights = Mapping[Source, float]

# Weights are configuration, so the sources must be few enough to list.
MAX_SOURCES = 100_000
# Hash buckets per source, so that no task processes more than a small fraction of the largest source.
LANES = 4096
# Exclusive upper limit on the population size for NumPy's hypergeometric sampler.
NUMPY_POPULATION_LIMIT = 10**9

_DRAWS_SCHEMA = (
    "shard long, position long, source_no long, epoch long, block long, words long"
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text.

    `documents` has each input row's `doc_id`, `source`, `size`, `source_size` and `target`. `pieces`
    has one row per sampled document span: the `shard`, the block's `position` in the shard, the
    piece's `offset` in the block, its zero-based `epoch` and `first_word`, and its length in `words`.
    """

    documents: DataFrame
    pieces: DataFrame
    shards: int

    def taken(self) -> DataFrame:
        """Return `documents` with each document's sampled word count in `taken`, including repeats."""
        word_counts = self.pieces.groupBy("slot").agg(F.sum("words").alias("taken"))
        with_counts = self.documents.join(word_counts, "slot", "left").fillna(
            {"taken": 0}
        )
        return with_counts.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their `text` from the input documents. Each shard is sorted within a single partition."""
        piece = struct(
            "shard",
            "position",
            "offset",
            "doc_id",
            "source",
            "epoch",
            "first_word",
            "words",
            "size",
        )
        texts = docs.select(document_key().alias("key"), "text").dropDuplicates(["key"])
        pieces_by_doc = self.pieces.groupBy("key", "slot").agg(
            collect_list(piece).alias("pieces")
        )
        pieces_with_text = pieces_by_doc.join(texts, "key").select(
            inline(_with_texts(col("pieces"), col("text")))
        )
        return pieces_with_text.repartition(self.shards, "shard").sortWithinPartitions(
            "shard", "position", "offset"
        )


@dataclass(frozen=True)
class ShardAllocation:
    """Allocation of blocks to `shards`, given each source's available (`sizes`) and requested (`targets`) word counts."""

    sizes: np.ndarray
    targets: np.ndarray
    block_words: int
    shards: int
    seed: int

    @staticmethod
    def quotas(sizes: np.ndarray, targets: np.ndarray, block_words: int) -> np.ndarray:
        """Return the block count for each source's target. The last block of each epoch and the final block may be partial."""
        epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        return epochs * _count_blocks(sizes, block_words) + _count_blocks(
            remainder, block_words
        )

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts allocated to earlier shards and to this shard."""
        counts = self.quotas(self.sizes, self.targets, self.block_words)
        offsets = np.zeros_like(counts)
        total = int(counts.sum())
        low = 0
        high = self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_capacity = total * middle // self.shards - total * low // self.shards
            left_counts = draw_without_replacement(
                np.random.default_rng([self.seed, 0, low, high]), counts, left_capacity
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts

    def draws(self, shard: int) -> np.ndarray:
        """Return a shard's blocks in shuffled order, as rows of (source, epoch, block, word count)."""
        offsets, counts = self.share(shard)
        rows = [
            row
            for source in np.flatnonzero(counts).tolist()
            for row in self._stretch(
                source, range(offsets[source], offsets[source] + counts[source])
            )
        ]
        return np.random.default_rng([self.seed, 1, shard]).permutation(
            np.array(rows, np.int64).reshape(-1, 4)
        )

    def _stretch(
        self, source: int, indices: range
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield a range of a source's block sequence. Each epoch has its full blocks, permuted, then any partial block."""
        size = int(self.sizes[source])
        target = int(self.targets[source])
        full_blocks = size // self.block_words
        permutations = {}
        for epoch, index in (
            divmod(index, _count_blocks(size, self.block_words)) for index in indices
        ):
            if epoch not in permutations:
                permutations[epoch] = _random_permutation(
                    np.random.default_rng([self.seed, 2, source, epoch]), full_blocks
                )
            word_count = min(
                self.block_words,
                min(size, target - epoch * size) - index * self.block_words,
            )
            yield source, epoch, (
                permutations[epoch](index) if index < full_blocks else index
            ), word_count


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    blocks_per_shard: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, sampling each `source` in proportion to its weight.

    `weights` may be a callable that receives the sources in code point order, null last. A null source
    is treated like any other, and sources without a weight are not sampled. Each source is capped at
    `max_epochs` times its size, with the excess redistributed to the others, and meets its target to the word.
    Null and blank texts have size 0 and are never sampled. Duplicate rows are separate documents.
    """
    spark = docs.sparkSession
    size = (
        coalesce(regexp_count("text", lit(f"{NON_SPACE}+")), lit(0))
        .cast("long")
        .alias("size")
    )
    with workspace(spark) as stage:
        doc_sizes = stage(
            docs.select(
                "doc_id",
                col("source").cast("string"),
                document_key().alias("key"),
                size,
            )
        )
        sizes = _collect_source_sizes(doc_sizes)
        total = Fraction(share) * sum(sizes.values())
        targets = compute_capped_targets(
            sizes,
            weights(list(sizes)) if callable(weights) else weights,
            total,
            max_epochs,
        )
        records = (
            {
                "name": name,
                "source_no": index,
                "source_size": sizes[name],
                "target": float(targets[name]),
            }
            for index, name in enumerate(sizes)
        )
        sources = create_small_df(
            spark,
            records,
            "name string, source_no long, source_size long, target double",
        )
        with_source_info = doc_sizes.join(
            broadcast(sources), col("source").eqNullSafe(col("name"))
        ).drop("name")
        documents = materialize(_assign_offsets(with_source_info, seed, stage))

    sizes_and_targets = (
        np.array([[sizes[name], round(targets[name])] for name in sizes], np.int64)
        .reshape(-1, 2)
        .T
    )
    num_shards = max(
        _count_blocks(
            int(ShardAllocation.quotas(*sizes_and_targets, block_words).sum()),
            blocks_per_shard,
        ),
        1,
    )
    allocation = ShardAllocation(*sizes_and_targets, block_words, num_shards, seed)

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            rows = allocation.draws(shard)
            columns = [np.full(len(rows), shard), np.arange(len(rows)), *rows.T]
            yield pa.record_batch(
                columns,
                names=["shard", "position", "source_no", "epoch", "block", "words"],
            )

    return MixPlan(
        documents,
        _split_into_pieces(
            documents,
            map_batches(spark.range(num_shards), sample_blocks, _DRAWS_SCHEMA),
            block_words,
        ),
        num_shards,
    )


def write_shards(pieces: DataFrame, output_dir: str) -> None:
    """Write a mix's pieces as one Parquet file per shard, preserving the shuffled order."""
    sorted_pieces = pieces.repartition("shard").sortWithinPartitions(
        "shard", "position", "offset"
    )
    sorted_pieces.write.partitionBy("shard").parquet(output_dir)


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if min(weights.values(), default=0) < 0 or total < 0:
        raise ValueError("weights and the share must not be negative")
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source, weight in sorted(
        positive_weights.items(), key=lambda item: sizes[item[0]] / item[1]
    ):
        targets[source] = min(
            total * weight / remaining_weight, Fraction(max_epochs * sizes[source])
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weight
    return targets


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for a multivariate hypergeometric sample of `sample_size` items from `counts`.

    Very large populations are Bernoulli-sampled first. That gives a uniform subset of approximately
    the right size, which a much smaller sample then corrects.
    """
    total = int(counts.sum())
    if total < NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(counts, sample_size)
    sampled = rng.binomial(counts, sample_size / total)
    shortfall = sample_size - int(sampled.sum())
    pool = counts - sampled if shortfall > 0 else sampled
    categories = np.searchsorted(
        np.cumsum(pool),
        rng.choice(pool.sum(), abs(shortfall), replace=False),
        side="right",
    )
    return sampled + np.sign(shortfall) * np.bincount(categories, minlength=len(counts))


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    rows = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(rows, key=lambda row: (row.source is None, row.source)))


def _assign_offsets(documents: DataFrame, seed: int, stage: Stage) -> DataFrame:
    """Add a unique row ID (`slot`) and the document's word offset within its source (`start`)."""
    bucketed = documents.withColumn("draw", xxhash64(lit(seed), "key")).withColumn(
        "lane", pmod("draw", LANES)
    )
    buckets = bucketed.groupBy("source_no", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn(
        "start", _preceding_size(Window.partitionBy("source_no").orderBy("lane"))
    ).drop("size")
    bucket_window = Window.partitionBy("source_no", "lane").orderBy("draw", "key")
    with_offsets = bucketed.join(stage(buckets), ["source_no", "lane"]).withColumns(
        {
            "slot": struct(
                "source_no", "lane", row_number().over(bucket_window).alias("row")
            ),
            "start": col("start") + _preceding_size(bucket_window),
        }
    )
    return with_offsets.drop("draw", "lane")


def _split_into_pieces(
    documents: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    start = col("start")
    end = col("start") + col("size")
    first_block, last_block = (
        call_function("div", offset, lit(block_words)) for offset in (start, end - 1)
    )
    doc_blocks = documents.filter(col("size") > 0).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    piece_end = least(end, block_start + col("words"))
    return (
        doc_blocks.join(sampled_blocks, ["source_no", "block"])
        .filter(piece_end > piece_start)
        .withColumns(
            {
                "offset": piece_start - block_start,
                "first_word": piece_start - start,
                "words": piece_end - piece_start,
            }
        )
        .drop("source_no", "block", "start", "source_size", "target")
    )


def _with_texts(pieces: Column, text: Column) -> Column:
    """Add `text` to a document's pieces. Whitespace is preserved, so the pieces concatenate to the original document."""

    def is_partial(piece: Column) -> Column:
        return piece["words"] < piece["size"]

    def with_text(piece: Column, words: Column) -> Column:
        piece_text = array_join(
            F.slice(
                words, (piece["first_word"] + 1).cast("int"), piece["words"].cast("int")
            ),
            "",
        )
        return piece.withField(
            "text", when(is_partial(piece), piece_text).otherwise(text)
        ).dropFields("size")

    doc_words = when(
        exists(pieces, is_partial),
        regexp_extract_all(text, lit(f"{SPACE}*+{NON_SPACE}++{SPACE}*+"), 0),
    )
    return let(
        doc_words,
        lambda words: transform(pieces, lambda piece: with_text(piece, words)),
    )


def _preceding_size(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _count_blocks(word_count: int | np.ndarray, block_words: int) -> int | np.ndarray:
    return -(-word_count // block_words)


def _random_permutation(rng: np.random.Generator, size: int) -> Callable[[int], int]:
    """Return a random affine permutation of range(size). This suffices because block contents are already shuffled."""
    stride, shift = rng.integers(1, 2**62, 2).tolist()
    while size and math.gcd(stride, size) > 1:
        stride += 1
    return lambda index: (index * stride + shift) % size
