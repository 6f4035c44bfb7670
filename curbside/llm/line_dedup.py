"""Near-duplicate line removal using an exact set-similarity join in pure Spark SQL.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). Each line's words are sorted by ascending
frequency, so two similar lines must share a prefix token. Candidate pairs are pruned by a length
filter, a positional filter and a parity bitmap filter (Sandes, Teodoro and Melo, 2020). The
remaining pairs are verified by computing the Jaccard similarity of their full word sets. Words
are represented by their 64-bit hashes throughout.

Exact duplicates are collapsed before the join. Large buckets of near-duplicates also avoid an
all-pairs comparison: one match is enough to remove a line, so each line is first compared only
with its bucket's earliest line. The join then skips pairs whose later line is already resolved.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_repeat,
    array_size,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from curbside.llm.frames import (
    SPACE,
    Stage,
    cached_on_disk,
    document_key,
    let,
    membership_filter,
    pack_rows,
    session_settings,
    unpack_rows,
    workspace,
)
from curbside.sources.scratch import materialize

# A token is a long with a word's frequency level in its top byte, followed by the word's hash.
HASH_BITS = 56
LEVELS_PER_DOUBLING = 2
# Tokens below this value represent words that occur only once.
REPEATED_TOKEN = LEVELS_PER_DOUBLING << HASH_BITS

# A bucket holds lines that share two consecutive prefix tokens. Tokens below COMMON_TOKEN are too rare to form a large one.
LARGE_BUCKET_SIZE = 32
COMMON_TOKEN = 5 * REPEATED_TOKEN
# Hot tokens occur 1,024 times or more, so even generating the pairs of resolved lines is too expensive.
HOT_TOKEN = 10 * REPEATED_TOKEN

# The bitmap filter is not selective for lines with this many words, so they must share two tokens of an extended prefix.
LONG_LINE = 64
# Narrower size bands mean fewer comparisons, but more index entries replicated across two bands.
BAND_WIDTH = 1.25
# Line numbers, sizes and positions are all bounded by the maximum array length.
MAX_INT = 2**31 - 1

# Intermediate tables mostly hold hashes, which gain little from encoding and nothing from min/max data skipping.
PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
STEP_SETTINGS = {
    # JVM lowercasing is much faster than ICU's on lines with non-ASCII characters.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The legacy format writes list elements consecutively, without wrapping each in a group.
    "spark.sql.parquet.writeLegacyFormat": "true",
    # A task counts far more distinct words than the fast aggregation hash map's default capacity of 2^16.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
}


@dataclass(frozen=True)
class _JaccardBounds:
    """Overlap, prefix and size bounds derived from a Jaccard threshold, in exact integer arithmetic."""

    threshold: Fraction

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with this overlap meet the threshold. `overlap` is evaluated once."""
        min_overlap_ratio = self.threshold / (1 + self.threshold)
        return (
            overlap * min_overlap_ratio.denominator
            >= (size.cast("long") + other_size) * min_overlap_ratio.numerator
        )

    def prefix(self, size: Column) -> Column:
        """Return the prefix length needed to match every similar set."""
        return _floor_multiply(size, 1 - self.threshold) + self.meetings(size)

    def short_prefix(self, size: Column) -> Column:
        """Return the prefix length needed to match every similar set of equal or larger size."""
        return _floor_multiply(
            size, (1 - self.threshold) / (1 + self.threshold)
        ) + self.meetings(size)

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum set size that passes the positional filter at this position of a smaller set."""
        max_overlap = least(size, size - position + self.meetings(size) - 1)
        return _floor_multiply(max_overlap, 1 + 1 / self.threshold) - size

    @property
    def band_ratio(self) -> float:
        """Growth factor of the size bands, chosen so that similar sets are at most one band apart."""
        return BAND_WIDTH / float(self.threshold)

    def meetings(self, size: Column) -> Column:
        """Return the number of prefix tokens a set must share with a larger set."""
        return when(size >= max(LONG_LINE, 1 // self.threshold + 1), 2).otherwise(1)


@dataclass(frozen=True)
class _Entry:
    """A prefix index entry on one side of a join: a token set and the `position` of the matching prefix token."""

    bucket: Column
    place: Column
    size: Column
    bitmap: Column
    position: Column
    settled: Column

    @staticmethod
    def columns(bucket: Column, settled: Column) -> list[Column]:
        """Pack a `_build_prefix_index` row into four longs that sort by `place`, as each shuffled field costs eight bytes."""
        line_bits = shiftleft(col("line").cast("long"), 32)
        return [
            col("id"),
            (line_bits + col("size") * 2 + settled.cast("long")).alias(
                "line_size_settled"
            ),
            shiftleft(bucket.cast("long"), 32)
            .bitwiseOR(col("position"))
            .alias("bucket_position"),
            col("bitmap"),
        ]

    @classmethod
    def of(cls, side: str) -> "_Entry":
        """Unpack the `columns` of the table or struct named `side`. The bucket is truncated to its lower 32 bits."""
        set_fields = col(f"{side}.line_size_settled")
        token_fields = col(f"{side}.bucket_position")
        return cls(
            bucket=shiftrightunsigned(token_fields, 32),
            place=struct(
                col(f"{side}.id").alias("id"),
                shiftright(set_fields, 32).cast("int").alias("line"),
            ),
            size=shiftright(set_fields, 1).bitwiseAND(MAX_INT),
            bitmap=col(f"{side}.bitmap"),
            position=token_fields.bitwiseAND(MAX_INT),
            settled=set_fields.bitwiseAND(1) == 1,
        )


def dedup_lines(
    docs: DataFrame, *, threshold: float = 0.8, counters: int = 1 << 21
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and `removed` line numbers.

    Each line is lowercased and split on ASCII whitespace into a set of words. It is removed if its
    Jaccard similarity with any earlier line, removed or not, is at least `threshold`. Lines are
    ordered by `doc_id` (nulls last), then by zero-based line number. Tied lines don't remove each
    other, so duplicate rows get identical results. Blank lines and null texts are preserved.

    Word frequencies over all distinct lines are counted in `counters` hash buckets. This setting only affects performance.
    """
    return _with_removed_lines(
        docs.select("doc_id", "text"), threshold, counters
    ).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        coalesce(array_size(_split_lines(col("row.text"))), lit(0)).alias("n_lines"),
        coalesce("removed", array()).alias("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, *, threshold: float = 0.8, counters: int = 1 << 21
) -> DataFrame:
    """Deduplicate each document's `text` as in `dedup_lines`. Documents with no lines left are kept with empty text."""
    return unpack_rows(
        _with_removed_lines(docs, threshold, counters), _remaining_text()
    )


def _with_removed_lines(docs: DataFrame, threshold: float, counters: int) -> DataFrame:
    if not 0.001 <= threshold <= 1:
        raise ValueError("threshold must be from 0.001 to 1")
    jaccard = _JaccardBounds(Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(document_key().alias("key"), "text")
    with session_settings(docs.sparkSession, STEP_SETTINGS), workspace(
        docs.sparkSession, **PLAIN_PARQUET_OPTIONS
    ) as stage:
        token_sets, exact_duplicates = _deduplicate_token_sets(
            texts, jaccard, counters, stage
        )
        leader_matches = stage(
            _verified(
                stage(_pair_with_bucket_leaders(token_sets, jaccard, stage)),
                texts,
                jaccard,
                stage,
            )
        )
        join_matches = _verified(
            stage(
                _find_candidate_pairs(
                    _mark_resolved(token_sets, leader_matches, stage), jaccard
                )
            ),
            texts,
            jaccard,
            stage,
        )
        removed = (
            exact_duplicates.union(leader_matches).union(join_matches).groupBy("key")
        )
        removed = materialize(
            removed.agg(sort_array(collect_set("line")).alias("removed"))
        )
    return pack_rows(docs, document_key().alias("key")).join(removed, "key", "left")


def _frequency_levels(lines: DataFrame, counters: int) -> DataFrame:
    """Return one row with an array of `counters` bytes holding the log-scaled word count of each hash bucket."""
    by_counter = lines.select(explode("words").alias("word")).groupBy(
        pmod("word", lit(counters)).alias("counter")
    )
    level = floor(log2("count") * LEVELS_PER_DOUBLING)
    repeated = (
        by_counter.count()
        .filter("count > 1")
        .select((shiftleft("counter", 8) + level).alias("cell"))
    )
    cells = repeated.agg(sort_array(collect_list("cell")).alias("cells"))

    def pad_with_zeros(cell: Column, index: Column) -> Column:
        previous_counter = coalesce(shiftright(get("cells", index - 1), 8), lit(-1))
        gap = (shiftright(cell, 8) - previous_counter - 1).cast("int")
        return concat(
            array_repeat(lit(0).cast("byte"), gap),
            array(cell.bitwiseAND(255).cast("byte")),
        )

    # Only repeated words have a cell. A sentinel past the last counter pads the array to its full length.
    with_sentinel = cells.select(
        array_append("cells", lit(counters << 8).cast("long")).alias("cells")
    )
    return with_sentinel.select(
        F.slice(flatten(transform("cells", pad_with_zeros)), 1, counters).alias(
            "levels"
        )
    )


def _line_sets(
    lines: DataFrame, levels: DataFrame, jaccard: _JaccardBounds, counters: int
) -> DataFrame:
    """Compute the join inputs for each non-blank line: its key, line number, digest, bitmap, size and prefix."""

    def encode_token(word_hash: Column) -> Column:
        level = col("levels")[pmod(word_hash, lit(counters))].cast("long")
        # Tokens are never null, but Spark only sorts them without boxing if it knows they are non-nullable.
        return zeroifnull(
            shiftleft(level, HASH_BITS).bitwiseOR(
                shiftrightunsigned(word_hash, 64 - HASH_BITS)
            )
        )

    def toggle_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(bit_masks[token.bitwiseAND(63)])

    bit_masks = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(64)))
    tokens = sort_array(transform("words", encode_token))
    # A lambda cannot contain a subquery. Spark collapses these two projections, so the lookup array isn't copied into rows.
    with_levels = lines.filter(F.size("words") > 0).withColumn(
        "levels", levels.scalar()
    )
    tokenized = with_levels.select(
        "key", "line", _words_hash().alias("digest"), tokens.alias("tokens")
    )
    size = F.size("tokens").cast("long")
    return tokenized.select(
        "key",
        "line",
        "digest",
        aggregate("tokens", lit(0).cast("long"), toggle_bit).alias("bitmap"),
        size.alias("size"),
        F.slice("tokens", 1, jaccard.prefix(size).cast("int")).alias("prefix"),
    )


def _deduplicate_token_sets(
    texts: DataFrame, jaccard: _JaccardBounds, counters: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the token sets with the `place` of their first occurrence, and the `key` and `line` of later exact duplicates.

    Exact duplicates have the same words in the same order; reordered lines are left to the join. Duplicates are matched
    by digest to avoid shuffling their words, and nearly all are filtered out before words are counted and sorted.
    """
    dedup_keys = {"digest": _words_hash(), "check": array_max("words")}
    lines = _with_word_hashes(_explode_lines(texts)).withColumns(dedup_keys)
    with cached_on_disk(lines):
        lines = lines.filter(col("check").isNotNull())
        duplicate_digests = stage(
            lines.groupBy("digest").count().filter("count > 1").select("digest")
        )
        may_be_duplicate = membership_filter(duplicate_digests, stage)(col("digest"))
        # A unique line may pass the filter as a false positive, in which case it is its own first occurrence.
        first_occurrences = stage(
            lines.filter(may_be_duplicate)
            .groupBy(*dedup_keys)
            .agg(F.min(_line_position()).alias("first"))
        )
        may_be_first = membership_filter(first_occurrences.select("first"), stage)(
            _line_position()
        )
        duplicates = (
            lines.filter(may_be_duplicate)
            .join(first_occurrences, list(dedup_keys))
            .filter(_line_position() > col("first"))
        )

        levels = stage(
            _frequency_levels(lines.filter(~may_be_duplicate | may_be_first), counters)
        )
        unique_sets = _line_sets(
            lines.filter(~may_be_duplicate), levels, jaccard, counters
        )
        repeated_sets = _line_sets(
            lines.filter(may_be_duplicate & may_be_first), levels, jaccard, counters
        )
        set_columns = _line_position().alias("place"), "size", "prefix"
        repeated_sets = repeated_sets.groupBy("digest", "bitmap").agg(
            F.min(struct(*set_columns)).alias("first")
        )
        token_sets = unique_sets.select("bitmap", *set_columns).unionByName(
            repeated_sets.select("bitmap", "first.*")
        )
        return stage(token_sets), stage(duplicates.select("key", "line"))


def _build_prefix_index(token_sets: DataFrame) -> DataFrame:
    """Explode each set into one row per prefix token, skipping tokens that occur only once. Also flatten `place`."""
    entries = token_sets.select(
        "*", "place.*", posexplode("prefix").alias("position", "token")
    )
    return entries.filter(col("token") >= REPEATED_TOKEN)


def _build_short_prefix_index(
    token_sets: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    return _build_prefix_index(token_sets).filter(
        col("position") < jaccard.short_prefix(col("size"))
    )


def _pair_with_bucket_leaders(
    token_sets: DataFrame, jaccard: _JaccardBounds, stage: Stage
) -> DataFrame:
    """Pair each line in a large bucket with that bucket's earliest line."""
    common_entries = _build_short_prefix_index(token_sets, jaccard).filter(
        col("token") >= COMMON_TOKEN
    )
    common_entries = common_entries.withColumn(
        "crowd", xxhash64("token", get("prefix", col("position") + 1))
    )
    large_buckets = stage(
        common_entries.groupBy("crowd")
        .count()
        .filter(col("count") >= LARGE_BUCKET_SIZE)
        .select("crowd")
    )
    entry = struct(*_Entry.columns(col("crowd"), lit(False))).alias("x")
    members = stage(
        common_entries.join(large_buckets, "crowd", "left_semi").select("crowd", entry)
    )
    pairs = members.join(
        stage(members.groupBy("crowd").agg(F.min("x").alias("y"))), "crowd"
    )
    x, y = _Entry.of("x"), _Entry.of("y")
    return (
        pairs.filter(_passes_similarity_filters(x, y, jaccard))
        .select(*_order_pair(x, y))
        .distinct()
    )


def _mark_resolved(
    token_sets: DataFrame, settled: DataFrame, stage: Stage
) -> DataFrame:
    """Flag resolved sets in a `settled` column. A membership filter lets most unresolved sets skip the join."""
    resolved_positions = settled.select(_line_position().alias("place"))
    may_be_resolved = membership_filter(resolved_positions, stage)(col("place"))
    flagged = token_sets.filter(may_be_resolved).join(
        resolved_positions.distinct().withColumn("settled", lit(True)), "place", "left"
    )
    return flagged.unionByName(
        token_sets.filter(~may_be_resolved), allowMissingColumns=True
    ).fillna({"settled": False})


def _find_candidate_pairs(token_sets: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Find all pairs of a longer set x and a shorter set y that pass the filters and whose later line is unresolved.

    Sets are joined on a token within the longer set's size band, so sets of very different sizes are never compared.
    Resolved sets probe for a hot token by its negated value, under which only unresolved sets are indexed.
    The join key is a hash of token and band. A collision only adds pairs to compare.
    """
    token = col("token")
    is_resolved = col("settled")
    size = col("size")
    band = col("band")
    token_sets = token_sets.withColumn("band", floor(log(jaccard.band_ratio, size)))
    token_sets = token_sets.withColumn(
        "band_end", floor(F.pow(jaccard.band_ratio, band + 1))
    )
    reaches_next_band = jaccard.largest_partner(size, col("position")) >= col(
        "band_end"
    )
    bands = when(reaches_next_band, array(band, band + 1)).otherwise(array(band))
    probe_token = when((token >= HOT_TOKEN) & is_resolved, -token).otherwise(token)
    index_tokens = when(
        (token >= HOT_TOKEN) & ~is_resolved, array(token, -token)
    ).otherwise(array(token))
    longer = (
        _build_prefix_index(token_sets)
        .select(*_Entry.columns(xxhash64(probe_token, band), is_resolved))
        .alias("x")
    )
    shorter = (
        _build_short_prefix_index(token_sets, jaccard)
        .withColumn("band", explode(bands))
        .withColumn("token", explode(index_tokens))
    )
    shorter = shorter.select(*_Entry.columns(xxhash64(token, band), is_resolved)).alias(
        "y"
    )
    x, y = _Entry.of("x"), _Entry.of("y")
    # Nearly all pairs that pass the filters are self-matches, which can be detected without building the `place` structs.
    is_not_self_match = (col("x.id") != col("y.id")) | (
        col("x.line_size_settled") != col("y.line_size_settled")
    )
    is_longer = (x.size > y.size) | ((x.size == y.size) & (x.place > y.place))
    is_later_unresolved = ~when(x.place > y.place, x.settled).otherwise(y.settled)
    token_matches = longer.join(shorter, x.bucket == y.bucket)
    token_matches = token_matches.filter(
        is_not_self_match
        & _passes_similarity_filters(x, y, jaccard)
        & is_longer
        & is_later_unresolved
    )
    match_counts = token_matches.groupBy(
        *_order_pair(x, y), jaccard.meetings(y.size).alias("needed")
    ).count()
    return match_counts.filter(col("count") >= col("needed")).select("earlier", "later")


def _passes_similarity_filters(x: _Entry, y: _Entry, jaccard: _JaccardBounds) -> Column:
    """Check the bitmap, length and positional filters. Each uses an upper bound on the sets' overlap."""
    length_bound = least(x.size, y.size)
    position_bound = (
        least(x.size - x.position, y.size - y.position)
        + jaccard.meetings(length_bound)
        - 1
    )
    bitmap_bound = shiftright(
        x.size + y.size - bit_count(x.bitmap.bitwiseXOR(y.bitmap)), 1
    )
    return reduce(
        and_,
        (
            jaccard.is_reached(bound, x.size, y.size)
            for bound in (bitmap_bound, length_bound, position_bound)
        ),
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, jaccard: _JaccardBounds, stage: Stage
) -> DataFrame:
    """Return the `key` and `line` of the later line in each pair whose exact Jaccard similarity meets the threshold."""
    line_positions = pairs.select(explode(array("earlier", "later")).alias("place"))
    doc_and_line_hashes = line_positions.select(
        explode(array(xxhash64("place.id"), xxhash64("place")))
    )
    may_be_candidate = membership_filter(doc_and_line_hashes, stage)
    lines = _explode_lines(texts.filter(may_be_candidate(xxhash64("key.id")))).filter(
        may_be_candidate(xxhash64(_line_position()))
    )
    lines = stage(
        _with_word_hashes(
            lines.join(
                line_positions.distinct(), _line_position() == col("place"), "left_semi"
            )
        )
    )
    earlier_lines = lines.select(
        _line_position().alias("earlier"), col("words").alias("earlier_words")
    )
    pairs_with_words = (
        pairs.filter("earlier < later")
        .join(earlier_lines, "earlier")
        .join(lines, _line_position() == col("later"))
    )
    overlap = F.size(array_intersect("words", "earlier_words")).cast("long")
    similar_pairs = pairs_with_words.filter(
        jaccard.is_reached(overlap, F.size("words"), F.size("earlier_words"))
    )
    return similar_pairs.select("key", "line").distinct()


def _remaining_text() -> Column:
    text = col("row.text")
    removed = col("removed")
    remaining_lines = let(
        _split_lines(text),
        lambda lines: transform(
            array_except(sequence(lit(0), F.size(lines) - 1), removed),
            lambda i: lines[i],
        ),
    )
    return when(removed.isNull(), text).otherwise(array_join(remaining_lines, "\n"))


def _order_pair(x: _Entry, y: _Entry) -> tuple[Column, Column]:
    return least(x.place, y.place).alias("earlier"), greatest(x.place, y.place).alias(
        "later"
    )


def _words_hash() -> Column:
    return xxhash64("words")


def _line_position() -> Column:
    return struct(col("key.id").alias("id"), "line")


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "key", posexplode(_split_lines(col("text"))).alias("line", "text")
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _with_word_hashes(lines: DataFrame) -> DataFrame:
    """Replace each line's text with a `words` array of its distinct word hashes."""
    # Splitting on a single literal character is much faster, and most lines have no other whitespace.
    needs_regex = reduce(or_, (col("text").contains(char) for char in "\t\v\f\r"))
    words = when(needs_regex, split("text", SPACE)).otherwise(split("text", " "))
    hashes = transform(words, lambda word: xxhash64(word))
    lowercased = lines.withColumn("text", lower("text"))
    return lowercased.select(
        "key", "line", array_except(hashes, array(xxhash64(lit("")))).alias("words")
    )


def _floor_multiply(size: Column, factor: Fraction) -> Column:
    return call_function("div", size * factor.numerator, lit(factor.denominator))
