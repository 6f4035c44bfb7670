"""Exact token counts using a byte-level BPE tokenizer compiled into a deterministic finite-state transducer.

The transducer reads one character at a time, and each transition outputs the number of tokens it
adds. Long texts are split into chunks at arbitrary offsets and distributed across tasks. Each chunk
yields a map from its entry state to its exit state and token count. These maps compose
associatively, so a prefix scan over them gives the cumulative count at the end of every chunk.
"""

import json
import marshal
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from curbside.llm.frames import document_key
from curbside.llm.text_arrays import map_texts
from curbside.llm.transducer import RESET_PATTERN, INITIAL_STATE, State, Transducer


class StateMap(NamedTuple):
    """The state transition for a chunk, valid for any entry state.

    All entry states converge after the prefix `head`; the remainder adds `tokens` and ends in state
    `exit`. If the states never converge, `head` is the whole chunk and `exit` is None.
    """

    head: str
    tokens: int = 0
    exit: State | None = None


def count_tokens(
    docs: DataFrame, tokenizer_file: str, *, chunk_characters: int = 32_768
) -> DataFrame:
    """Count the tokens in each row, returning `doc_id`, `n_bytes`, `n_tokens` and `running_tokens`.

    `running_tokens` holds the token count of the text truncated at the end of each chunk.

    `tokenizer_file` is a byte-level BPE in the JSON format of the `tokenizers` library. A relative
    path is resolved against TOKENIZER_DIR, and the file is only needed on the driver. No tokens are
    added, no padding or truncation is applied, and a special token's string counts as one token.
    Null and empty texts have zero tokens, and duplicate rows are preserved. `n_tokens` is
    independent of the chunk size.
    """
    transducer_bc = docs.sparkSession.sparkContext.broadcast(
        load_transducer(tokenizer_file)
    )

    def build_state_maps(chunks: list[bytes]) -> list[bytes]:
        return [
            marshal.dumps(
                tuple(state_map(transducer_bc.value, chunk.decode(errors="replace"))), 2
            )
            for chunk in chunks
        ]

    @arrow_udf("array<long>")
    def scan_state_maps(serialized_maps: pa.Array) -> pa.Array:
        maps_per_text = (
            [StateMap(*marshal.loads(blob)) for blob in blobs]
            for blobs in serialized_maps.to_pylist()
        )
        return pa.array(
            [running_counts(transducer_bc.value, maps) for maps in maps_per_text],
            pa.list_(pa.int64()),
        )

    chunk_maps = _split_into_chunks(docs, chunk_characters).withColumns(
        {
            "n_bytes": octet_length("chunk"),
            "map": map_texts(build_state_maps, pa.binary(), col("chunk")),
        }
    )
    # Count duplicate rows instead of collecting them, so each group holds the state maps of only one text.
    distinct_maps = chunk_maps.groupBy(
        "doc_id", "key", "number", "n_bytes", "map"
    ).count()
    doc_maps = distinct_maps.groupBy("doc_id", "key").agg(
        F.max("count").alias("copies"),
        F.sum("n_bytes").alias("n_bytes"),
        sort_array(collect_list(struct("number", "map"))).alias("maps"),
    )
    running_tokens = explode(
        array_repeat(scan_state_maps("maps.map"), col("copies").cast("int"))
    ).alias("running_tokens")
    counts = doc_maps.select("doc_id", "n_bytes", running_tokens)
    return counts.select(
        "doc_id",
        "n_bytes",
        element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )


def load_transducer(tokenizer_file: str) -> Transducer:
    """Compile a tokenizer file into a transducer. A relative path is resolved against TOKENIZER_DIR."""
    return Transducer(
        json.loads(
            Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file).read_bytes()
        )
    )


def state_map(transducer: Transducer, chunk: str) -> StateMap:
    """Compute a chunk's state map independently of the preceding text."""
    if not (reset := RESET_PATTERN.search(chunk)):
        return StateMap(chunk)
    state, n_tokens = transducer.run(INITIAL_STATE, chunk[reset.start() :])
    return StateMap(chunk[: reset.start()], n_tokens, state)


def compose(transducer: Transducer, first: StateMap, second: StateMap) -> StateMap:
    """Compose the state maps of two consecutive chunks."""
    if first.exit is None:
        return second._replace(head=first.head + second.head)
    state, n_tokens = transducer.run(first.exit, second.head)
    if second.exit is None:
        return StateMap(first.head, first.tokens + n_tokens, state)
    return StateMap(
        first.head,
        first.tokens + n_tokens + transducer.finish(state) + second.tokens,
        second.exit,
    )


def running_counts(transducer: Transducer, state_maps: list[StateMap]) -> list[int]:
    """Return the cumulative token count at the end of each chunk, given a text's state maps in order."""
    prefixes = prefix_scan(
        [StateMap("", 0, INITIAL_STATE), *state_maps], partial(compose, transducer)
    )
    return [prefix.tokens + transducer.finish(prefix.exit) for prefix in prefixes[1:]]


def prefix_scan(items: list, combine: Callable) -> list:
    """Compute an inclusive prefix scan with the Brent-Kung network, in O(log n) levels of independent steps."""
    if len(items) < 2:
        return items
    prefixes = list(items)
    prefixes[1::2] = prefix_scan(list(map(combine, items[0::2], items[1::2])), combine)
    prefixes[2::2] = list(map(combine, prefixes[1::2], items[2::2]))
    return prefixes


def _split_into_chunks(docs: DataFrame, chunk_characters: int) -> DataFrame:
    """Split texts into numbered chunks. Texts that fit in a single chunk skip the shuffle."""
    texts = docs.select(
        "doc_id", document_key().alias("key"), coalesce("text", lit("")).alias("text")
    )
    is_long = octet_length("text") > chunk_characters
    chunk_array = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_characters}}}+"), 0)
    chunks = texts.filter(is_long).select(
        "doc_id", "key", posexplode(chunk_array).alias("number", "chunk")
    )
    return chunks.hint("rebalance", "key", "number").union(
        texts.filter(~is_long).select("doc_id", "key", lit(0), "text")
    )
