"""Detects and removes benchmark contamination by streaming documents through a suffix automaton.

The generalised suffix automaton (Blumer et al., 1987) accepts every word n-gram of any benchmark item,
in space linear in the total item length. Scanning a document word by word gives the longest match
ending at each position. A match counts if it is long enough, or covers enough of a short item.

The automaton is broadcast, so documents are never shuffled. A benchmark too large for one automaton
is split across several, which are applied in sequential passes.
"""

import math
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from curbside.llm.frames import evaluate_once, pack_rows, unpack_rows
from curbside.llm.text_arrays import as_bytes, map_texts
from curbside.sources.scratch import materialize

Span = tuple[int, int]

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()

_MATCH_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("item_ids", pa.list_(pa.string())),
        ("cut_text", pa.binary()),
    ]
)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into words made of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class SuffixAutomaton:
    """Suffix automaton over benchmark items, each given as an (id, words, window size) tuple.

    A state represents the n-grams that share the same end positions in the items. It stores the
    `length` of the longest one and a suffix `link` to the state of their next shorter suffix.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes], int]]):
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [0], [0]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item_id, words, window in items:
            for state in self._window_states(words, window):
                self._windows.setdefault(state, {}).setdefault(window, set()).add(
                    item_id
                )
        self._shortest = min((window for _, _, window in items), default=1)

        # For each state, the nearest state with a window on its suffix link path, or the root if there is none.
        self._nearest = [0] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._length.__getitem__):
            self._nearest[state] = (
                state if state in self._windows else self._nearest[self._link[state]]
            )

    def find(self, words: list[bytes]) -> tuple[list[Span], set[str | None]]:
        """Return the spans of `words` that match a benchmark window, and the ids of the matched items."""
        spans, matched_windows = [], set()
        for end, state, match_length in self._longest_matches(words):
            while state := self._nearest[state]:
                for window in self._windows[state]:
                    if window <= match_length:
                        spans.append((end - window, end))
                        matched_windows.add((state, window))
                state = self._link[state]
        return spans, set().union(
            *(self._windows[state][window] for state, window in matched_windows)
        )

    def _longest_matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match ending at each word, if long enough for a window.

        An out-of-vocabulary word resets to the root, so only sufficiently long runs of known words are scanned.
        """
        transitions = self._next
        suffix_links = self._link
        lengths = self._length
        min_window = self._shortest
        for run in re.finditer(
            b"\x01{%d,}" % min_window, bytes(map(transitions[0].__contains__, words))
        ):
            state = match_length = 0
            for end, word in enumerate(words[run.start() : run.end()], run.start() + 1):
                while word not in transitions[state]:
                    state = suffix_links[state]
                    match_length = lengths[state]
                state = transitions[state][word]
                match_length = match_length + 1
                if match_length >= min_window:
                    yield end, state, match_length

    def _window_states(self, words: list[bytes], window: int) -> Iterator[int]:
        state = 0
        for count, word in enumerate(words, 1):
            state = self._next[state][word]
            while self._length[self._link[state]] >= window:
                state = self._link[state]
            if count >= window:
                yield state

    def _extend(self, last_state: int, word: bytes) -> int:
        """Return the state for the longest n-gram of `last_state` followed by `word`, creating it if needed."""
        if word in self._next[last_state]:
            return self._split(last_state, word)
        new_state = self._add_state({}, 0, self._length[last_state] + 1)
        state = last_state
        while word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if self._next[state][word] != new_state:
            self._link[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: bytes) -> int:
        """Return the target of the transition on `word`, cloning it if it also represents longer n-grams."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._next) - 1


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    item_coverage: float = 1.0,
    words_per_pass: int = 250_000,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_hit`, matched `spans` and sorted matching `item_ids`.

    A word is a hit if it is part of an n-gram shared with a benchmark `text`, after `tokenize_words`,
    that is at least `window` words long or covers `item_coverage` of that item. Spans are zero-based,
    end-exclusive word offsets. Null texts and items are treated as empty. Rows with the same `item_id`
    are one item; rows with a null `item_id` still match but are omitted from `item_ids`.
    `words_per_pass` limits the size of each automaton and does not affect the results.
    """
    matches_df = _with_benchmark_matches(
        docs_df.select("doc_id", "text"),
        benchmark_df,
        window,
        item_coverage,
        words_per_pass,
        filler=None,
    )
    return matches_df.select(
        "row.doc_id", "found.n_words", "found.n_hit", "found.spans", "found.item_ids"
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = 10,
    item_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    filler: str = "[…]",
    words_per_pass: int = 250_000,
) -> DataFrame:
    """Replace each span detected by `find_contamination` with `filler`.

    The default filler tokenizes as a word, so the text around a removed span can't form a new match.
    Documents whose hit ratio exceeds `max_hit_share` are dropped. Documents with no hits are unchanged.
    """
    matches_df = _with_benchmark_matches(
        docs_df, benchmark_df, window, item_coverage, words_per_pass, filler.encode()
    )
    filtered_df = matches_df.filter(
        col("found.n_hit") <= max_hit_share * col("found.n_words")
    )
    return unpack_rows(
        filtered_df, coalesce(col("found.cut_text").cast("string"), col("row.text"))
    )


def _with_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    item_coverage: float,
    words_per_pass: int,
    filler: bytes | None,
) -> DataFrame:
    if not 1 <= window <= words_per_pass or not 0 < item_coverage <= 1:
        raise ValueError(
            "window must be from 1 to words_per_pass, and item_coverage above 0 and at most 1"
        )
    matches_df = pack_rows(docs_df, lit(None).cast("string").alias("found"))
    for pass_index, items in enumerate(
        _batch_benchmark_items(benchmark_df, window, item_coverage, words_per_pass)
    ):
        automaton = docs_df.sparkSession.sparkContext.broadcast(SuffixAutomaton(items))
        search = partial(_search_texts, automaton=automaton, filler=filler)
        match_result = map_texts(
            search, _MATCH_RESULT_TYPE, col("row.text"), col("found")
        )
        matches_df = (materialize(matches_df) if pass_index else matches_df).select(
            "row", evaluate_once(match_result).alias("found")
        )
    return matches_df


def _batch_benchmark_items(
    benchmark_df: DataFrame, window: int, item_coverage: float, max_words: int
) -> Iterator[list]:
    """Yield items in batches of at most `max_words` words. Longer items are chunked with overlap so no window is lost."""
    items_df = benchmark_df.select(col("item_id").cast("string"), as_bytes(col("text")))
    batch, word_count = [], 0
    for item_id, text in items_df.toLocalIterator():
        words = tokenize_words(bytes(text))
        item_window = min(
            window, max(math.ceil(round(item_coverage * len(words), 9)), 1)
        )
        for start in range(
            0, len(words) - item_window + 1, max_words - item_window + 1
        ):
            chunk = words[start : start + max_words]
            if word_count + len(chunk) > max_words:
                yield batch
                batch, word_count = [], 0
            batch.append((item_id, chunk, item_window))
            word_count += len(chunk)
    yield batch


def _search_texts(
    texts: list[bytes],
    earlier: list[dict | None],
    automaton: Broadcast,
    filler: bytes | None,
) -> list[tuple]:
    results = []
    for text, previous_result in zip(texts, earlier, strict=True):
        words = tokenize_words(text)
        spans, item_ids = automaton.value.find(words)
        if previous_result:
            spans += [(span["start"], span["end"]) for span in previous_result["spans"]]
            item_ids.update(previous_result["item_ids"])
        spans = _merge_spans(spans)
        cleaned_text = (
            _replace_spans(text, spans, filler)
            if spans and filler is not None
            else None
        )
        n_hit = sum(end - start for start, end in spans)
        results.append(
            (len(words), n_hit, spans, sorted(item_ids - {None}), cleaned_text)
        )
    return results


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _replace_spans(text: bytes, spans: list[Span], filler: bytes) -> bytes:
    words = list(re.finditer(b"[^ ]+", text.translate(_NORMALIZATION_TABLE)))
    starts = [0, *(words[end - 1].end() for _, end in spans)]
    ends = [*(words[start].start() for start, _ in spans), len(text)]
    return filler.join(text[start:end] for start, end in zip(starts, ends, strict=True))
