"""A byte-level BPE tokenizer as a deterministic finite-state transducer from characters to token counts.

It is the product of three finite-state machines: a special token matcher, a pre-tokenizer that
follows the tokenizer's split pattern, and a per-word BPE token counter. The full transition table
is far too large to precompute, so transitions are compiled on first use, as in a lazy DFA regex
engine, and the table is cleared when it reaches its size limit.
"""

import re
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

# These limits keep a worker's caches at about 250 MB.
MAX_TRANSITIONS = 750_000
MAX_PATHS, MAX_PATH_LENGTH = 300_000, 32

# Positions where continuing from any state is equivalent to finishing and restarting from the initial state.
RESET_PATTERN = re.compile(r"(?= \S)|(?<=\S)(?=[\t\n\r ])")
_SPACE_BEFORE_WORD_PATTERN = re.compile(r" (?=\S)")

# Suffixes that the byte-level split pattern treats as separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Each character class is identified by a representative character.
LETTER, NUMBER, OTHER, WHITE = KINDS = "a", "1", "!", "\t"
END = ""

# A candidate for a word's last token: (prefix read so far, previous token, number of tokens it would replace).
Thread = tuple[str, str, int]
WORD_START: tuple[Thread, ...] = (("", "", 0),)

# (possible special token prefix, current word's character class, buffered characters, current word's threads)
State = tuple[str, str, str, tuple[Thread, ...]]
INITIAL_STATE: State = ("", "", "", WORD_START)

_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


class Merge(NamedTuple):
    rank: int
    left: str
    right: str


class WordTokenCounter:
    """Counts a word's BPE tokens incrementally, from left to right.

    A token sequence is a word's encoding if and only if no adjacent pair would have merged
    differently (Berglund and van der Merwe, 2023). So among the tokens ending at a given symbol,
    exactly one can follow the last token of the preceding text.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._made_by = dict.fromkeys(ByteLevel.alphabet(), Merge(-1, "", ""))
        for rank, (left, right) in enumerate(merges):
            if not (
                left in self._made_by
                and right in self._made_by
                and self._stay_apart(left, right, rank)
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} doesn't follow from the merges before it"
                )
            self._made_by[left + right] = Merge(rank, left, right)
        self._unfinished = {
            token[:end] for token in self._made_by for end in range(1, len(token))
        }

    def step(
        self, threads: tuple[Thread, ...], symbol: str
    ) -> tuple[tuple[Thread, ...], int]:
        """Consume one byte and return the new threads and the token count delta, which merges can make negative."""
        extended = [
            (prefix + symbol, previous, replaced)
            for prefix, previous, replaced in threads
        ]
        for token, previous, replaced in extended:
            if token in self._made_by and (
                not previous or self._stay_apart(previous, token, len(self._ranks))
            ):
                break
        delta = 1 - replaced
        active = [
            (prefix, previous, replaced + delta)
            for prefix, previous, replaced in extended
            if prefix in self._unfinished
        ]
        return (*active, ("", token, 0)), delta

    def _stay_apart(self, left: str, right: str, rank_limit: int) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the boundary of two tokens, by unwinding their merges."""
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_merge = self._made_by[left]
            right_merge = self._made_by[right]
            if left_merge.rank > right_merge.rank:
                rank_limit = left_merge.rank
                left = left_merge.right
            elif right_merge.rank >= 0:
                rank_limit = right_merge.rank + 1
                right = right_merge.left
            else:
                return True
        return False


@cache
def kind_of(character: str) -> str:
    """Return a character's class, querying the tokenizer library so that both use the same Unicode version."""
    return next(
        kind
        for kind in KINDS
        if len(_PRE_TOKENIZER.pre_tokenize_str(kind + character)) == 1
    )


@cache
def _to_byte_symbols(character: str) -> str:
    """Encode a character's bytes in the vocabulary's byte-level alphabet."""
    return _PRE_TOKENIZER.pre_tokenize_str(character)[0][0]


def pre_tokenize_step(
    kind: str, held: str, character: str
) -> tuple[str, str, list[str]]:
    """Return the pre-tokenizer's next state and the characters it emits, split at word boundaries.

    The last whitespace character, which may belong to the next word, and any partial contraction
    are buffered in `held` until the next character or the `END` of the text.
    """
    new_kind = kind_of(character) if character else ""
    if held.startswith("'"):
        if character and held + character in CONTRACTIONS:
            return "", "", [held + character, ""]
        if character and any(
            suffix.startswith(held + character) for suffix in CONTRACTIONS
        ):
            return "", held + character, [""]
        flushed = ["'", held[1:]] if held[1:] else ["'"]
        kind, held, parts = pre_tokenize_step(
            LETTER if held[1:] else OTHER, "", character
        )
        return kind, held, [*flushed[:-1], flushed[-1] + parts[0], *parts[1:]]
    if held and new_kind in (WHITE, ""):
        return new_kind, character, [held]
    if held == " ":
        return new_kind, "", ["", held + character]
    if new_kind == kind:
        return kind, "", [character]
    if new_kind == WHITE or character == "'":
        return "", character, ["", held, ""]
    return new_kind, "", ["", held, character]


class Transducer:
    """A token-counting transducer built from a parsed `tokenizers` JSON config."""

    def __init__(self, config: dict):
        _check_supported(config)
        merges = config["model"]["merges"]
        self._words = WordTokenCounter(
            [
                tuple(merge.split(" ") if isinstance(merge, str) else merge)
                for merge in merges
            ]
        )
        self._specials = {token["content"] for token in config["added_tokens"]}
        self._special_starts = {
            "",
            *(
                token[: end + 1]
                for token in self._specials
                for end in range(len(token))
            ),
        }
        self._rows: dict[State, _Row] = {}
        self._transitions = 0
        self._paths = _PathCache(self)

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume `text` and return the resulting state and token count.

        A word's path from its leading space to the next is context-independent, so its count is cached.
        """
        first, *words = _SPACE_BEFORE_WORD_PATTERN.split(text)
        state, count = self.walk(state, first)
        if not words:
            return state, count
        last_state, last_count = self.walk(INITIAL_STATE, " " + words.pop())
        return (
            last_state,
            count
            + self.finish(state)
            + sum(map(self._paths.__getitem__, words))
            + last_count,
        )

    def walk(self, state: State, characters: Iterable[str]) -> tuple[State, int]:
        """Compute the same result as `run`, one transition at a time."""
        row, total = self._row(state), 0
        for character in characters:
            row, delta = row[character]
            total += delta
        return row.state, total

    def finish(self, state: State) -> int:
        """Return the number of tokens added if the text ends in `state`."""
        special_prefix, _, held, _ = state
        return (
            self._read_ordinary(state, [*special_prefix, END])[1]
            if special_prefix or held
            else 0
        )

    def compile(self, state: State, character: str) -> "tuple[_Row, int]":
        """Compile the transition from `state` on `character` after a cache miss."""
        self._transitions += 1
        if self._transitions > MAX_TRANSITIONS:
            for row in self._rows.values():
                row.clear()
            self._rows, self._transitions = {}, 0
        pending = state[0] + character
        start = next(
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._special_starts
        )
        if pending[start:] in self._specials:
            return (
                self._row(INITIAL_STATE),
                self._read_ordinary(state, [*pending[:start], END])[1] + 1,
            )
        next_state, delta = self._read_ordinary(state, pending[:start])
        return self._row((pending[start:], *next_state[1:])), delta

    def _read_ordinary(
        self, state: State, characters: Iterable[str]
    ) -> tuple[State, int]:
        _, kind, held, threads = state
        total = 0
        for character in characters:
            kind, held, parts = pre_tokenize_step(kind, held, character)
            for index, part in enumerate(parts):
                threads = WORD_START if index else threads
                for symbol in "".join(map(_to_byte_symbols, part)):
                    threads, delta = self._words.step(threads, symbol)
                    total += delta
        return ("", kind, held, threads), total

    def _row(self, state: State) -> "_Row":
        if (row := self._rows.get(state)) is None:
            row = self._rows[state] = _Row()
            row.state, row.transducer = state, self
        return row


class _Row(dict):
    """One state's compiled transitions, mapping each character to the next state's row and a token count delta."""

    __slots__ = ("state", "transducer")

    def __missing__(self, character: str) -> "tuple[_Row, int]":
        transition = self[character] = self.transducer.compile(self.state, character)
        return transition


class _PathCache(dict):
    """A cache of token counts for recently seen short words, each counted with its leading space."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self._transducer = transducer

    def __missing__(self, word: str) -> int:
        state, count = self._transducer.walk(INITIAL_STATE, " " + word)
        count += self._transducer.finish(state)
        if len(self) >= MAX_PATHS:
            self.clear()
        if len(word) <= MAX_PATH_LENGTH:
            self[word] = count
        return count


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a normalizer": config.get("normalizer"),
        "no plain byte-level splitting": (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ),
        "no plain BPE over all bytes": (
            model.get("type") != "BPE"
            or any(map(model.get, unsupported_options))
            or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        ),
        "added tokens that overlap, or that hold or strip white space": any(
            any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or re.search(r"\s", token["content"])
            or any(
                token["content"] in other["content"]
                for other in config["added_tokens"]
                if other is not token
            )
            for token in config["added_tokens"]
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(
            f"this tokenizer can't be compiled: it has {' and '.join(errors)}"
        )
