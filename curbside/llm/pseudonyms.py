"""Format-preserving pseudonymization of PII in pure Spark SQL.

A value that passes its format's validation is parsed as a mixed-radix number: radix 10 for a
decimal digit, 256 for an IP address octet, and so on. A keyed Feistel network permutes all numbers
with those radices (Black and Rogaway, 2002), and the result is written in the original format.
Pseudonyms are therefore valid values, deterministic across documents and runs, collision-free,
and reversible with the key. No shuffle or lookup table is needed.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from curbside.functions.logic import first_matching_condition
from curbside.llm.frames import let, evaluate_once, pack_rows, unpack_rows

FEISTEL_ROUNDS = 10

# There are exactly 17 * 4297 days from 1900 through 2099.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}

# A valid US Social Security number never has this area number or an all-zero part.
INVALID_SSN_AREA = 666

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR_PATTERN = r"(?:19|20)\d\d"


@dataclass(frozen=True)
class PiiFormat:
    """Rules for detecting and validating one kind of PII, and for converting it to and from a mixed-radix number.

    `read` returns an array of (`digit`, `radix`) structs. `write` takes the original value and the new digits.
    """

    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    after: str = r"(?<![\w+])(?<!\d[.,/-])"
    before: str = r"(?![.,/-]?\d|\w)"


def pseudonymize(
    docs: DataFrame, key: str, *, kinds: Collection[str] | None = None
) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text`, `n_replaced`, and the `kinds` of the replaced values in order.

    `kinds` selects from `PII_FORMATS`. Values that fail validation are left unchanged, as are null
    and empty texts. The key appears in the query plan, so protect Spark's logs as you would the key.
    """
    pseudonymized = docs.select(
        "doc_id",
        evaluate_once(_replace_pii(col("text"), key, kinds, direction=1)).alias("new"),
    )
    return pseudonymized.select(
        "doc_id", "new.text", size("new.kinds").alias("n_replaced"), "new.kinds"
    )


def with_pseudonyms(
    docs: DataFrame, key: str, *, kinds: Collection[str] | None = None
) -> DataFrame:
    """Return the documents with PII in `text` replaced as in `pseudonymize`."""
    return unpack_rows(
        pack_rows(docs), _replace_pii(col("row.text"), key, kinds, direction=1)["text"]
    )


def depseudonymize(
    docs: DataFrame, key: str, *, kinds: Collection[str] | None = None
) -> DataFrame:
    """Reverse `with_pseudonyms`, given the same key and kinds."""
    return unpack_rows(
        pack_rows(docs), _replace_pii(col("row.text"), key, kinds, direction=-1)["text"]
    )


def feistel(
    digit_structs: Column, key: str, tweak: Column, direction: int = 1
) -> Column:
    """Apply a keyed permutation to a mixed-radix number and return its digits. A `direction` of -1 applies the inverse.

    The even and odd positions form the two halves. Each round shifts one half by a SHA-256 hash of the other.
    """
    radices = transform(
        digit_structs, lambda digit_struct: digit_struct["radix"].cast("string")
    )

    def apply_round(digits: Column, round_index: Column) -> Column:
        fixed_half = F.filter(digits, lambda _, i: (i + round_index) % 2 == 1).cast(
            "array<string>"
        )
        hash_input = concat_ws(
            " ",
            sha2(lit(key), 256),
            tweak,
            radices,
            round_index.cast("string"),
            fixed_half,
        )

        def shift_digit(digit: Column, i: Column, digest: Column) -> Column:
            offset = conv(
                left(sha2(concat(digest, i.cast("string")), 256), lit(15)), 16, 10
            ).cast("long")
            shifted = pmod(digit + direction * offset, digit_structs[i]["radix"])
            return when((i + round_index) % 2 == 0, shifted).otherwise(digit)

        return let(
            sha2(hash_input, 256),
            lambda digest: transform(
                digits, lambda digit, i: shift_digit(digit, i, digest)
            ),
        )

    initial_digits = transform(
        digit_structs, lambda digit_struct: digit_struct["digit"]
    )
    return aggregate(
        lit(list(range(FEISTEL_ROUNDS))[::direction]), initial_digits, apply_round
    )


def _replace_pii(
    text: Column, key: str, kinds: Collection[str] | None, direction: int
) -> Column:
    """Return a struct of the new `text` and the `kinds` of the replaced values."""
    selected_kinds = PII_FORMATS.keys() if kinds is None else set(kinds)
    if not key or not selected_kinds or selected_kinds - PII_FORMATS.keys():
        raise ValueError(f"a key is needed, and kinds from {', '.join(PII_FORMATS)}")
    formats = {kind: fmt for kind, fmt in PII_FORMATS.items() if kind in selected_kinds}
    # Lookbehind is slow, so it runs only after a lookahead matches, and only where a word could start.
    bounded_patterns = (
        f"(?={fmt.pattern}){fmt.after}(?:{fmt.pattern}){fmt.before}"
        for fmt in formats.values()
    )
    pii_pattern = rf"(?<!\w)(?![A-Za-z]{{0,31}}+ )(?:{'|'.join(bounded_patterns)})"

    def dispatch_by_kind(
        kind: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        return coalesce(
            *(when(kind == name, build_expr(fmt)) for name, fmt in formats.items())
        )

    def classify_match(value: Column) -> Column:
        conditions = {
            kind: value.rlike(rf"^(?:{fmt.pattern})\z") & fmt.is_valid(value)
            for kind, fmt in formats.items()
        }
        return struct(
            value.alias("value"), first_matching_condition(conditions).alias("kind")
        )

    def build_replacement(match: Column) -> Column:
        value, kind = match["value"], match["kind"]
        digits = let(
            dispatch_by_kind(kind, lambda fmt: fmt.read(value)),
            lambda digit_structs: feistel(digit_structs, key, kind, direction),
        )
        formatted = let(
            digits,
            lambda new_digits: dispatch_by_kind(
                kind, lambda fmt: fmt.write(value, new_digits)
            ),
        )
        return when(kind.isNull(), value).otherwise(formatted)

    def build_result(matches: Column) -> Column:
        new_text = when(
            size(matches) > 0,
            _replace_matches(text, pii_pattern, transform(matches, build_replacement)),
        ).otherwise(text)
        return struct(
            new_text.alias("text"), array_compact(matches["kind"]).alias("kinds")
        )

    may_contain_pii = text.rlike(r"[\d@=:]")
    return let(
        transform(
            when(may_contain_pii, _extract_matches(text, pii_pattern)).otherwise(
                array()
            ),
            classify_match,
        ),
        build_result,
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda segment, replacement: concat_ws("", segment, replacement.cast("string")),
    )
    return array_join(segments, "")


def _digit_struct(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("long").alias("digit"), lit(radix).cast("long").alias("radix")
    )


def _number_codec(pattern: str, radix: int) -> dict[str, Callable]:
    """Build `read` and `write` functions that treat each number matched by `pattern` as one digit in base `radix`."""
    return {
        "read": lambda value: transform(
            _extract_matches(value, pattern),
            lambda number: _digit_struct(number, radix),
        ),
        "write": lambda value, digits: _replace_matches(value, pattern, digits),
    }


def _character_codec(pattern: str, alphabet_size: int) -> dict[str, Callable]:
    """Build `read` and `write` functions that preserve each character's class: digit, uppercase or lowercase."""

    def get_ascii_base(char: Column) -> Column:
        return (
            when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))
        )

    def encode_char(char: Column) -> Column:
        return _digit_struct(
            F.ascii(char) - get_ascii_base(char),
            when(char <= "9", 10).otherwise(alphabet_size),
        )

    def write(value: Column, digits: Column) -> Column:
        return _replace_matches(
            value,
            pattern,
            zip_with(
                _extract_matches(value, pattern),
                digits,
                lambda c, d: F.char(get_ascii_base(c) + d),
            ),
        )

    return {
        "read": lambda value: transform(_extract_matches(value, pattern), encode_char),
        "write": write,
    }


def _luhn_remainder(number: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = reverse(_extract_matches(number, r"\d")).cast("array<int>")
    terms = transform(
        digits, lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _card_format() -> PiiFormat:
    """Build the payment card format, which preserves the first digit (the network) and recomputes the Luhn check digit."""
    inner_codec = _number_codec(r"(?<!^)\d(?!$)", 10)

    def write(value: Column, digits: Column) -> Column:
        payload = regexp_replace(inner_codec["write"](value, digits), r"\d$", "")
        return concat(
            payload,
            pmod(-_luhn_remainder(concat(payload, lit("0"))), 10).cast("string"),
        )

    grouped_pattern = r"(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}"
    return PiiFormat(
        rf"[2-6]\d{{3}}(?:\d{{9,15}}|{grouped_pattern})",
        inner_codec["read"],
        write,
        lambda v: _luhn_remainder(v) == 0,
    )


def _ssn_format() -> PiiFormat:
    def read(value: Column) -> Column:
        area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
        invalid_area_offset = (area > INVALID_SSN_AREA).cast("int")
        return array(
            _digit_struct(area - 1 - invalid_area_offset, 898),
            _digit_struct(group - 1, 99),
            _digit_struct(serial - 1, 9999),
        )

    def write(_: Column, digits: Column) -> Column:
        area, group, serial = (digits[i] + 1 for i in range(3))
        return format_string(
            "%03d-%02d-%04d",
            area + (area >= INVALID_SSN_AREA).cast("int"),
            group,
            serial,
        )

    return PiiFormat(
        rf"(?!000|{INVALID_SSN_AREA})[0-8]\d\d-(?!00)\d\d-(?!0000)\d{{4}}", read, write
    )


def _date_format() -> PiiFormat:
    """Build the PII format for dates. A date maps to the same pseudonym in each of the `DATE_FORMATS`."""

    def dispatch_by_format(
        value: Column, build_expr: Callable[[str], Column]
    ) -> Column:
        return coalesce(
            *(
                when(value.contains(separator), build_expr(fmt))
                for separator, fmt in DATE_FORMATS.items()
            )
        )

    def to_day_offset(value: Column) -> Column:
        def to_iso(fmt: str) -> Column:
            return concat_ws(
                "-",
                *(
                    value.substr(fmt.index(part) + 1, len(part))
                    for part in ("yyyy", "MM", "dd")
                ),
            )

        return datediff(
            dispatch_by_format(value, to_iso).try_cast("date"), lit(FIRST_DAY)
        )

    def read(value: Column) -> Column:
        high_radix, low_radix = DAY_RADICES
        return array(
            _digit_struct(floor(to_day_offset(value) / low_radix), high_radix),
            _digit_struct(to_day_offset(value) % low_radix, low_radix),
        )

    def write(value: Column, digits: Column) -> Column:
        iso_date = date_add(
            lit(FIRST_DAY), (digits[0] * DAY_RADICES[1] + digits[1]).cast("int")
        ).cast("string")

        def format_date(fmt: str) -> Column:
            replacement = (
                fmt.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
            )
            return regexp_replace(iso_date, "(.+)-(.+)-(.+)", replacement)

        return dispatch_by_format(value, format_date)

    pattern = rf"{_YEAR_PATTERN}-\d\d-\d\d|\d\d/\d\d/{_YEAR_PATTERN}|\d\d\.\d\d\.{_YEAR_PATTERN}"
    return PiiFormat(
        pattern, read, write, lambda value: to_day_offset(value).isNotNull()
    )


PII_FORMATS = {
    # The top-level domain is preserved.
    "email": PiiFormat(
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        **_character_codec(r"[A-Za-z0-9](?=.*\.)", 26),
        after=r"(?<![\w.%+-])",
        before=r"(?![A-Za-z0-9])",
    ),
    "secret": PiiFormat(
        r"[0-9A-Fa-f]{32,128}",
        **_character_codec(r"\w", 6),
        after=r"""(?<=(?i:key|password|secret|token)["']? ?[:=] ?["']?)""",
        before=r"(?!\w)",
    ),
    "card": _card_format(),
    "ssn": _ssn_format(),
    "date": _date_format(),
    "ip": PiiFormat(
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", **_number_codec(r"\d+", 256)
    ),
    # North American and international numbers. The leading digits of the country code are preserved.
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
        **_number_codec(r"(?<!\+|\+[2-9])\d", 10),
    ),
}
