"""PII detection: regexes find candidate spans, validators check them, and context sets the score.

Everything is a column expression, so a scan needs no shuffle. The patterns are possessive and
match only from the start of a character run, which keeps matching linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from cohortline.llm.corpus import let, fill_null_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2
# Words suggesting that a nearby number or address is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "placeholder",
    "serial",
    "sku",
    "version",
)
# Countries whose IBANs end with a full four-character group, keyed by IBAN length.
IBAN_COUNTRIES = {
    16: ("BE",),
    20: ("AT", "BA", "EE", "KZ", "LT", "LU", "MN", "XK"),
    24: ("AD", "CZ", "ES", "MD", "PK", "RO", "SA", "SE", "SK", "TN", "VG"),
    28: ("AL", "AZ", "BY", "CY", "DO", "GT", "HN", "HU", "LB", "NI", "PL", "SV"),
    32: ("LC",),
}


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _extract_alphanumerics(text: Column) -> Column:
    return regexp_extract_all(text, lit("[0-9A-Z]"), 0)


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in ``number`` pass the Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(
        reverse(_extract_alphanumerics(_extract_digits(number))), weight_digit
    )
    return aggregate(values, lit(0), lambda total, value: (total + value) % 10) == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN passes the mod-97 checksum (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(_extract_alphanumerics(rotated), lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn(match)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return size(_extract_alphanumerics(match)).between(15, 34) & passes_mod_97(match)


def _iban_pattern() -> str:
    """Build the IBAN regex.

    When no short final group marks the end of an IBAN, its country's fixed length stops the match
    from consuming the next word.
    """
    group = "(?: ?[A-Z0-9]{4})"
    alternatives = [
        f"(?<=(?:{'|'.join(countries)})..){group}{{{length // 4 - 1}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    alternatives.append(group + "{2,7}(?: ?[A-Z0-9]{1,3})?")
    return rf"[A-Z](?<!\w[A-Z])[A-Z][0-9]{{2}}(?:{'|'.join(alternatives)})\b"


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``score`` is a valid match's score without context."""

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    validator: Callable[[Column], Column] | None = None


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip", "server"),
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("call", "fax", "mobile", "phone", "tel"),
        _is_phone,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        0.8,
        ("account", "bank", "iban", "transfer"),
        _is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        ("security", "social", "ssn", "taxpayer"),
        _is_issued_ssn,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Spans are ordered by recognizer, then by start. Offsets are zero-based code point positions
    with exclusive ends. Each recognizer finds its leftmost non-overlapping matches, and a match
    that fails validation is not retried in a shorter form. Spans of different kinds may overlap.
    A context word within 40 characters adds 0.3 to the score, capped at 1, and a negative context
    word subtracts 0.2. By default, all valid matches are kept except social security numbers
    without context. Null or empty text has no spans.
    """
    spans = concat(
        *(_find_spans(fill_null_text(), recognizer) for recognizer in recognizers)
    )
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Find one recognizer's spans, deriving offsets from the lengths of the matches and gaps."""

    def build_valid_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            before = right(gaps[i], lit(CONTEXT_CHARS))
            after = left(gaps[i + 1], lit(CONTEXT_CHARS))
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (ends[i] - F.length(match)).alias("start"),
                ends[i].alias("end"),
                _score_with_context(recognizer, concat_ws(" ", before, after)).alias(
                    "score"
                ),
            )
            return (
                when(recognizer.validator(match), span)
                if recognizer.validator
                else span
            )

        return array_compact(transform(matches, build_span))

    def locate_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            _prefix_sums(lengths), lambda ends: build_valid_spans(matches, gaps, ends)
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(SPANS_SCHEMA))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), matches_to_spans)


def _score_with_context(recognizer: Recognizer, context: Column) -> Column:
    def score_keywords(words: Sequence[str], weight: float) -> Column:
        has_keyword = (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b") if words else lit(False)
        )
        return when(has_keyword, weight).otherwise(0.0)

    delta = score_keywords(recognizer.context_words, SUPPORT) - score_keywords(
        NEGATIVE_CONTEXT_WORDS, DOUBT
    )
    return F.round(least(recognizer.score + delta, lit(1.0)), 6)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending would copy the array per element."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    def scan(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(size(initial)).cast("int"))
        return aggregate(exponents, initial, add_shifted)

    return let(values, scan)
