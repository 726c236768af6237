"""PII detection and masking: regexes find candidate spans, validators check them, and context words adjust the score."""

import ipaddress
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import apply_text_udf

# Context words within CONTEXT_CHARS characters of a span raise or lower its score by CONTEXT_WEIGHT.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.25

MIN_SCORE = 0.4

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_DIGIT_GROUPS = r"[0-9](?:[\x20-]?[0-9]++)++"
_FOUR_GROUPS = r"[2-6][0-9]{3}(?:[\x20-]?[0-9]{4}){3}"
_LETTERS = re.compile(r"[^\W\d_]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Recogniser(NamedTuple):
    """Detection rule for one kind of PII. ``cue`` is a prefilter: ``pattern`` only runs on texts that match it."""

    kind: str
    cue: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    words_for: str = ""
    words_against: str = ""


def _extract_digits(span: str) -> str:
    return _NOT_DIGITS.sub("", span)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN (ISO 13616)."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_ipv4(span: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in span.split(".")
    )


def _is_card(span: str) -> bool:
    return 16 <= len(digits := _extract_digits(span)) <= 19 and passes_luhn(digits)


def _is_phone(span: str) -> bool:
    return 8 <= len(_extract_digits(span)) <= 15


def _is_iban(span: str) -> bool:
    return 15 <= len(iban := span.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _iban_pattern() -> str:
    """Build the IBAN regex, with exact lengths for known countries and a generic fallback for the rest.

    Exact lengths stop a trailing amount from being included in the match and failing the checksum.
    """
    country_patterns = [
        rf"(?:{'|'.join(countries.split())})(?: ?[A-Z0-9]){{{length - 2}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    fallback_pattern = (
        r"[A-Z0-9]{4}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
    )
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*country_patterns, fallback_pattern])})\b"


def _is_short_card(span: str) -> bool:
    return 13 <= len(digits := _extract_digits(span)) <= 15 and passes_luhn(digits)


def _is_routing_number(span: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(span, (3, 7, 1) * 3)) % 10 == 0
    )


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(span: str) -> bool:
    try:
        return ipaddress.IPv6Address(span) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


# (*SKIP) resumes the search after a run that fails to match, keeping long runs linear without changing the matches.
# These base scores are high enough that context words cannot push them below MIN_SCORE.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
        0.85,
        "email mail contact write",
        "noreply placeholder",
    ),
    Recogniser(
        "ip",
        "[0-9]",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        _is_ipv4,
        0.7,
        "ip address host client",
        "version section",
    ),
    Recogniser(
        "card",
        "[0-9]",
        _DIGIT_GROUPS,
        _is_card,
        0.75,
        "card credit debit visa",
        "order tracking serial",
    ),
    Recogniser(
        "phone",
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        0.7,
        "phone call tel mobile fax",
        "sum total",
    ),
)

# Recognisers with a base score below MIN_SCORE are prone to false positives and need a supporting context word.
RECOGNISERS = CORE_RECOGNISERS + (
    Recogniser(
        "iban", "[0-9]", _iban_pattern(), _is_iban, 0.8, "iban account bank transfer"
    ),
    # A card number next to another number, such as its expiry date. Matched as one run, they would fail validation.
    Recogniser(
        "joined_card",
        "[0-9]",
        rf"(?<![0-9]){_FOUR_GROUPS}(?=[\x20-][0-9])|(?<=[0-9][\x20-]){_FOUR_GROUPS}(?![0-9])",
        _is_card,
        0.3,
        "card credit debit visa cvc cvv exp expires expiry",
        "order tracking serial",
    ),
    Recogniser(
        "short_card",
        "[0-9]",
        _DIGIT_GROUPS,
        _is_short_card,
        0.3,
        "card credit amex",
        "imei",
    ),
    Recogniser(
        "routing",
        "[0-9]",
        r"\b[0-9]{9}\b",
        _is_routing_number,
        0.25,
        "routing aba bank",
    ),
    Recogniser(
        "ssn",
        "-",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _is_social_security_number,
        0.35,
        "ssn social security",
        "part",
    ),
    Recogniser(
        "ipv6",
        ":",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        "ip address host",
    ),
)


def find_spans(
    text: str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> list[tuple[str, int, int, float]]:
    """Return (kind, start, end, score) for each PII span in a text."""
    matched_cues = {
        cue
        for cue in {recogniser.cue for recogniser in recognisers}
        if re.search(cue, text)
    }
    return [
        (recogniser.kind, *match.span(), score)
        for recogniser in recognisers
        if recogniser.cue in matched_cues
        for match in regex.finditer(recogniser.pattern, text)
        if recogniser.confirm(match[0])
        and (score := _score_span(recogniser, text, *match.span())) >= min_score
    ]


def _score_span(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(_LETTERS.findall(context.lower()))
    adjustment = words.isdisjoint(recogniser.words_against.split()) - words.isdisjoint(
        recogniser.words_for.split()
    )
    return min(max(recogniser.score + adjustment * CONTEXT_WEIGHT, 0.0), 1.0)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan each full text and return ``doc_id`` and ``findings`` (``kind``, ``start``, exclusive ``end``, ``score``).

    Each recogniser takes its leftmost non-overlapping matches; those that fail validation are dropped, not retried.
    Different kinds may overlap. Offsets are in code points, and findings are in recogniser order, then by start.

    Null and empty texts have no findings. Runtime is linear in text length.
    Returns one row per input row, including duplicate rows and duplicate or null ids. Other columns are ignored, and
    empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> list[list[tuple]]:
        return [find_spans(text, recognisers, min_score) for text in texts.to_pylist()]

    result_type = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, scan_batch, result_type).alias("findings"),
    )


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the earliest, then longest, span. Null texts stay null.
    """

    def mask_text(text: str) -> str:
        parts, cursor = [], 0
        spans = sorted(
            find_spans(text, recognisers, min_score),
            key=lambda span: (span[1], -span[2]),
        )
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    masked_text = apply_text_udf(
        docs.sparkSession,
        lambda texts: list(map(mask_text, texts.to_pylist())),
        "string",
    )
    return docs.withColumn("text", F.when(F.isnotnull("text"), masked_text))
