"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so every match contains at least one seed exactly. A single
Aho-Corasick pass finds the seeds, and fuzzy matching runs only in a small window around each.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.documents import apply_text_udf


class Notice(NamedTuple):
    """A licence phrase of lower-case words separated by single spaces.

    ``exact_words`` distinguish it from similar licences and must match exactly.
    """

    label: str
    phrase: str
    max_edits: int = 0
    exact_words: tuple[str, ...] = ()


# Standard short notices for three common licences.
COMMON_NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("cc-by-nc", "cc by nc"),
)

# Additional licence names, identifiers and opening phrases.
NOTICES = COMMON_NOTICES + (
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mit", "spdx license identifier mit", 2, ("mit",)),
    Notice("apache-2", "spdx license identifier apache 2", 2, ("2",)),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("agpl", "gnu affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc0", "cc0 1 0"),
    Notice("unlicense", "free and unencumbered software", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
)

_RESULT_TYPE = """struct<n_words: bigint, notices: array<struct<
    label: string, phrase: string, edits: int, word_no: bigint, start: bigint, end: bigint>>>"""

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPACES = re.compile(rb"  +")


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Scan each full text and return ``doc_id``, ``n_words``, the matched ``notices`` and the best match's ``score``.

    Texts are normalized by lower-casing A-Z and treating ASCII punctuation as word separators. Matches cover whole
    words. Each has a ``label``, ``phrase``, number of ``edits``, ``word_no`` (zero-based index of its first word), and
    ``start`` and exclusive ``end`` as code point offsets. Among overlapping matches of the same phrase, the one with
    the fewest edits is kept, then the leftmost. The score is 1 - edits / phrase length, or 0 if nothing matches.

    Null and empty texts have no words and no notices. Runtime is linear in text length.
    Returns one row per input row, including duplicate rows and duplicate or null ids. Other columns are ignored, and
    empty input produces empty output.
    """
    notices = tuple(notices)
    if not notices or any(
        not 0 <= notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "Give at least one notice, each longer than its number of edits."
        )

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [find_notices(text, notices) for text in texts.to_pylist()]

    match_scores = F.transform(
        "found.notices", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, scan_batch, _RESULT_TYPE).alias("found"),
    ).select(
        "doc_id",
        "found.*",
        F.coalesce(F.array_max(match_scores), F.lit(0.0)).alias("score"),
    )


def find_notices(
    text: str, notices: tuple[Notice, ...] = NOTICES
) -> tuple[int, list[tuple]]:
    """Return the word count of a text and its notice matches, ordered by position."""
    normalized = _SPACES.sub(
        b" ", f" {text} ".encode().translate(_NORMALIZATION_TABLE)
    ).decode()
    matches = sorted(
        (start, end, edits, notice)
        for notice, candidate_ranges in _find_candidate_ranges(
            normalized, notices
        ).items()
        for candidate_range in candidate_ranges
        for start, end, edits in _verify_matches(normalized, notice, *candidate_range)
        if set(notice.exact_words) <= set(normalized[start:end].split(" "))
    )
    results, word_no, prev_start = [], -1, 0
    word_starts = np.fromiter(
        (word.start() for word in _WORD.finditer(text if matches else "")), np.int64
    )
    for start, end, edits, notice in matches:
        word_no = word_no + normalized.count(" ", prev_start, start)
        prev_start = start
        last_word = _WORD.match(
            text, word_starts[word_no + normalized.count(" ", start, end)]
        )
        results.append(
            (
                notice.label,
                notice.phrase,
                edits,
                word_no,
                int(word_starts[word_no]),
                last_word.end(),
            )
        )
    return normalized.count(" ") - 1, results


@cache
def _seed_automaton(notices: tuple[Notice, ...]) -> ahocorasick.Automaton:
    """Build an automaton that maps each seed to its (notice, end offset in the phrase) pairs."""
    automaton = ahocorasick.Automaton()
    for notice in notices:
        n_seeds = notice.max_edits + 1
        boundaries = [len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)]
        for start, end in zip(boundaries, boundaries[1:]):
            seed = notice.phrase[start:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (notice, end)])
    automaton.make_automaton()
    return automaton


def _find_candidate_ranges(
    text: str, notices: tuple[Notice, ...]
) -> dict[Notice, list[list[int]]]:
    """Return disjoint ranges per notice that cover all its possible matches, including the surrounding spaces."""
    candidate_starts = defaultdict(set)
    for last_index, seed_entries in _seed_automaton(notices).iter(text):
        for notice, seed_end in seed_entries:
            candidate_starts[notice].add(last_index + 1 - seed_end)
    candidate_ranges = defaultdict(list)
    for notice, starts in candidate_starts.items():
        merged = candidate_ranges[notice]
        margin = notice.max_edits + 1
        for start in sorted(starts):
            if not merged or start - margin > merged[-1][1]:
                merged.append([max(start - margin, 0), 0])
            merged[-1][1] = start + len(notice.phrase) + margin
    return candidate_ranges


@cache
def _compile_fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(
        rf"(?<= )(?! )(?:{regex.escape(phrase)}){{e<={edits}}}(?<! )(?= )"
    )


def _verify_matches(
    text: str, notice: Notice, start: int, end: int, edits: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Yield matches with up to ``edits`` edits in a range, recursing into unmatched gaps with one more edit allowed."""
    if edits > notice.max_edits or end - start < len(notice.phrase) - notice.max_edits:
        return
    gap_start = start
    for match in _compile_fuzzy_pattern(notice.phrase, edits).finditer(text[start:end]):
        yield from _verify_matches(
            text, notice, gap_start, start + match.start(), edits + 1
        )
        yield start + match.start(), start + match.end(), sum(match.fuzzy_counts)
        gap_start = start + match.end()
    yield from _verify_matches(text, notice, gap_start, end, edits + 1)
