"""Pattern-based detection of personal data (PII): email addresses, IP addresses, card numbers and phone numbers."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


class Span(NamedTuple):
    """A text span in code point offsets (end exclusive), and the string that replaces it during sanitisation."""

    kind: str
    start: int
    end: int
    replacement: str


class _EntityType(NamedTuple):
    pattern: str
    is_valid: Callable[[str], bool]


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in string.digits]


def _is_valid_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# If a match fails after this marker, the search resumes from it. This keeps it linear on long runs of letters or digits.
_NO_BACKTRACK = "+(*SKIP)"

ENTITY_TYPES = {
    "email": _EntityType(
        rf"[A-Za-z0-9._%+-]+{_NO_BACKTRACK}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        lambda _: True,
    ),
    "ip": _EntityType(
        rf"[0-9]+{_NO_BACKTRACK}\.[0-9]+\.[0-9]+\.[0-9]+", _is_valid_ip_address
    ),
    "card": _EntityType(r"[0-9](?:[\x20-]?[0-9])+", _is_valid_card_number),
    "phone": _EntityType(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_entities(texts: pa.Array) -> dict[int, list[Span]]:
    """Map the batch index of each text that contains PII to its spans, ordered by entity type and start offset.

    For each entity type, takes the leftmost non-overlapping matches and drops those that fail validation.
    A linear-time Arrow prefilter finds the matching texts, so only those are searched for offsets.
    """
    spans_by_index = {}
    for entity_type, (pattern, is_valid) in ENTITY_TYPES.items():
        find_matches = regex.compile(pattern).finditer
        has_match = pc.match_substring_regex(texts, pattern.replace(_NO_BACKTRACK, ""))
        for index in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)).tolist():
            for match in find_matches(texts[index].as_py()):
                if is_valid(match[0]):
                    spans_by_index.setdefault(index, []).append(
                        Span(entity_type, *match.span(), f"[{entity_type.upper()}]")
                    )
    return spans_by_index
