"""Extract candidate PII spans from text.

Matches of the four base patterns are always accepted once they pass validation. The broader
patterns only generate candidates, which the span classifier accepts or rejects.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# The order here defines the sort order of spans in the output.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "name")

CONTEXT_CHARS = 32

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "valid": pa.bool_(),
            "value": pa.string(),
            "before": pa.string(),
        }
    )
)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_long_card(value: str) -> bool:
    return 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    return all(float(octet) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


@dataclass(frozen=True)
class _SpanDetector:
    """A regex detector: `trigger` prefilters texts and group 1 of `pattern` captures the span."""

    kind: str
    trigger: str
    pattern: str
    check: Callable[[str], bool] | None = None
    base: bool = False


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]+"
_HEX = "[0-9A-Fa-f]{1,4}"
_SECRET_NAME = "(?i:pass(?:word|wd|phrase)|pwd|secret|token|api[_-]?key)[\"']? ?[:=]"

# Some patterns end in a fallback alternative that consumes a run where the first alternative failed
# and would fail again at every later offset. This keeps matching linear on very long runs.
_DETECTORS = (
    _SpanDetector(
        "email", "@", rf"({_LOCAL}++@{_LABEL}(?:\.{_LABEL})+)|{_LOCAL}+", base=True
    ),
    _SpanDetector("ip", r"\d\.\d", r"(\d++(?:\.\d+){3})|\d+", _is_ipv4, base=True),
    _SpanDetector(
        "card", r"(?:\d[ -]?){16}", r"(\d(?:[ -]?\d)++)", _is_long_card, base=True
    ),
    _SpanDetector("phone", r"\+\d", r"(\+\d[ ().\d-]+\d)", _is_phone, base=True),
    _SpanDetector("secret", _SECRET_NAME, rf"{_SECRET_NAME} ?[\"']?([^\s\"',;]{{6,}})"),
    _SpanDetector(
        "email",
        r"[\[(]at[\])]",
        r"\b([\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+)",
    ),
    _SpanDetector(
        "ip",
        f"{_HEX}::?{_HEX}:",
        rf"(?<![\w:])((?:{_HEX}::?){{2,7}}{_HEX})\b",
        _is_ipv6,
    ),
    _SpanDetector(
        "iban", r"[A-Z]{2}\d\d", r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]){11,30})\b", _is_iban
    ),
    _SpanDetector(
        "card",
        r"(?:\d[ -]?){13}",
        r"(?<![\w.+-])(\d(?:[ -]?\d){12,18})\b",
        _passes_luhn,
    ),
    _SpanDetector(
        "national_id", r"\d-\d\d-\d", r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])"
    ),
    _SpanDetector(
        "phone",
        r"\d\d[ .)-]+\d\d",
        r"(?<![\w.+-])(?=(?:[ .()-]{0,2}\d){7})"
        r"((?:\(\d{2,5}\) ?|\d{2,5}[ .-])(?:\d{2,4}[ .-]){0,3}\d{2,8})(?![.-]?\w)",
    ),
    _SpanDetector("secret", r"[\w-]{20}", r"(?<![\w-])([\w-]{20,})"),
    _SpanDetector(
        "name",
        "[A-Z][a-z]+ [A-Z][a-z]",
        r"\b(?!(?:Dear|Hello|Hi|Mr|Mrs|Ms|Dr|Herr|Frau) )([A-Z][a-z]++(?: [A-Z][a-z]++){1,2})\b",
    ),
)


def _find_candidates(text: str, detectors: Iterator[_SpanDetector]) -> list[tuple]:
    """Return valid base spans, plus other candidates that do not overlap an earlier match."""
    candidates, covered = [], bytearray(len(text))
    for detector in detectors:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            if not (value := match[1]):
                continue
            start, end = match.span(1)
            valid = detector.check(value) if detector.check else None
            if valid is not False if detector.base else covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                left_context = text[max(0, start - CONTEXT_CHARS) : start]
                candidates.append(
                    (
                        detector.kind,
                        start,
                        end,
                        detector.base,
                        valid,
                        value,
                        left_context,
                    )
                )
    return candidates


def candidate_spans(text: Column) -> Column:
    """Extract candidate spans from non-null text, with code point offsets (end exclusive).

    Each span also has `kind`, `base` (whether a base pattern matched), `valid` (the result of its
    checksum or syntax check, or null if it has none), `value` and `before` (the preceding context).
    """

    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def find(texts: pa.Array) -> pa.Array:
        triggered = np.column_stack(
            [
                pc.match_substring_regex(texts, detector.trigger)
                for detector in _DETECTORS
            ]
        )
        candidates = [[]] * len(texts)
        for row in np.flatnonzero(triggered.any(axis=1)):
            detectors = (_DETECTORS[idx] for idx in np.flatnonzero(triggered[row]))
            candidates[row] = _find_candidates(texts[row].as_py(), detectors)
        return pa.array(candidates, _CANDIDATES_TYPE)

    return find(text)
