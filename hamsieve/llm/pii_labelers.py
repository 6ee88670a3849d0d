"""Labeling functions and shape features for candidate PII spans, as column expressions.

Labeling functions may be noisy. Their reliability is learned from how they agree with each other.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsieve.llm.weak_supervision import ABSTAIN, AGAINST, FOR

# The standard format of each kind, and common false positives of its candidate pattern.
STRICT_PATTERNS = {
    "email": r"(?:\.|dot[\])] ?)[A-Za-z]{2,24}$",
    "ip": r"^(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}$|^[23]\w{3}:",
    "card": r"^\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})$",
    "phone": r"^\+|^\(\d{3}\) ?\d{3}[ .-]\d{4}$|^[2-9]\d\d([.-])\d{3}\1\d{4}$|^0\d(?: \d\d){4}$",
    "iban": r"^[A-Z]{2}\d\d(?: \w{4}){2,7}(?: \w{1,3})?$",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
    "secret": r"^(?=\D*+\d)(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?:\D*+\d++){4}",
}
FALSE_POSITIVE_PATTERNS = {
    "email": r"\.(?:png|jpe?g|gif|svg|webp|\d+)$",
    "ip": r"^\d\d?:\d\d:\d\d$|^\d\.\d\.\d\.\d$",
    "card": r"^(\d)(?:[ -]?\1)++$|^97[89]",
    "phone": r"^\d{4}[.-]\d\d[.-]\d\d|^\d\d[.-]\d\d[.-]\d{4}$|^\d{4}[ -]\d{4}$|^\d+\.\d+$",
    "national_id": r"^(?:000|666|9)|-00-|0000$",
    "secret": r"^[a-z_-]++$",
}

# Gazetteers of known PII and known non-PII values.
_MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo|yandex"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04-8]|6011|6[245]"
_CALLING_CODES = "1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
_KEY_PREFIXES = (
    r"A[KS]IA[A-Z\d]{16}$|AIza|gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk[_-]|eyJ"
)
_GIVEN_NAMES = (
    "Ahmed|Ana|Andreas|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elena|Elizabeth|Emily|Emma|"
    "Fatima|Hans|James|Jane|Jean|Jennifer|John|Jose|Juan|Julia|Laura|Linda|Lucia|Luis|Maria|Marie|"
    "Mary|Michael|Mohammed|Olivia|Paul|Peter|Pierre|Priya|Robert|Sarah|Sophie|Stefan|Susan|Thomas|"
    "Wei|William"
)
_PLACE_AND_ORG_WORDS = (
    "Airport|Avenue|Bank|City|College|Company|Foundation|Hospital|Institute|License|Museum|Park|"
    "River|Road|Saint|San|School|Street|University"
)
KNOWN_PII_PATTERNS = {
    "email": rf"(?i)(?:@|at[\])] ?)(?:{_MAIL_PROVIDERS})",
    "card": f"^(?:{_CARD_ISSUERS})",
    "phone": rf"^\+(?:{_CALLING_CODES})",
    "iban": f"^(?:{_IBAN_COUNTRIES})",
    "secret": f"^(?:{_KEY_PREFIXES})",
    "name": rf"\b(?:{_GIVEN_NAMES}) ",
}
KNOWN_NON_PII_PATTERNS = {
    "email": r"(?i)^(?:abuse|admin|contact|info|no-?reply|postmaster|sales|support|webmaster)\b",
    "ip": r"(?i)^(?:0\.|10\.|127\.|169\.254\.|192\.168\.|255\.|f[cdef]\w\w:)",
    "card": "^[01789]",
    "phone": r"^(?:\+1 ?)?\(?8(?:00|33|44|55|66|77|88)\b",
    "name": rf"\b(?:{_PLACE_AND_ORG_WORDS})\b",
}

# Keywords shortly before a span that indicate PII (positive) or something else (negative).
POSITIVE_CONTEXT_PATTERNS = {
    "email": r"(?i)\b(?:e-?mail|mailto|contact|write to|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|address|client|login|logged in|visitor)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|kreditkarte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:call|cell|dial|fax|mobile|phone|t[eé]l(?:[eé](?:phone|fono?))?|handy)\b",
    "iban": r"(?i)\b(?:iban|account|transfer|konto|compte|cuenta)\b",
    "national_id": r"(?i)\b(?:ssn|social security|taxpayer)\b",
    "secret": r"(?i)(?:(?:pass(?:word|wd|phrase)|pwd|secret|token|key)\W?\W?[:=]|bearer)\W{0,3}$",
    "name": r"(?i)\b(?:dear|dr|mrs?|ms|prof|herr|frau|mme|sra?|name is|name:|regards,)\.?\s+$",
}
NEGATIVE_CONTEXT_PATTERN = (
    r"(?i)\b(?:build|checksum|commit|doi|hash|invoice|isbn|md5|order|part|release|serial|sha\d*|"
    r"sku|ticket|tracking|uuid|version)(?: (?:id|no|number))?\W{0,3}$"
)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    matches = (
        F.when(span.kind == kind, span[field].rlike(pattern))
        for kind, pattern in patterns.items()
    )
    return F.coalesce(*matches)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, AGAINST).when(is_positive, FOR).otherwise(ABSTAIN)


def regex_vote(span: Column) -> Column:
    """Vote based on the span's format."""
    return _vote(
        _matches_kind_pattern(span, "value", STRICT_PATTERNS),
        _matches_kind_pattern(span, "value", FALSE_POSITIVE_PATTERNS),
    )


def checksum_vote(span: Column) -> Column:
    """Vote based on the span's checksum or range validation."""
    return _vote(span.valid, ~span.valid)


def gazetteer_vote(span: Column) -> Column:
    """Vote based on lists of known providers, prefixes and names."""
    return _vote(
        _matches_kind_pattern(span, "value", KNOWN_PII_PATTERNS),
        _matches_kind_pattern(span, "value", KNOWN_NON_PII_PATTERNS),
    )


def context_vote(span: Column) -> Column:
    """Vote based on keywords preceding the span."""
    return _vote(
        _matches_kind_pattern(span, "before", POSITIVE_CONTEXT_PATTERNS),
        span.before.rlike(NEGATIVE_CONTEXT_PATTERN),
    )


LABELERS = {
    "regex": regex_vote,
    "checksum": checksum_vote,
    "gazetteer": gazetteer_vote,
    "context": context_vote,
}


def evidence(span: Column) -> Column:
    """Build a span's feature vector: the `LABELERS` votes followed by four shape features.

    The shape features are length, digit ratio, letter case and separator count, each coded 0 to 3.
    """
    value, length = span.value, F.length(span.value)
    shape_features = (
        F.least(F.floor(length / 10), F.lit(3)),
        F.ceil(3 * F.regexp_count(value, F.lit(r"\d")) / length),
        value.rlike("[a-z]").cast("int") + 2 * value.rlike("[A-Z]").cast("int"),
        F.least(F.regexp_count(value, F.lit(r"\W")), F.lit(3)),
    )
    return F.array(
        *(labeler(span) for labeler in LABELERS.values()), *shape_features
    ).cast("array<int>")
