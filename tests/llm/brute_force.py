"""Naive reference implementations of the corpus operators."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer

from hamsieve.llm.tokenization import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def classify_url(url, rules, blocked_words):
    """Return the URL's (host, path, matched rule, action)."""
    host = path = ""
    if url and "://" in url:
        address = re.split("[?#]", url.partition("://")[2])[0]
        host, slash, rest = address.partition("/")
        host, path = ascii_lower(host), slash + rest
    matching_rules = [
        (len(rule_host + rule_path), action, rule_host + rule_path)
        for action, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    if matching_rules:
        _, action, rule = max(matching_rules)
        return host, path, rule, action
    return (
        host,
        path,
        None,
        "block" if set(re.findall("[a-z]+", host)) & set(blocked_words) else "allow",
    )


def substring_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance between `pattern` and any contiguous span of `text`."""
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for word in text:
        prev, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(prev[i] + (word != pattern_word), prev[i + 1] + 1, column[i] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text: str | None, tokenizer_name: str, eos_id: int) -> list[int]:
    return _tokenizer(tokenizer_name).encode(
        text or "", add_special_tokens=False
    ).ids + [eos_id]


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(doc_id, text, max_tokens=2048) -> list[tuple]:
    """Split a document into token chunks and return (doc ID, index, start, length, checksum) rows."""
    ids = token_ids(text, "word_bpe_49k.json", 0)
    chunks = [
        (start, ids[start : start + max_tokens])
        for start in range(0, len(ids), max_tokens)
    ]
    return [
        (doc_id, chunk_idx, start, len(chunk), zlib.crc32(id_bytes(chunk)))
        for chunk_idx, (start, chunk) in enumerate(chunks)
    ]


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = WORD.findall(ascii_lower(text or ""))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if shingle
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return index pairs of fingerprints whose Hamming distance is at most `max_distance`."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        (i, j)
        for i, value in enumerate(values)
        for j in np.flatnonzero(
            np.bitwise_count(values[:i] ^ value) <= max_distance
        ).tolist()
    ]


def quality_counts(text: str | None) -> tuple:
    """Return quality counts, followed by whether the text fails the base quality filter.

    The counts are words, word characters, symbols, duplicate lines and words in repeated 8-grams.
    """
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(symbol) for symbol in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def without_boilerplate(docs: list[tuple], min_sites: int) -> list[str | None]:
    """Return the texts of (text, site) pairs, dropping lines found on at least `min_sites` sites."""
    sites_by_line = defaultdict(set)
    for text, site in docs:
        for line in (text or "").split("\n"):
            if site is not None and WORD.search(line):
                sites_by_line[line.strip(" \t\v\f\r")].add(site)

    def should_keep(line: str) -> bool:
        return len(sites_by_line[line.strip(" \t\v\f\r")]) < min_sites

    return [
        text and "\n".join(filter(should_keep, text.split("\n"))) for text, _ in docs
    ]


def flag_repeated_ngrams(texts: list[str], n: int) -> list[bool]:
    """Flag each text containing a word n-gram already seen in that text or an earlier one."""
    seen, flags = set(), []
    for words in map(WORD.findall, texts):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        prev_count = len(seen)
        seen.update(ngrams)
        flags.append(len(seen) - prev_count < len(ngrams))
    return flags


def _is_luhn_valid(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = []
    for pii_type, pattern in [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ]:
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                pii_type == "email"
                or (
                    pii_type == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (
                    pii_type == "card"
                    and 16 <= len(digits) <= 19
                    and _is_luhn_valid(digits)
                )
                or (pii_type == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return spans
