"""Brute-force reference implementations that share no code with the operators under test."""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tallyhouse.llm.tokenizing import resolve_vocabulary_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def personal_data(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character in "0123456789"]

    def is_luhn_valid(value: str) -> bool:
        weighted = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_secret_spans(text: str) -> list[tuple[str, int, int]]:
    detectors = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text: str) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    ngram_starts: dict[str, list[int]] = {}
    for start in range(len(words) - 7):
        ngram_starts.setdefault(" ".join(words[start : start + 8]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(8)
    }
    duplicate_line_count = sum(
        bool(re.search(WORD_PATTERN, line)) and line in lines[:index]
        for index, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicate_line_count,
        len(repeated_positions),
    )


def compute_simhash(text: str) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits, strict=True)
        ),
        2,
    )


def find_hamming_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    items = [(key, value % 2**64) for key, value in fingerprints.items()]
    return [
        (a, b)
        for a, left in items
        for b, right in items
        if a < b and (left ^ right).bit_count() <= max_distance
    ]


def cosine_adjacency_matrix(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(vectors), dtype=bool
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> int:
    free_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (
                free_capacities.pop(position)
                if position < len(free_capacities)
                else capacity
            )
            - length,
        )
    return len(free_capacities)


@cache
def ranked_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = (
        line.split(b" ")
        for line in Path(resolve_vocabulary_path(name)).read_bytes().splitlines()
    )
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def encode_text(name: str, text: str | None, eos_id: int) -> list[int]:
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
