"""Pre-tokenization for byte-level vocabularies, with character classes pinned to Unicode 16.

``tiktoken`` uses Unicode 16, while the ``regex`` module may use a later version. Without pinning, a newly assigned
character would be a letter in one and a symbol in the other, producing different token ids around it.
"""

from __future__ import annotations

import re
from itertools import accumulate, pairwise

import regex

# Byte-level pre-tokens: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and numbers assigned after Unicode 16.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""

_NEWER_UNICODE_CLASS = re.sub(
    r"\s*([0-9A-F]+)", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
# The leading range is a fast prefilter, so most characters skip the check against the full character class.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_CLASS[0]}-{_NEWER_UNICODE_CLASS[-1]}](?<=[{_NEWER_UNICODE_CLASS}])"
)
_NONCHARACTER = "﷐"


def pre_tokenize(pattern: regex.Pattern, text: str, start: int = 0) -> list[str]:
    """Split ``text`` into pre-tokens from offset ``start``. Matches of ``pattern`` must cover the text without gaps."""
    masked_text, num_masked = _NEWER_UNICODE_PATTERN.subn(_NONCHARACTER, text)
    matches = pattern.findall(masked_text, start, concurrent=False)
    if not num_masked:
        return matches
    return [
        text[begin:end]
        for begin, end in pairwise(accumulate(map(len, matches), initial=start))
    ]
