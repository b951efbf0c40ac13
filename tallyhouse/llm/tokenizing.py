"""Tokenize text using a ``tokenizers`` file, caching results so that repeated words cost only a dictionary lookup."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.runtime import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    arrow_to_list,
)

ID_TYPE = np.dtype("<u4")
"""The dtype used to serialize token ids as bytes."""

_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_MAX_CACHED_PIECE_LENGTH = 64

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITESPACE_BYTES = b"\xc2\x9a\x80\x81"
_PROBE_TEXT = "It's 9 o'clock,  Dr. Müller said.\n\nWait...\tcafé, NAÏVE; 3.14! x \n y? 東京 (end) "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class PieceCache:
    """A memory-bounded cache of token ids for short pieces of text."""

    def __init__(self, encode_fn: Callable[[list[str]], Iterable[list[int]]]) -> None:
        self._encode = encode_fn
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the offsets that delimit them."""
        dict_encoded = pieces.dictionary_encode()
        unique_pieces = arrow_to_list(dict_encoded.dictionary)
        packed_ids = list(map(self._known.get, unique_pieces))
        misses = [position for position, ids in enumerate(packed_ids) if ids is None]
        for position, ids in zip(
            misses,
            self._encode([unique_pieces[position] for position in misses]),
            strict=True,
        ):
            packed_ids[position] = array("I", ids).tobytes()
            if len(piece := unique_pieces[position]) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[piece] = packed_ids[position]
                self._bytes += _BYTES_PER_ENTRY + len(piece) + len(packed_ids[position])
        if self._bytes > _CACHE_BYTES:
            self._forget_newest()
        data, offsets = to_bytes_and_offsets(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.uint32), offsets // 4

    def _forget_newest(self) -> None:
        """Evict the newest entries, which are the least likely to be reused because frequent words appear early."""
        while self._bytes > _CACHE_BYTES * 0.9:
            piece, ids = self._known.popitem()
            self._bytes -= _BYTES_PER_ENTRY + len(piece) + len(ids)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes text as token ids without adding special tokens, then appends ``end_id``.

    The tokenizer definition is embedded, so executors do not need the file. Special token strings in the text are
    encoded as those tokens, as in the ``tokenizers`` library, unless ``specials_as_text`` is set.
    """

    definition: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, specials_as_text: bool = False
    ) -> DocumentEncoder:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_as_text)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        cache, can_encode_by_word = _load_tokenizer(
            self.definition, self.specials_as_text
        )
        ids, offsets = (
            _encode_by_word(cache, texts) if can_encode_by_word else cache.encode(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str, specials_as_text: bool) -> tuple[PieceCache, bool]:
    """Return the worker's cached tokenizer and whether it encodes words independently, as with a pre-tokenizer."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> Iterable[list[int]]:
        for start in range(0, len(pieces), 256):
            for encoding in tokenizer.encode_batch_fast(
                pieces[start : start + 256], add_special_tokens=False
            ):
                yield encoding.ids

    cache = PieceCache(encode)
    return cache, [_encode_by_word(cache, pa.array([_PROBE_TEXT]))[0].tolist()] == list(
        encode([_PROBE_TEXT])
    )


def _encode_by_word(
    cache: PieceCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_find_word_boundaries(data)] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    ids, word_offsets = cache.encode(
        from_bytes_and_offsets(data, boundaries, pa.large_string())
    )
    return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets that no pre-token spans: where whitespace starts, or a period or comma follows a letter."""
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[space_offsets - 1]
    after_multibyte_space = (prev_bytes >= 0x80) & np.isin(
        data[space_offsets - 2], list(_MULTIBYTE_WHITESPACE_BYTES)
    )
    punct_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_lowercase = data[punct_offsets - 1] | 0x20
    after_letter = (prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))
    return np.concatenate(
        [
            space_offsets[(prev_bytes > ord(" ")) & ~after_multibyte_space],
            punct_offsets[after_letter],
        ]
    )
