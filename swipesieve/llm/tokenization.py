"""Batch encoding of texts to token ids."""

import functools
import itertools
import json
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_TEXT_BATCH_SIZE = 64
_WORD_BATCH_SIZE = 4096

# The tokenizers library encodes many short sequences faster than one long one.
_WORDS_PER_SEQUENCE = 32

# U+3000 is the highest whitespace code point in Unicode.
_LAST_BYTES_OF_WHITE_SPACE = {
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
}

# (preceding bytes, following bytes) pairs between which byte-level BPE always splits, regardless of context.
_WORD_BOUNDARIES = (
    (set(range(256)) - _LAST_BYTES_OF_WHITE_SPACE, set(string.whitespace.encode())),
    (set(string.ascii_letters.encode()), set(b".,")),
)
# One lookup table per side of a boundary, mapping each byte to a bitmask of the boundary rules it matches.
_FITS_BEFORE, _FITS_AFTER = (
    bytes(
        sum((byte in byte_set) << bit for bit, byte_set in enumerate(side))
        for byte in range(256)
    )
    for side in zip(*_WORD_BOUNDARIES, strict=True)
)


class TextEncoder:
    """Encodes texts to the exact ids of a ``tokenizers`` definition, packed as ``ID_TYPE``, adding no special tokens.

    Byte-level BPE never merges across word boundaries, so each distinct word in a batch is encoded only
    once, including its leading whitespace. This saves most of the encoding time and avoids passing long
    texts to the library, which needs about 100x their size in memory. Other tokenizers encode one text at a time.
    """

    def __init__(self, definition: str) -> None:
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each text. Only the word list spans the whole batch; other work is chunked."""
        if not self._splits_at_words:
            yield from (self._ids([text]).tobytes() for text in texts)
            return
        chunks = [
            _split_words(texts[start : start + _TEXT_BATCH_SIZE])
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        ]
        words = (
            pa.chunked_array([words for words, _ in chunks], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        text_offsets = list(
            itertools.accumulate(
                (count for _, counts in chunks for count in counts), initial=0
            )
        )
        del chunks
        starts = range(0, len(words.dictionary), _WORD_BATCH_SIZE)
        encoded_chunks = [
            self._encode_words(words.dictionary.slice(start, _WORD_BATCH_SIZE))
            for start in starts
        ]
        word_token_ids = pa.chunked_array(encoded_chunks, pa.binary()).combine_chunks()
        for start, stop in itertools.pairwise(text_offsets):
            yield _from_binary_array(word_token_ids.take(words.indices[start:stop]))[0]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. Adjacent words share a sequence only across a word boundary."""
        content, offsets = _from_binary_array(words)
        ends_sequence = ~_word_boundary_mask(content)[offsets]
        ends_sequence[::_WORDS_PER_SEQUENCE] = True
        ids = self._ids(
            [
                content[start:stop].decode()
                for start, stop in itertools.pairwise(offsets[ends_sequence])
            ]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return _to_binary_array(ids, token_offsets * ID_TYPE.itemsize)

    def _ids(self, sequences: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(
            sequences, add_special_tokens=False
        )
        return np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            ID_TYPE,
        )


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer definition, cached per Python worker."""
    return TextEncoder(definition)


def _split_words(texts: Sequence[str]) -> tuple[pa.BinaryArray, list[int]]:
    """Return a flat array of the words in all texts, and the word count of each text."""
    encoded = [text.encode() for text in texts]
    content = b"".join(encoded)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    is_boundary = _word_boundary_mask(content)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return (
        _to_binary_array(content, word_offsets),
        np.diff(np.searchsorted(word_offsets, text_offsets)).tolist(),
    )


def _word_boundary_mask(content: bytes) -> np.ndarray:
    """Flag the byte offsets in UTF-8 text that match ``_WORD_BOUNDARIES``. The start and end are never flagged."""
    before, after = (
        np.frombuffer(content.translate(table), np.uint8)
        for table in (_FITS_BEFORE, _FITS_AFTER)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = before[:-1] & after[1:]
    return is_boundary


def _to_binary_array(
    content: bytes | np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Split ``content`` at ``offsets`` into an Arrow binary array, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Inverse of ``_to_binary_array``."""
    _, offsets_buffer, content = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, values.offset + len(values) + 1)[
        values.offset :
    ]
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(_is_single_word_token, definition["added_tokens"]))
    )


def _is_single_word_token(added_token: dict) -> bool:
    uses_context = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    return added_token["content"].isascii() and not (
        uses_context or _word_boundary_mask(added_token["content"].encode()).any()
    )
