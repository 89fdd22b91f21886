"""Token ids of batches of texts under a vocabulary of the tokenizers library, for use inside tasks."""

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wakeline.llm.characters import lengths_to_offsets, splitmix64_finalise
from wakeline.llm.workers import release_free_memory

# Every core of an executor holds a memo, of about 16 MB. It saves time only; the ids do not depend on it.
CACHE_SLOTS = 2**19
CACHE_MAX_WORD_BYTES = 16
CACHE_MAX_WORD_IDS = 7
ENCODE_BATCH_SIZE = 256
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A word gets the same ids wherever it stands if the normalisers are among these, which do not look across white
# space, and the text is cut by this splitter, which drops white space and parts a letter from a closing mark.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_TRAILING_PUNCTUATION = b".,;:!?"
# Those steps change a word of these Latin, Greek and Cyrillic letters one letter at a time, and leave it in one piece.
_PLAIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-įı-ſα-ωА-я]"


class BatchEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    If the tokenizer's definition shows that it treats each word alone, the library sees only words it has not lately
    encoded, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer, highest_id, self._spelling = _load_tokenizer(definition)
        # Loading takes twice the memory that the tokenizer then needs.
        release_free_memory()
        self.by_word = self._spelling is not None
        self._memo = _WordCache(highest_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of the texts among them."""
        if not self.by_word:
            ids = _encode_in_batches(self._encoded, texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, word_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids = self._recalled(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        keys = _WordCache.keys(words)
        is_known, known = self._memo.get(keys)
        new = words.filter(~is_known)
        is_plain = pc.match_substring_regex(
            new, f"^{_PLAIN_LETTER_PATTERN}+$"
        ).to_numpy(zero_copy_only=False)
        plain = self._encoded_by_model(new.filter(is_plain))
        fresh = _interleave(
            is_plain, plain, _encode_in_batches(self._encoded, new.filter(~is_plain))
        )
        self._memo.put(keys[~is_known], fresh)
        return _interleave(is_known, known, fresh)

    def _encoded(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _encoded_by_model(self, words: pa.Array) -> pa.ListArray:
        """Words of plain letters go straight to the tokenizer's model, which takes a third of the time."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        tokenised = map(
            self._tokenizer.model.tokenize, joined.translate(self._spelling).split()
        )
        return pa.array(
            [[token.id for token in tokens] for tokens in tokenised], TOKEN_IDS_TYPE
        )


class _WordCache:
    """The ids of short words, in a table of fixed size. A word's hash picks its slot, and its bytes confirm it."""

    def __init__(self, highest_id: int):
        self._keys = np.zeros((CACHE_SLOTS, CACHE_MAX_WORD_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (CACHE_SLOTS, CACHE_MAX_WORD_IDS), np.min_scalar_type(highest_id)
        )
        self._counts = np.zeros(CACHE_SLOTS, np.uint8)

    @staticmethod
    def keys(words: pa.Array) -> np.ndarray:
        """Each word's bytes, filled up with spaces. A word that is too long gets zeros, which are never stored."""
        fits = pc.less_equal(pc.binary_length(words), CACHE_MAX_WORD_BYTES)
        filled = pc.if_else(
            fits,
            pc.ascii_rpad(words, CACHE_MAX_WORD_BYTES),
            "\0" * CACHE_MAX_WORD_BYTES,
        )
        width = CACHE_MAX_WORD_BYTES // 8
        return np.frombuffer(
            filled.buffers()[2], np.uint64, len(words) * width
        ).reshape(-1, width)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Which of the words are known, and the ids of those."""
        slots = self._slots(keys)
        is_known = (self._keys.take(slots, axis=0) == keys).all(axis=1) & keys.any(
            axis=1
        )
        counts = self._counts[slots[is_known]]
        ids = self._ids.take(slots[is_known], axis=0)[
            np.arange(CACHE_MAX_WORD_IDS) < counts[:, None]
        ]
        return is_known, pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids.astype(np.uint32)
        )

    def put(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        counts = ids.value_lengths().to_numpy()
        fitting = np.flatnonzero(keys.any(axis=1) & (counts <= CACHE_MAX_WORD_IDS))
        slots, firsts = np.unique(self._slots(keys[fitting]), return_index=True)
        words = fitting[firsts]
        rows = np.zeros((len(slots), CACHE_MAX_WORD_IDS), self._ids.dtype)
        rows[np.arange(CACHE_MAX_WORD_IDS) < counts[words, None]] = ids.take(
            words
        ).values.to_numpy()
        self._keys[slots], self._ids[slots], self._counts[slots] = (
            keys[words],
            rows,
            counts[words],
        )

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes = splitmix64_finalise(hashes ^ part)
        return (hashes % CACHE_SLOTS).view(np.int64)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, int, dict[int, str] | None]:
    """The tokenizer, its highest id and, if it treats words alone, how its model sees each plain letter.

    A worker loads it only once, because the library never frees the cache of a tokenizer that it has used.
    """
    tokenizer = Tokenizer.from_str(definition)
    spelling = None
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _encodes_words_independently(json.loads(definition)):
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        letters = re.findall(_PLAIN_LETTER_PATTERN, "".join(map(chr, range(0x500))))
        spelling = {
            ord(own): tokenizer.pre_tokenizer.pre_tokenize_str(normalise(own))[0][0]
            for own in letters
        }
    return tokenizer, max(tokenizer.get_vocab().values()), spelling


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    lots = (
        encode(texts[first : first + ENCODE_BATCH_SIZE])
        for first in range(0, len(texts), ENCODE_BATCH_SIZE)
    )
    return pa.concat_arrays([pa.array([], TOKEN_IDS_TYPE), *lots])


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """The values of ``first`` at the marked places, and those of ``second`` at the others."""
    places = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(places)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at ASCII white space and before closing marks, and the offsets of the texts among the words."""
    contents = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *contents, b""]), np.uint8)
    inside = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_cut = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_cut &= np.logical_or.reduce([data[1:] == mark for mark in _TRAILING_PUNCTUATION])
    starts, ends = (
        np.flatnonzero(edge | is_cut)
        for edge in (inside[1:] > inside[:-1], inside[1:] < inside[:-1])
    )
    buffers = lengths_to_offsets(ends - starts).astype(
        np.int32
    ), data.tobytes().translate(None, b" \t\n\v\f\r")
    words = pa.StringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))
    return words, np.searchsorted(
        starts, lengths_to_offsets([len(content) + 1 for content in contents])
    )


def _encodes_words_independently(definition: dict) -> bool:
    def steps(part: dict | None, key: str) -> list[dict]:
        return part.get(key, [part]) if part else []

    added = definition["added_tokens"]
    return (
        all(
            step in _WORDWISE_NORMALISERS
            for step in steps(definition["normalizer"], "normalizers")
        )
        and steps(definition["pre_tokenizer"], "pretokenizers")
        == [_SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER]
        and not any(
            c.isspace() or c in _TRAILING_PUNCTUATION.decode()
            for token in added
            for c in token["content"]
        )
        and not definition["model"].get("dropout")
    )
