"""Word tokenization and shingle hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from starlane.llm import arrays
from starlane.llm.columns import WHITE_SPACE

# Lookup tables of which byte values belong to a word. Bytes >= 128 encode non-ASCII characters.
NON_SPACE = bytes(chr(value) not in WHITE_SPACE for value in range(256))
ALPHANUMERIC = bytes(value >= 128 or chr(value).isalnum() for value in range(256))

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The dictionary-encoded words of a batch, in order; text `i` starts at word `offsets[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word in the vocabulary, stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

        A shorter text yields a single shingle of all its words; a text without words yields none.
        """
        lengths = np.diff(self.offsets)
        starts = self.offsets[:-1] + width * np.arange(len(lengths))
        padded = np.zeros(len(self.codes) + width * len(self.offsets), np.uint64)
        padded[arrays.concat_ranges(starts, lengths)] = self.hashes[self.codes]
        shingles = np.zeros(len(padded) - width, np.uint64)
        for step in range(width):
            shingles += padded[step : step + len(shingles)]
            shingles *= HASH_MULTIPLIER
            shingles ^= shingles >> 32
        ends = starts + np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        per_text = (
            np.sort(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in per_text
        ]


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Split texts into ASCII-lowercased words: maximal runs of the bytes set in `word_bytes`."""
    data, offsets = arrays.unpack_bytes(texts)
    content = data.tobytes().lower()
    starts, ends = arrays.find_true_runs(
        np.frombuffer(content.translate(word_bytes), bool), offsets
    )
    separators = bytes(value for value in range(256) if not word_bytes[value])
    word_data = np.frombuffer(content.translate(None, separators), np.uint8)
    words = arrays.pack_bytes(
        word_data, arrays.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = words.indices.to_numpy()
    return Words(words.dictionary, codes, starts.searchsorted(offsets), starts, ends)
