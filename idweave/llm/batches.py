"""Helpers for processing text in size-bounded Arrow batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR_BEYOND_ASCII = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_IS_WORD_BYTE = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size, excluding each range's last element, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [*np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist(), len(sizes)]
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches so each has about ``n_bytes`` in its ``text`` column. Individual texts are never split."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), n_bytes
        ):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert ``flatten_bytes`` without copying. ``data_type`` must be ``large_string`` or ``large_binary``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def as_list(values: pa.Array) -> list:
    """Convert an Arrow array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, with their counts."""
    keys = np.sort(left.astype(np.int64, copy=False) << 32 | right)
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    distinct = keys[run_starts]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(run_starts, append=len(keys))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat array of lowercase words (runs of letters, marks and digits) and each text's offset into it."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _SEPARATOR_BEYOND_ASCII, " "
    )
    data, offsets = flatten_bytes(pc.binary_join_element_wise(normalized, "", " "))
    word_mask = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    starts, ends = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
    words = unflatten_bytes(
        data[word_mask], np.append(0, np.cumsum(ends - starts)), pa.large_string()
    )
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def shingle_set(text: bytes, n_words: int) -> set[bytes]:
    """Return the shingles of ``n_words`` words, after lowercasing A-Z and splitting on ASCII whitespace.

    If there are fewer than ``n_words`` words, they form a single shingle.
    """
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[i:] for i in range(min(n_words, len(words))))))
    )
