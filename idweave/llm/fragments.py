"""Composable alignment of two tokenizations over byte ranges.

Shared boundaries (offsets where both tokenizers end a token) split a text into groups. Each token belongs to the byte
range it ends in, and a range may start or end inside a group. A range's fragment therefore has an open prefix, the
closed groups between its first and last shared boundary, and an open suffix. Composing two adjacent fragments closes
the group that spans them. Composition is associative and has an identity, so the fragments of a text can be reduced
in a tree of any shape.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idweave.llm.batches import as_list, unflatten_bytes, flatten_bytes
from idweave.llm.tokenizer import PreTokenEncoder

# Bit flags for which tokens end where a link ends. A link is the overlap of one A token with one B token.
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

# Match a single space before a word, where every supported tokenizer splits. The excluded bytes may start whitespace.
_WORD_START = re.compile(rb"(?<=[^ ]) (?=[^\x00-\x20\xc2\xe1-\xe3])|\Z")
_LAST_WORD_START = re.compile(rb"(?s).*[^ ]( )[^\x00-\x20\xc2\xe1-\xe3]")
_MARGIN_BYTES = 1024


@dataclass(frozen=True, slots=True)
class Tokens:
    """Packed token IDs from both tokenizers. For complete groups, ``steps`` holds one boundary flag byte per link."""

    a_ids: bytes = b""
    b_ids: bytes = b""
    steps: bytes = b""

    def __add__(self, other: "Tokens") -> "Tokens":
        return Tokens(
            self.a_ids + other.a_ids, self.b_ids + other.b_ids, self.steps + other.steps
        )


class Fragment(NamedTuple):
    """The tokens of a byte range.

    If the range has no shared boundary, ``closed`` is None and all tokens are in ``prefix``. The default instance is
    the identity for composition.
    """

    prefix: Tokens = Tokens()
    closed: Tokens | None = None
    suffix: Tokens = Tokens()


def split_into_chunks(
    text: bytes, chunk_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Split the space-prefixed ``text`` into byte ranges and yield ``(chunk, start, end)`` for each.

    Offsets are relative to the space-prefixed chunk. Each chunk extends its range to word boundaries, so the range
    tokenizes the same way as in the full text. Split points deep inside a very long word are skipped, because such a
    word can only be tokenized as a whole.
    """
    prefixed, boundaries = b" " + text, [(0, 0, 0)]
    for offset in range(chunk_bytes, len(prefixed), chunk_bytes):
        prev_match = _LAST_WORD_START.match(
            prefixed, max(0, offset - _MARGIN_BYTES), offset + 2
        )
        next_start = _WORD_START.search(
            prefixed, offset, offset + _MARGIN_BYTES
        ).start()
        if (
            prev_match or offset <= _MARGIN_BYTES
        ) and next_start < offset + _MARGIN_BYTES:
            boundaries.append(
                (prev_match.start(1) if prev_match else 0, offset, next_start)
            )
    for (chunk_start, start, _), (_, end, chunk_end) in pairwise(
        [*boundaries, (len(prefixed),) * 3]
    ):
        yield prefixed[
            chunk_start + 1 : chunk_end
        ], start - chunk_start, end - chunk_start


class Aligner:
    """Builds and composes alignment fragments for two tokenizers.

    None represents a range that fails to round-trip exactly through either tokenizer, and propagates through
    composition.
    """

    def __init__(self, a: PreTokenEncoder, b: PreTokenEncoder) -> None:
        self._a = _ByteMappedTokenizer(a)
        self._b = _ByteMappedTokenizer(b)

    def fragments(
        self, texts: pa.Array, starts: list[int], ends: list[int]
    ) -> Iterator[Fragment | None]:
        """Return one fragment for each chunk produced by ``split_into_chunks``."""
        return map(
            self._fragment, self._a.encode(texts), self._b.encode(texts), starts, ends
        )

    def compose(self, left: Fragment | None, right: Fragment | None) -> Fragment | None:
        """Merge the fragments of two adjacent ranges."""
        if left is None or right is None:
            return None
        if left.closed is None:
            return right._replace(prefix=left.prefix + right.prefix)
        spanning_tokens = left.suffix + right.prefix
        if right.closed is None:
            return left._replace(suffix=spanning_tokens)
        flags = _boundary_flags(
            self._a.ends(spanning_tokens.a_ids), self._b.ends(spanning_tokens.b_ids)
        )
        group = spanning_tokens + Tokens(steps=_flags_to_steps(flags))
        return Fragment(left.prefix, left.closed + group + right.closed, right.suffix)

    def _fragment(
        self, a_ids: bytes | None, b_ids: bytes | None, start: int, end: int
    ) -> Fragment | None:
        if a_ids is None or b_ids is None:
            return None
        a_ends = self._a.ends(a_ids)
        b_ends = self._b.ends(b_ids)
        flags = _boundary_flags(a_ends, b_ends)
        first = flags.find(BOTH_END, start, end + 1)
        last = flags.rfind(BOTH_END, start, end + 1)
        offsets = [start, end] if first < 0 else [start, first, last, end]
        parts = map(
            Tokens,
            self._a.split(a_ids, a_ends, offsets),
            self._b.split(b_ids, b_ends, offsets),
        )
        if first < 0:
            return Fragment(*parts)
        prefix, closed, suffix = parts
        return Fragment(
            prefix,
            closed + Tokens(steps=_flags_to_steps(flags[first : last + 1])),
            suffix,
        )


def _boundary_flags(a_ends: np.ndarray, b_ends: np.ndarray) -> bytes:
    """Return a flag per byte offset for which tokenizers end a token there. Offset 0 counts as a shared boundary."""
    flags = np.zeros(a_ends[-1] + 1 if len(a_ends) else 1, np.uint8)
    flags[a_ends] = A_ENDS
    flags[b_ends] |= B_ENDS
    flags[0] = BOTH_END
    return flags.tobytes()


def _flags_to_steps(flags: bytes) -> bytes:
    return flags[1:].translate(None, b"\x00")


class _ByteMappedTokenizer:
    """Tokenizer wrapper that maps each token ID to its bytes."""

    def __init__(self, tokenizer: PreTokenEncoder) -> None:
        self._tokenizer = tokenizer
        self._id_type = tokenizer.id_type
        self._spellings = pa.array(tokenizer.token_bytes(), pa.large_binary())
        self._lengths = pc.binary_length(self._spellings).to_numpy()

    def encode(self, texts: pa.Array) -> list[bytes | None]:
        """Return the packed token IDs of each space-prefixed text, or None if they do not decode back to it exactly."""
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        packed_ids = self._tokenizer.encode(
            texts if self._tokenizer.adds_space else prefixed
        )
        ids, row_offsets = flatten_bytes(packed_ids)
        token_bytes, token_offsets = flatten_bytes(
            self._spellings.take(ids.view(self._id_type))
        )
        decoded = unflatten_bytes(
            token_bytes,
            token_offsets[row_offsets // self._id_type.itemsize],
            pa.large_binary(),
        )
        return as_list(
            pc.if_else(
                pc.equal(decoded, prefixed.cast(pa.large_binary())), packed_ids, None
            )
        )

    def ends(self, ids: bytes) -> np.ndarray:
        """Return the end byte offset of each token."""
        return self._lengths.take(np.frombuffer(ids, self._id_type)).cumsum()

    def split(self, ids: bytes, ends: np.ndarray, offsets: list[int]) -> list[bytes]:
        """Split packed IDs so that slice ``i`` holds the tokens ending in ``(offsets[i], offsets[i + 1]]``."""
        split_points = (
            ends.searchsorted(offsets, "right") * self._id_type.itemsize
        ).tolist()
        return [ids[start:end] for start, end in pairwise(split_points)]
