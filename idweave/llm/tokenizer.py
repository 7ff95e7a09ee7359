"""Byte-level and SentencePiece tokenizer wrappers that encode each distinct pre-token only once.

These tokenizers first split a text into pre-tokens, roughly words with their leading space, and never merge
across them. This module splits a whole batch of texts at once, only at guaranteed pre-token boundaries. Each segment
is nearly always one pre-token and otherwise a short sequence of them, which the library splits itself. The ids are
therefore identical to those that ``tokenizers`` or ``sentencepiece`` returns for the whole text.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from idweave.llm.batches import as_list, unflatten_bytes, flatten_bytes
from idweave.llm.cluster import ship_library

DEFAULT_FILE = "byte_bpe_50k.json"
DEFAULT_PIECES_FILE = "piece_bpe_32k.model"

# Limits for each Python worker's token id cache: number of entries and pre-token length in characters.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 32

_SPACE, _NEWLINE = b" \n"
_ASCII_WHITE_SPACE = list(b" \t\n\r")
_ASCII_VISIBLE = list(range(0x21, 0x7F))
_ASCII_ALPHANUMERIC = [byte for byte in _ASCII_VISIBLE if chr(byte).isalnum()]
_COMMON_PUNCTUATION = list(b"!\"#$%&'()*+,-./")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MAY_START_WHITE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]

_MARKER = re.compile(r"[<\[]\S+")
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]

# SentencePiece's space symbol, and a probe text that each of its normalization rules would change.
_SPACE_MARK = "\u2581"
_NORMALIZATION_PROBE = " A  \ufb01e\u0301\t\u00e9\n "


def default_path(name: str = DEFAULT_FILE) -> str:
    """Return the default path of a tokenizer file, under $TOKENIZER_DIR."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(
    spark: SparkSession, path: str | None, special_tokens: bool = True
) -> Broadcast:
    """Broadcast a tokenizer's ``.json`` or ``.model`` file to the executors, for use with ``load``.

    The path defaults to ``default_path()``. Raises ``ValueError`` if the tokenizer's splits cannot be predicted.
    If ``special_tokens`` is false, special token strings are encoded as plain text, as SentencePiece always does.
    """
    file = Path(path or default_path())
    definition = (
        file.read_bytes()
        if file.suffix == ".model"
        else file.read_text(encoding="utf-8")
    )
    if isinstance(definition, str) and not special_tokens:
        config = json.loads(definition)
        non_special_tokens = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        definition = json.dumps(config | {"added_tokens": non_special_tokens})
    load(definition)
    ship_library(spark)
    return spark.sparkContext.broadcast(definition)


class PreTokenEncoder(ABC):
    """Encodes texts one pre-token at a time, without truncation, padding or added tokens."""

    # Whether the tokenizer prepends a space to the text.
    adds_space = False

    def __init__(self, vocab_size: int) -> None:
        self._remembered: dict[str, bytes] = {}
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as a flat array, and the offsets of the texts in it."""
        data, text_offsets = flatten_bytes(self._prepared(texts))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        is_split[self._certain_cuts(data, is_split)] = True
        splits = np.flatnonzero(is_split)
        return unflatten_bytes(
            data, splits, pa.large_string()
        ).dictionary_encode(), np.searchsorted(splits, text_offsets)

    def n_pieces(self, pre_token: str) -> int:
        """Return the number of tokens that a pre-token encodes to."""
        return len(self._ids(pre_token))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, serialized as an array of ``id_type``."""
        pre_tokens, text_offsets = self.pre_tokens(texts)
        cache_get = self._remembered.get
        encoded = pa.array(
            [
                cache_get(word) or self._packed(word)
                for word in as_list(pre_tokens.dictionary)
            ],
            pa.binary(),
        )
        data, pre_token_offsets = flatten_bytes(encoded.take(pre_tokens.indices))
        return unflatten_bytes(
            data, pre_token_offsets[text_offsets], pa.large_binary()
        ).cast(pa.binary())

    @abstractmethod
    def token_bytes(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by id."""

    def _packed(self, pre_token: str) -> bytes:
        packed = array(self.id_type.char, self._ids(pre_token)).tobytes()
        if (
            len(self._remembered) < _MAX_CACHE_ENTRIES
            and len(pre_token) <= _MAX_CACHED_LENGTH
        ):
            self._remembered[pre_token] = packed
        return packed

    def _prepared(self, texts: pa.Array) -> pa.Array:
        """Apply the preprocessing that the library performs before splitting."""
        return texts

    @abstractmethod
    def _certain_cuts(
        self, data: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that no token can span; ``is_text_boundary`` marks where each text starts and ends."""

    @abstractmethod
    def _ids(self, pre_token: str) -> list[int]:
        """Return the token ids of the segment between two split points."""


class ByteLevelTokenizer(PreTokenEncoder):
    """A byte-level BPE in the ``tokenizers`` JSON format. Special token strings in a text are encoded as their ids."""

    def __init__(self, definition: str) -> None:
        _require_plain_byte_level(json.loads(definition))
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        super().__init__(self._library.get_vocab_size())

        self._splits_between = np.zeros((256, 256), bool)
        self._splits_between[np.ix_(_ASCII_VISIBLE, _ASCII_WHITE_SPACE)] = True
        self._splits_between[np.ix_(_ASCII_ALPHANUMERIC, _COMMON_PUNCTUATION)] = True
        self._starts_word = np.arange(256) > _SPACE
        self._starts_word[_MAY_START_WHITE_SPACE] = False
        for token in self._library.get_added_tokens_decoder().values():
            content = token.content.encode()
            self._starts_word[content[0]] = False
            for pair in pairwise(content):
                self._splits_between[pair] = False

    def token_bytes(self) -> list[bytes]:
        """Decode the vocabulary by reversing the byte-to-character mapping; added tokens are plain UTF-8."""
        added = self._library.get_added_tokens_decoder()
        byte_decoder = {
            code_point: byte for byte, code_point in enumerate(_BYTE_TO_CODE_POINT)
        }
        vocab = (
            (i, self._library.id_to_token(i) or "")
            for i in range(self._library.get_vocab_size())
        )
        return [
            (
                token.encode()
                if i in added
                else token.translate(byte_decoder).encode("latin-1")
            )
            for i, token in vocab
        ]

    def _certain_cuts(
        self, data: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Return guaranteed split points: where whitespace follows a visible character or punctuation follows a letter
        or digit, before a word's leading space, and after a single newline; but never inside an added token.
        """
        offsets = np.flatnonzero(data <= max(_COMMON_PUNCTUATION))
        prev_byte = data[offsets - 1]
        curr_byte = data[offsets]
        next_byte = data.take(offsets + 1, mode="clip")
        word_follows = self._starts_word[next_byte] & ~is_text_boundary[offsets + 1]
        is_split = self._splits_between[prev_byte, curr_byte] | (
            (curr_byte == _SPACE) & word_follows
        )
        return np.append(
            offsets[is_split],
            offsets[is_split & (curr_byte == _NEWLINE) & word_follows] + 1,
        )

    def _ids(self, pre_token: str) -> list[int]:
        # Fast path: a plain Latin word needs no further splitting, so pass it directly to the BPE model.
        if _LATIN_WORD.fullmatch(pre_token):
            byte_level_text = (
                pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._library.encode(pre_token, add_special_tokens=False).ids


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError(
            "Only byte-level tokenizers that neither normalize a text nor add a space are supported"
        )
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not _MARKER.fullmatch(token["content"])
        ):
            raise ValueError(
                f"The added token {token['content']!r} is not a plain marker such as <|end|>"
            )


class SentencePieceTokenizer(PreTokenEncoder):
    """A SentencePiece model that prepends a space, applies no other normalization, and has no multi-word pieces."""

    adds_space = True

    def __init__(self, definition: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=definition)
        super().__init__(len(self._library))
        if self._library.normalize(
            _NORMALIZATION_PROBE
        ) != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "Only SentencePiece models that add a space and do not normalize a text are supported"
            )
        pieces = map(self._library.id_to_piece, range(len(self._library)))
        if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
            raise ValueError(
                "SentencePiece models whose pieces span several words are not supported"
            )

    def token_bytes(self) -> list[bytes]:
        """Return the pieces as UTF-8 with spaces restored; a byte piece such as ``<0x0A>`` decodes to that byte."""
        pieces = enumerate(map(self._library.id_to_piece, range(len(self._library))))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._library.is_byte(i)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for i, piece in pieces
        ]

    def _prepared(self, texts: pa.Array) -> pa.Array:
        plain = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        return pc.if_else(
            pc.equal(plain, ""), plain, pc.binary_join_element_wise("", plain, " ")
        )

    def _certain_cuts(
        self, data: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        return np.flatnonzero((data[1:] == _SPACE) & (data[:-1] != _SPACE)) + 1

    def _ids(self, pre_token: str) -> list[int]:
        # SentencePiece adds the leading space back, except when the input is empty.
        return self._library.encode(pre_token[1:]) or [
            self._library.piece_to_id(_SPACE_MARK)
        ]


@lru_cache(maxsize=2)
def load(definition: str | bytes) -> PreTokenEncoder:
    """Load a tokenizer from its broadcast definition. Each Python worker reuses it, and its cache, across tasks."""
    return (
        ByteLevelTokenizer(definition)
        if isinstance(definition, str)
        else SentencePieceTokenizer(definition)
    )
