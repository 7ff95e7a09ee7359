"""Convert token alignments to a training format: groups of matching teacher and student ids with byte offsets."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from idweave.llm.alignment import AlignedBatch, align_tokens
from idweave.llm.batches import segment_ids
from idweave.llm.fragments import A_ENDS, B_ENDS, BOTH_END
from idweave.llm.tokenizer import load, broadcast_tokenizer

_GROUPS_DDL = (
    "groups array<struct<start: long, end: long, a_ids: array<int>, b_ids: array<int>>>"
)


def aligned_groups(
    documents: DataFrame, tokenizer_a: str | None = None, tokenizer_b: str | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ordered ``groups`` from ``align_tokens`` for each row of ``doc_id`` and ``text``.

    Each group has ``a_ids``, ``b_ids``, and the ``start`` and exclusive ``end`` byte offsets that both cover in the
    space-prefixed text. Texts that are null, empty or do not round-trip exactly have no groups; long texts are not
    truncated. Rows with null or duplicate ids are treated as separate documents, other columns are ignored, and empty
    input produces an empty result.
    """
    tokenizer = broadcast_tokenizer(
        documents.sparkSession, tokenizer_a, special_tokens=False
    )

    def extract_groups(aligned: AlignedBatch) -> dict:
        return {"groups": _build_groups(aligned, _token_lengths(tokenizer.value))}

    return (
        align_tokens(documents, tokenizer_a, tokenizer_b)
        .per_document(extract_groups, _GROUPS_DDL)
        .drop("row")
    )


@lru_cache(maxsize=1)
def _token_lengths(definition: str | bytes) -> np.ndarray:
    return np.fromiter(map(len, load(definition).token_bytes()), np.int64)


def _build_groups(aligned: AlignedBatch, a_lengths: np.ndarray) -> pa.ListArray:
    def split_into_groups(token_ids: np.ndarray, excluded_step: int) -> pa.ListArray:
        last_token_indices = np.flatnonzero(
            aligned.steps[aligned.steps != excluded_step] == BOTH_END
        )
        return pa.ListArray.from_arrays(
            np.append(0, last_token_indices + 1), token_ids.astype(np.int32)
        )

    a_ids = split_into_groups(aligned.a_ids, B_ENDS)
    b_ids = split_into_groups(aligned.b_ids, A_ENDS)
    doc_bounds = np.searchsorted(
        np.flatnonzero(aligned.steps == BOTH_END), aligned.bounds
    )
    byte_offsets = np.append(0, np.cumsum(a_lengths[aligned.a_ids]))[
        a_ids.offsets.to_numpy()
    ]
    doc_starts = byte_offsets[doc_bounds][segment_ids(doc_bounds)]
    columns = {
        "start": byte_offsets[:-1] - doc_starts,
        "end": byte_offsets[1:] - doc_starts,
        "a_ids": a_ids,
        "b_ids": b_ids,
    }
    return pa.ListArray.from_arrays(
        doc_bounds, pa.record_batch(columns).to_struct_array()
    )
