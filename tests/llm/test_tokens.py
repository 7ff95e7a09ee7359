"""Test token counts, sequence packing and shards against reference tokenizers run on full texts."""

import os
import random
import zlib
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from idweave.llm import jobs
from idweave.llm.corpus import read_documents
from idweave.llm.feistel import Permutation
from idweave.llm.packing import pack
from idweave.llm.shards import read_sequences, shard_name, write_shards
from idweave.llm.token_counts import count_tokens
from idweave.llm.tokenizer import ByteLevelTokenizer, SentencePieceTokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    load_reference_tokenizer,
    generate_text,
)

FRAGMENTS = [*" \n\t\r.,'!-<|>a1é\x00\x1c\x85\xa0\u2003\u3000日😀"]
FRAGMENTS += [" ", "\n", "'s", "'ll", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = load_reference_tokenizer()
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer(load_reference_tokenizer().to_str())


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=6,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(tokenizer, ids_of, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_pre_tokenizer_splits_only_at_reference_boundaries(tokenizer):
    rng = random.Random(4)
    pre_tokenize = load_reference_tokenizer().pre_tokenizer.pre_tokenize_str
    texts = [
        "".join(rng.choices(FRAGMENTS[:-1], k=rng.randrange(10))) for _ in range(20_000)
    ]
    actual = [
        word
        for piece in tokenizer.pre_tokens(pa.array(texts))[0].to_pylist()
        for word, _ in pre_tokenize(piece)
    ]
    assert actual == [word for text in texts for word, _ in pre_tokenize(text)]


def test_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        )


@pytest.fixture(scope="module")
def piece_model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_sentencepiece_encoding_matches_full_text_encoding(piece_model):
    rng = random.Random(7)
    fragments = [*FRAGMENTS, " ", " " * 17, "\u2581", "<s>", "e\u0301"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoded = (
        SentencePieceTokenizer(piece_model.read_bytes())
        .encode(pa.array(texts))
        .to_pylist()
    )
    expected = SentencePieceProcessor(str(piece_model)).encode(texts)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == expected


def test_counts_and_packs_edge_case_rows_with_sentencepiece(spark, piece_model):
    reference_tokenizer = SentencePieceProcessor(str(piece_model))
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    get_token_ids = {
        text: reference_tokenizer.encode(text or "") for _, text in EDGE_CASE_ROWS
    }.get
    counts_df = count_tokens(documents_df, str(piece_model)).drop("n_bytes")
    assert sort_rows(counts_df) == sort_rows(
        (doc_id, len(get_token_ids(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    pieces_df = jobs.with_checksums(
        pack(documents_df, end_id=1, length=100, tokenizer_path=str(piece_model))
    )
    assert sort_rows(pieces_df.drop("ids")) == sort_rows(
        expected_packed_sequences(EDGE_CASE_ROWS, get_token_ids, 100)
    )


def test_token_counts_match_reference_on_sample_corpus(spark, sample_dir, ids_of):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, len(text.encode()), n := len(ids_of(text)), n > 512)
        for doc_id, text in rows
    ]
    assert sort_rows(jobs.token_counts(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize("max_broadcast", [0, 10, 1000])
def test_edge_case_token_counts_are_independent_of_broadcast_limit(
    spark, ids_of, tune, max_broadcast
):
    tune(rows_per_task=1)
    counts_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True),
        max_broadcast=max_broadcast,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(counts_df) == sort_rows(expected)


def expected_packed_sequences(rows, get_token_ids, sequence_length):
    position = 0
    for doc_id, text in rows:
        ids, start = [*get_token_ids(text), 1], 0
        while start < len(ids):
            sequence_id, offset = divmod(position, sequence_length)
            piece = ids[start : start + sequence_length - offset]
            yield doc_id, start, len(piece), zlib.crc32(np.array(piece, "<u4")), len(
                ids
            ), sequence_id, offset
            start = start + len(piece)
            position = position + len(piece)


def test_packing_matches_reference_on_sample_corpus(spark, sample_dir, ids_of):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert sort_rows(jobs.packed_pieces(spark, sample_dir)) == sort_rows(
        expected_packed_sequences(rows, ids_of, 2048)
    )


@pytest.mark.parametrize("n_files", [1, 3])
def test_packing_preserves_file_order_regardless_of_input_splits(
    spark, ids_of, tmp_path, configure, n_files
):
    rng = random.Random(6)
    rows = [
        (doc_id, generate_text(rng, 1 + doc_id % 9))
        for doc_id in rng.sample(range(9000), 2400)
    ]
    table = pa.table(list(map(list, zip(*rows))), ["doc_id", "text"])
    if n_files == 1:
        pq.write_table(table, tmp_path / "documents.parquet")
    else:
        (tmp_path / "documents.parquet").mkdir()
        for n, (offset, size) in enumerate([(0, 200), (200, 1500), (1700, 700)]):
            pq.write_table(
                table.slice(offset, size),
                tmp_path / f"documents.parquet/{n}.parquet",
                row_group_size=100,
            )
    for split_bytes in (9000, 1 << 20):
        configure(
            {
                "spark.sql.files.maxPartitionBytes": split_bytes,
                "spark.sql.files.openCostInBytes": 1,
            }
        )
        assert sort_rows(jobs.packed_pieces(spark, str(tmp_path))) == sort_rows(
            expected_packed_sequences(rows, ids_of, 2048)
        )


def test_pack_rejects_non_contiguous_sections(spark):
    documents_df = create_documents_df(spark, [(1, "a"), (2, "b"), (3, "a")]).coalesce(
        1
    )
    with pytest.raises(ValueError, match="not adjacent"):
        pack(documents_df, end_id=1, section=documents_df.text)


def test_packing_matches_reference_on_edge_case_rows(spark, ids_of):
    pieces_df = jobs.with_checksums(
        pack(
            create_documents_df(spark, EDGE_CASE_ROWS, clashing=True),
            end_id=1,
            length=100,
        )
    )
    assert sort_rows(pieces_df.drop("ids")) == sort_rows(
        expected_packed_sequences(EDGE_CASE_ROWS, ids_of, 100)
    )


@pytest.mark.parametrize(
    ("n_words", "last"), [(11, [257, 257, 257, 1]), (10, [257, 257, 1, 9, 9, 9, 9, 9])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, last):
    packed = pack(
        create_documents_df(spark, [(1, " a"), (2, " a" * (n_words - 2))]),
        end_id=1,
        length=8,
    )
    rows = packed.sequences(pad_id=9).orderBy("sequence_id").collect()
    assert [np.frombuffer(row.ids, "<u2").tolist() for row in rows] == [
        [257, 1] + [257] * 6,
        last,
    ]
    assert [tuple(piece) for piece in rows[0].boundaries] == [
        (0, 1, 0, 2),
        (2, 2, 0, 6),
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 1025, 50_000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == permutation.positions(slots).tolist() == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    positions = np.arange(50_000)
    slots_a, slots_b = (
        Permutation(len(positions), key).slots(positions) for key in ("a", "b")
    )
    assert all(
        abs(np.corrcoef(slots_a, other)[0, 1]) < 0.02
        for other in (positions, slots_b, np.roll(slots_a, 1))
    )
    large_permutation = Permutation(10**13, "a")
    assert (
        large_permutation.positions(large_permutation.slots(positions)).tolist()
        == positions.tolist()
    )


def test_shards_store_permuted_sequences_and_reads_resume_from_any_slot(
    spark, ids_of, tmp_path
):
    packed = pack(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True), end_id=1, length=128
    )
    shard_dir = tmp_path / "with space"
    index = sorted(
        write_shards(
            packed, str(shard_dir), "key", sequences_per_shard=100, pad_id=7, n_waves=3
        ).collect()
    )

    token_stream = [token for _, text in EDGE_CASE_ROWS for token in [*ids_of(text), 1]]
    sequences = np.reshape(token_stream + [7] * (-len(token_stream) % 128), (-1, 128))
    order = Permutation(len(sequences), "key").positions(np.arange(len(sequences)))
    assert np.array_equal(list(read_sequences(str(shard_dir))), sequences[order])
    for slot in (1, 99, 100, 250, len(sequences) - 1):
        assert np.array_equal(
            list(islice(read_sequences(str(shard_dir), slot), 3)),
            sequences[order[slot : slot + 3]],
        )
    assert not list(read_sequences(str(shard_dir), len(sequences)))

    assert [row.sequence_id for row in index] == order.tolist()
    assert sum(row.n_tokens for row in index) == len(token_stream)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    }
    for row in index:
        assert (
            zlib.crc32(
                (shard_dir / shard_name(row.shard)).read_bytes()[row.byte_offset :][
                    :256
                ]
            )
            == row.crc32
        )
    with pytest.raises(FileExistsError):
        write_shards(packed, str(shard_dir), "key")


def test_sorted_documents_produce_identical_shards_regardless_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(5)
    documents_df = create_documents_df(
        spark, [(doc_id, generate_text(rng, 30)) for doc_id in range(200)]
    )
    for n in (1, 7):
        sorted_df = documents_df.repartitionByRange(n, "doc_id").sortWithinPartitions(
            "doc_id"
        )
        write_shards(
            pack(sorted_df, end_id=1, length=64),
            str(tmp_path / str(n)),
            "key",
            50,
            n_waves=n,
        )
    shards_a, shards_b = (
        {path.name: path.read_bytes() for path in (tmp_path / n).glob("*.bin")}
        for n in "17"
    )
    assert shards_a == shards_b and len(shards_a) > 3


def test_empty_input_produces_no_counts_or_sequences(spark, tmp_path):
    documents_df = create_documents_df(spark, [])
    packed = pack(documents_df, end_id=1)
    assert (
        count_tokens(documents_df).count()
        == packed.pieces.count()
        == packed.n_sequences
        == 0
    )
    assert write_shards(packed, str(tmp_path), "key").count() == 0
    assert not list(read_sequences(str(tmp_path)))
