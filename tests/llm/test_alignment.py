"""Test token alignment against both tokenizers run on unchunked texts. All texts except the sample corpus are synthetic."""

import hashlib
import random
import re
from bisect import bisect
from collections import Counter
from functools import cache, reduce
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from idweave.llm.alignment import align_tokens, pair_counts, score_links
from idweave.llm.corpus import read_documents
from idweave.llm.fragments import Aligner, Fragment, Tokens, split_into_chunks
from idweave.llm.jobs import token_alignments
from idweave.llm.token_groups import aligned_groups
from idweave.llm.tokenizer import DEFAULT_PIECES_FILE, default_path, load
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    load_reference_tokenizer,
    generate_text,
)


@cache
def libraries():
    byte_tokenizer = load_reference_tokenizer()
    byte_tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    return (
        byte_tokenizer,
        SentencePieceProcessor(model_file=default_path(DEFAULT_PIECES_FILE)),
        char_to_byte,
    )


def tokenize(text):
    """Return ``(token_id, token_bytes)`` pairs for each tokenizer, or empty lists if either fails to round-trip."""
    byte_tokenizer, sp_tokenizer, char_to_byte = libraries()

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )

    a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    a = [
        (i, bytes(map(char_to_byte.get, byte_tokenizer.id_to_token(i)))) for i in a_ids
    ]
    b = [
        (i, piece_to_bytes(sp_tokenizer.id_to_piece(i)))
        for i in sp_tokenizer.encode(text)
    ]
    is_lossless = all(
        b"".join(token_bytes for _, token_bytes in tokens) == f" {text}".encode()
        for tokens in (a, b)
    )
    return (a, b) if is_lossless else ([], [])


def groups_and_links(a, b):
    a_ends, b_ends = (
        list(accumulate(len(token_bytes) for _, token_bytes in tokens))
        for tokens in (a, b)
    )
    shared_boundaries = set(a_ends) & set(b_ends)

    def serialize_groups(tokens, ends):
        return "".join(
            f"{i}{' ' if end in shared_boundaries else ','}"
            for (i, _), end in zip(tokens, ends)
        ).split()

    byte_to_token_index = (
        [index for index, (_, token_bytes) in enumerate(tokens) for _ in token_bytes]
        for tokens in (a, b)
    )
    links = [(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token_index))]
    return [
        f"{left}|{right}"
        for left, right in zip(serialize_groups(a, a_ends), serialize_groups(b, b_ends))
    ], links


def brute_force(rows):
    tokens = [tokenize(text or "") for _, text in rows]
    aligned = [groups_and_links(a, b) for a, b in tokens]
    counts = Counter(pair for _, links in aligned for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a, b), (groups, links) in zip(rows, tokens, aligned):
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        yield doc_id, len(a), len(b), len(groups), len(links), n_best, sum(
            map(counts.get, links)
        ), ";".join(groups)


def hash_groups(rows):
    return [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in rows
    ]


def generate_edge_case_texts(count):
    rng = random.Random(5)
    parts = [
        *"     \n\n\t\r.,'-1é日😀\x00\x7f\u00a0\u2003\u0085\ufffd",
        "'s",
        "<|endoftext|>",
        "<s>",
    ]
    parts += [
        "<unk>",
        "<0x0A>",
        "the",
        "Internationalization",
        "zuvoshaliraon",
        "x" * 40,
        "2024",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(count)]
    return [
        *texts,
        "SentencePiece reads \u2581 as a space, so this text is not spelled back",
        "x" * 5000 + " y z",
        " ",
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert sort_rows(token_alignments(spark, sample_dir)) == sort_rows(
        hash_groups(brute_force(rows))
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (10, generate_text(random.Random(1), 20_000) + "\u2581")]
    create_documents_df(spark, rows, clashing=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = hash_groups(brute_force(rows))
    assert {(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 10)} <= set(expected)
    assert sort_rows(token_alignments(spark, str(tmp_path))) == sort_rows(expected)


def test_matches_brute_force_with_small_chunks_deep_merge_tree_and_shuffle_join(
    spark, tune
):
    tune(rows_per_task=20)
    rows = list(enumerate(generate_edge_case_texts(100)))
    alignments = align_tokens(create_documents_df(spark, rows), chunk_bytes=7, fan_in=4)
    groups_df = alignments.per_document(
        lambda batch: {"groups": batch.spelled_groups().cast("string")}, "groups string"
    )
    scores_df = score_links(alignments, pair_counts(alignments), max_broadcast=30)
    assert sort_rows(
        scores_df.join(groups_df.drop("doc_id"), "row").drop("row")
    ) == sort_rows(brute_force(rows))


def test_groups_contain_byte_offsets_and_ids_from_both_tokenizers(spark):
    def iter_expected_groups(text):
        tokenizations = tokenize(text or "")
        ends = [
            list(accumulate(len(token_bytes) for _, token_bytes in tokens))
            for tokens in tokenizations
        ]
        for start, end in pairwise([0, *sorted(set(ends[0]) & set(ends[1]))]):
            spans = (
                tokens[bisect(offsets, start) : bisect(offsets, end)]
                for tokens, offsets in zip(tokenizations, ends)
            )
            yield start, end, *([i for i, _ in span] for span in spans)

    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(60), start=20)]
    actual = aligned_groups(create_documents_df(spark, rows, clashing=True)).collect()
    expected = [(doc_id, list(iter_expected_groups(text))) for doc_id, text in rows]
    assert sort_rows(
        (doc_id, list(map(tuple, groups))) for doc_id, groups in actual
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert aligned_groups(create_documents_df(spark, [])).count() == 0
    alignments = align_tokens(create_documents_df(spark, []))
    assert score_links(alignments, pair_counts(alignments)).count() == 0


@pytest.mark.parametrize("chunk_bytes", [1, 3, 16])
def test_composed_fragments_match_unchunked_result_for_any_merge_tree(chunk_bytes):
    sp_model_bytes = Path(default_path(DEFAULT_PIECES_FILE)).read_bytes()
    aligner = Aligner(
        load(Path(default_path()).read_text("utf-8")), load(sp_model_bytes)
    )
    rng = random.Random(1)

    def build_fragments(text, size):
        texts, starts, ends = zip(*split_into_chunks(text.encode(), size))
        return list(aligner.fragments(pa.array(texts, pa.string()), starts, ends))

    def compose_random_tree(leaves):
        if len(leaves) == 1:
            return reduce(aligner.compose, [Fragment(), leaves[0], Fragment()])
        split_index = rng.randrange(1, len(leaves))
        return aligner.compose(
            compose_random_tree(leaves[:split_index]),
            compose_random_tree(leaves[split_index:]),
        )

    all_leaves = []
    for text in generate_edge_case_texts(300)[: -2 if chunk_bytes < 16 else None]:
        all_leaves += (leaves := build_fragments(text, chunk_bytes))
        assert [compose_random_tree(leaves)] == build_fragments(text, 10**9)
    assert any(
        leaf and leaf.closed is None and leaf.prefix != Tokens() for leaf in all_leaves
    )
    assert (
        any(leaf and leaf.suffix != Tokens() for leaf in all_leaves)
        and None in all_leaves
    )
