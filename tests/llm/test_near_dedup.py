"""Test near-duplicate detection against an all-pairs comparison."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from idweave import runtime
from idweave.llm.corpus import read_documents
from idweave.llm.jobs import near_duplicates
from idweave.llm.minhash import MinHash
from idweave.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_words,
)


def get_shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def brute_force(rows, shingle_size):
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if groups[i] != groups[j] and 0 < 4 * max_size <= 5 * min_size:
            n_shared = len(shingle_sets[i] & shingle_sets[j])
            if 5 * n_shared >= 4 * (min_size + max_size - n_shared):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        keep_id = min(
            (
                row[0]
                for row, g in zip(rows, groups)
                if g == group and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), keep_id, doc_id == keep_id


def generate_near_duplicate_clusters():
    """Generate a large cluster with outliers, a chain of cumulative edits, templated pages and unrelated texts."""
    rng = random.Random(3)

    def replace_random_words(words, n_edits):
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    base_words, chain_words, template_words = (
        generate_words(rng, 100) for _ in range(3)
    )
    texts = [replace_random_words(base_words, rng.randrange(10)) for _ in range(120)]
    texts += [chain_words := replace_random_words(chain_words, 3) for _ in range(40)]
    texts += [
        template_words + generate_words(rng, rng.randint(10, 22)) for _ in range(40)
    ]
    texts += [generate_words(rng, 50) for _ in range(40)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert sort_rows(near_duplicates(spark, sample_dir)) == sort_rows(
        brute_force(rows, 2)
    )


def test_matches_brute_force_with_small_batches_and_tiles_and_broadcast_disabled(
    spark, tune, monkeypatch
):
    tune(rows_per_task=30, edges_at_a_time=50)
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    result_df = find_near_duplicates(
        create_documents_df(spark, generate_near_duplicate_clusters()),
        MinHash(2),
        party_bytes=8000,
    )
    assert sort_rows(result_df) == sort_rows(
        brute_force(generate_near_duplicate_clusters(), 2)
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            ["a b c d e f g h", "A B\tc d e f g h i", "a b c d e f g", "ONE", ""],
            start=20,
        ),
    ]
    expected = list(brute_force(rows, 5))
    assert {
        (21, 5, 20, False),
        (22, 3, 22, True),
        (23, 1, 4, False),
        (24, 0, 24, True),
    } <= set(expected)
    assert sort_rows(
        find_near_duplicates(create_documents_df(spark, rows, clashing=True))
    ) == sort_rows(expected)


def test_shingle_hash_collisions_do_not_link_dissimilar_texts(spark):
    # The first two texts also collide under the default 64-bit hash function.
    rows = [
        *enumerate(["invoice 29031", "&<b@xk8v", "Invoice  29031"], start=1000),
        *generate_near_duplicate_clusters()[:60],
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), MinHash(2, shingle_hash=lambda shingle: 7)
    )
    expected = list(brute_force(rows, 2))
    assert expected[:3] == [
        (1000, 1, 1000, True),
        (1001, 1, 1001, True),
        (1002, 1, 1000, False),
    ]
    assert sort_rows(result_df) == sort_rows(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    documents_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (23, "ONE"), (24, "")], clashing=True
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {*EDGE_CASE_ROWS, (24, "")}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "method", [MinHash(), MinHash(threshold=0.9, miss_probability=1e-3)]
)
def test_lsh_banding_and_pruning_stay_within_miss_probability(method):
    p = method.agreement
    outcomes = [
        (n, m) for n, min_matches in method.pruning_bounds for m in range(min_matches)
    ]
    prune_probability = sum(
        math.comb(n, m) * p**m * (1 - p) ** (n - m) for n, m in outcomes
    )
    assert (
        0 < prune_probability
        and prune_probability + (1 - p**method.band_width) ** method.n_bands
        <= method.miss_probability
    )


@pytest.mark.parametrize(
    ("shared", "own", "n_survivors"), [(80, 10, 300), (8, 1, 300), (50, 25, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, own, n_survivors
):
    minhash = MinHash()
    shingle_sets = [
        {
            f"{pair} {i if i < shared else (side, i)}".encode()
            for i in range(shared + own)
        }
        for pair in range(300)
        for side in range(2)
    ]
    signatures = np.array(
        [list(minhash.signature(shingles)) for shingles in shingle_sets], np.uint8
    )
    left, _ = minhash.survivors(signatures, np.arange(0, 600, 2), np.arange(1, 600, 2))
    assert len(left) == n_survivors
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = shared / (shared + 2 * own)
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.std() < 1.2 * math.sqrt(
        similarity * (1 - similarity) / signatures.shape[1]
    )
