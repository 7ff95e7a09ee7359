"""Test the grouped prefix join against an all-pairs comparison. All texts except the sample corpus are synthetic."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from idweave import runtime
from idweave.llm import jaccard_join as module
from idweave.llm.corpus import read_documents
from idweave.llm.jaccard_join import Jaccard, jaccard_join, jaccard_links
from idweave.llm.jobs import similar_documents
from tests.brute_force import groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_words,
)
from tests.llm.test_near_dedup import generate_near_duplicate_clusters, get_shingles


def brute_force(rows, shingle_size, threshold_pct):
    """Yield the document ID, shingle count, connected component ID and link count for each row."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]

    def is_similar(left, right):
        passes_size_filter = (
            0
            < threshold_pct * max(len(left), len(right))
            <= 100 * min(len(left), len(right))
        )
        return passes_size_filter and 100 * len(left & right) >= threshold_pct * len(
            left | right
        )

    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    for row_index, members in groups(range(len(rows)), edges).items():
        component_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        yield rows[row_index][0], len(shingle_sets[row_index]), component_id, degrees[
            row_index
        ]


def expected_components(rows, shingle_size, threshold_pct):
    return sort_rows(row[:3] for row in brute_force(rows, shingle_size, threshold_pct))


def expected_links(rows, shingle_size, threshold_pct):
    def sort_nulls_last(ids):
        return sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))

    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    text_groups = [
        (sort_nulls_last(ids), shingles)
        for text, ids in ids_by_text.items()
        if (shingles := get_shingles(text, shingle_size))
    ]
    for (canonical_id, *duplicate_ids), shingles in text_groups:
        yield from (
            (canonical_id, dup_id, len(shingles), len(shingles), 1.0, True)
            for dup_id in duplicate_ids
            if dup_id != canonical_id
        )
    for (left_ids, left), (right_ids, right) in combinations(text_groups, 2):
        n_shared = len(left & right)
        n_union = len(left | right)
        if 100 * n_shared >= threshold_pct * n_union:
            yield *sort_nulls_last(
                [left_ids[0], right_ids[0]]
            ), n_shared, n_union, n_shared / n_union, False


def test_links_match_brute_force_for_edge_cases_and_dense_sets_with_hash_collisions(
    spark,
):
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.choices("abcdefghijkl", k=rng.randrange(9))))
        for i in range(20, 400)
    ]
    rows += [*EDGE_CASE_ROWS, (None, "one"), (6, "the SAME id"), (10, "NO id at all")]
    jaccard = Jaccard(
        1, 0.75, shingle_hash=lambda shingle: zlib.crc32(shingle) % 13 << 60
    )
    expected = list(expected_links(rows, 1, 75))
    assert {
        (4, None, 1, 1, 1.0, True),
        (6, 6, 3, 3, 1.0, False),
        (10, None, 4, 4, 1.0, False),
    } <= set(expected)
    assert any(link[4] == 0.75 for link in expected)
    result_df = jaccard_links(
        create_documents_df(spark, rows, clashing=True), jaccard, bin_bytes=600
    )
    assert sort_rows(result_df) == sort_rows(expected)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert sort_rows(similar_documents(spark, sample_dir)) == expected_components(
        rows, 4, 85
    )


def test_matches_brute_force_with_small_bins_and_tiles_and_broadcast_disabled(
    spark, tune, monkeypatch
):
    tune(
        rows_per_task=100,
        worth_tiling=300,
        smallest_tile=16,
        edges_at_a_time=50,
        max_tasks=8,
    )
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    result_df = jaccard_join(
        create_documents_df(spark, generate_near_duplicate_clusters()),
        Jaccard(2, 0.8),
        bin_bytes=8000,
    )
    assert sort_rows(result_df) == expected_components(
        generate_near_duplicate_clusters(), 2, 80
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_handles_small_dense_sets_with_frequent_hash_collisions(spark, count_links):
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices("abcdefghijklmnopqr", k=rng.randrange(14))))
        for i in range(500)
    ]
    jaccard = Jaccard(
        1, 0.7, shingle_hash=lambda shingle: zlib.crc32(shingle) % 13 << 60
    )
    result_df = jaccard_join(
        create_documents_df(spark, rows), jaccard, count_links, bin_bytes=600
    )
    assert sort_rows(result_df) == (
        sort_rows(brute_force(rows, 1, 70))
        if count_links
        else expected_components(rows, 1, 70)
    )


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    words = [f"w{i}" for i in range(24)]
    texts = [
        " ".join(words[:20]),
        "\t".join(words[:23]).upper(),
        " ".join(words[4:]),
        "ONE",
        "",
        "É",
        "é",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=20)]
    expected = list(brute_force(rows, 4, 85))
    assert {
        (21, 20, 20, 1),
        (22, 17, 22, 0),
        (23, 1, 4, 1),
        (24, 0, 24, 0),
        (26, 1, 26, 0),
    } <= set(expected)
    result_df = jaccard_join(
        create_documents_df(spark, rows, clashing=True),
        Jaccard(4, 0.85),
        count_links=True,
    )
    assert sort_rows(result_df) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).count() == 0
    assert jaccard_links(create_documents_df(spark, [])).count() == 0


def test_verifies_few_group_pairs_for_large_cluster(spark, monkeypatch):
    def verify_spy(pairs_df, *args, **kwargs):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args, **kwargs)

    original_verify = module._verified
    pair_counts = []
    monkeypatch.setattr(module, "_verified", verify_spy)
    page = " ".join(generate_words(random.Random(1), 80))
    result_df = jaccard_join(
        create_documents_df(spark, [(i, f"{page} visitor {i}") for i in range(5000)])
    )
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert 20 <= pair_counts[0] < 100 and pair_counts[1] == 0
