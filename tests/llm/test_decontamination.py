"""Test decontamination on injected leaks, and its BM25 index against exhaustive scoring. All items are synthetic."""

import math
import random

import numpy as np
import pytest

from idweave.llm.bm25 import BlockMaxIndex, build_weighted_postings
from idweave.llm.corpus import read_corpus_table
from idweave.llm.decontamination import (
    LeakRule,
    drop_leaks,
    find_leaks,
    split_questions_and_answers,
)
from idweave.llm.jobs import benchmark_leaks
from idweave.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)


def brute_force(texts, items):
    """Yield ``(doc_id, item_id)`` for each leak by comparing every text with every item, without an index."""

    def get_ngrams(words, size=4):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    def get_covered_positions(words, reference_ngrams, size=4):
        return {
            i + j
            for i, ngram in enumerate(get_ngrams(words, size))
            if ngram in reference_ngrams
            for j in range(size)
        }

    tokenized_items = {
        item_id: (question.split(), answer.split())
        for item_id, question, answer in items
    }
    for item_id, (question, answer) in tokenized_items.items():
        words = question + answer
        boilerplate = get_covered_positions(
            words,
            {
                ngram
                for q, a in tokenized_items.values()
                if q + a != words
                for ngram in get_ngrams(q + a)
            },
        )
        parts = set(range(len(question))), set(range(len(question), len(words)))
        for doc_id, text in texts:
            doc_ngrams = set(get_ngrams(text.split()))
            covered = get_covered_positions(question, doc_ngrams) | {
                len(question) + i for i in get_covered_positions(answer, doc_ngrams)
            }
            covers_both_parts = all(
                2 * len(covered & (part - boilerplate or part))
                >= len(part - boilerplate or part)
                for part in parts
            )
            distinctive_parts = [
                part - boilerplate for part in (*parts, set(range(len(words))))
            ]
            if (covers_both_parts and len(covered) >= 8) or any(
                len(covered & part) >= max(8, len(part) / 2)
                for part in distinctive_parts
            ):
                yield doc_id, item_id


def create_items_df(spark, rows):
    return create_small_table(
        spark, rows, "item_id long, question string, answer string"
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.9])
def test_index_search_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(1)
    term_probabilities = 0.9 / np.arange(1, 81) ** 0.6
    impacts = rng.random((150, 80)) * (rng.random((150, 80)) < term_probabilities) / 4
    query_term_matrix = rng.random((600, 80)) < term_probabilities
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms], block_size)
    hits = sorted(index.search(*np.nonzero(query_term_matrix), threshold))
    scores = query_term_matrix @ impacts.T
    assert (
        hits
        and [[query, entry] for query, entry, _ in hits]
        == np.argwhere(scores >= threshold).tolist()
    )
    assert np.allclose([score for _, _, score in hits], scores[scores >= threshold])


def test_impacts_are_normalized_bm25_weights(spark):
    entries_df = create_small_table(
        spark, [(0, ["a", "a", "b"]), (1, ["a"])], "entry long, words array<string>"
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    a = math.log(1 + 0.5 / 2.5) * 2 * 2.2 / (2 + length_norm)
    b = math.log(1 + 1.5 / 1.5) * 2.2 / (1 + length_norm)
    impacts = {
        (entry, term): impact
        for entry, term, impact in build_weighted_postings(entries_df).collect()
    }
    assert impacts == pytest.approx(
        {(0, "a"): a / (a + b), (0, "b"): b / (a + b), (1, "a"): 1.0}
    )


def test_finds_injected_leaks_with_single_or_sharded_index(spark):
    rng = random.Random(2)
    items = [(i, generate_text(rng, 30), generate_text(rng, 12)) for i in range(40)]
    items += [
        (40, generate_text(rng, 500), "yes"),
        (41, "Which quokka jumps farthest", None),
    ]

    def pad_text(text, n_prefix_words=100):
        return f"{generate_text(rng, n_prefix_words)} {text} {generate_text(rng, 100)}"

    words = [f"{question} {answer or ''}".split() for _, question, answer in items]
    contaminated_texts = {
        0: pad_text(" ".join(words[0]), n_prefix_words=30_000),
        1: pad_text(",\n".join(words[1]).upper()),
        2: pad_text(
            " ".join(
                "edited" if i % 7 == 6 else word for i, word in enumerate(words[2])
            )
        ),
        3: pad_text(items[3][1]),
        4: items[4][2],
        40: pad_text(" ".join(words[40])),
        41: pad_text("“which quokka—jumps farthest?”"),
    }
    shifted_rows = [
        (200 + offset, pad_text(" ".join(words[5]), n_prefix_words=offset))
        for offset in range(130)
    ]
    clean_texts = [
        pad_text(" ".join(sorted(words[6]))),
        pad_text(" ".join(words[7][:6])),
        pad_text("which quokka jumps"),
        pad_text(""),
    ]
    documents_df = create_documents_df(
        spark,
        [
            *contaminated_texts.items(),
            *shifted_rows,
            *enumerate(clean_texts, start=100),
        ],
    )

    leaks = find_leaks(documents_df, create_items_df(spark, items)).collect()
    expected = [(i, i) for i in contaminated_texts] + [(i, 5) for i, _ in shifted_rows]
    assert sorted((row.doc_id, row.item_id) for row in leaks) == expected
    overlaps = {row.doc_id: (row.question_overlap, row.answer_overlap) for row in leaks}
    assert [overlaps[i] for i in (0, 3, 4, 40, 41)] == [
        (1, 1),
        (1, 0),
        (0, 1),
        (1, 1),
        (1, None),
    ]
    assert sort_rows(
        find_leaks(documents_df, create_items_df(spark, items), max_index_bytes=5000)
    ) == sort_rows(leaks)


def test_shared_instruction_alone_is_not_a_leak(spark):
    instruction = "Choose the best answer from the options given below."
    items = [
        (1, "Which quokka jumps the farthest of all on Sundays?", instruction),
        (2, "Why is brass?", instruction),
    ]
    texts = [
        f"Where do you park your car? {instruction}",
        f"Why is brass? {instruction}",
        items[0][1],
        "Why is brass?",
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, enumerate(texts)), create_items_df(spark, items)
    )
    assert sort_rows(leaks_df.select("doc_id", "item_id")) == [(1, 2), (2, 1)]


def test_matches_brute_force_for_excerpts_of_varying_length(spark):
    rng = random.Random(3)
    shared_prefix = generate_text(rng, 10)
    shared_answer = generate_text(rng, 9)
    items = [(i, generate_text(rng, 20), generate_text(rng, 16)) for i in range(6)]
    items += [
        (i, f"{shared_prefix} {generate_text(rng, 12)}", shared_answer)
        for i in range(6, 10)
    ]
    items += [(10, items[0][1], items[1][2]), (11, *items[2][1:])]

    def generate_text_with_excerpt():
        words = " ".join(rng.choice(items)[1:]).split()
        start, end = sorted(rng.choices(range(-8, len(words) + 8), k=2))
        return " ".join(
            [generate_text(rng, 150), *words[max(0, start) : max(0, end)], "end"]
        )

    texts = [(doc_id, generate_text_with_excerpt()) for doc_id in range(600)]
    texts += [
        (600 + n_words, " ".join(items[3][1].split()[:n_words])) for n_words in (9, 10)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_items_df(spark, items),
        LeakRule(min_score=0.2),
    )
    expected = sorted(brute_force(texts, items))
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == expected
    assert (
        200 < len(expected) < 600 and (610, 3) in expected and (609, 3) not in expected
    )


def test_handles_edge_case_documents_and_items(spark):
    items = [(1, "Twice the", "same row")] * 2 + [
        (None, None, "no ID at all"),
        (2, "one", ""),
        (3, None, None),
    ]
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    leaks_df = find_leaks(documents_df, create_items_df(spark, items)).select(
        "doc_id", "item_id"
    )
    assert sort_rows(leaks_df) == [(5, 1), (5, 1), (None, None), (None, None)]
    decontaminated_df = drop_leaks(documents_df, create_items_df(spark, items))
    assert decontaminated_df.columns == documents_df.columns
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (5, None)]
    assert sort_rows(decontaminated_df.select("doc_id", "text")) == sort_rows(
        clean_rows
    )


def test_handles_empty_inputs(spark):
    assert drop_leaks(
        create_documents_df(spark, EDGE_CASE_ROWS), create_items_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_items_df(spark, [(1, "a b c d e", "f")]),
        ).count()
        == 0
    )


def test_split_uses_last_sentence_as_answer(spark):
    texts = ["Why? And how? Thus. ", "Just one sentence.", "Pick one\n(B) this", None]
    split_df = split_questions_and_answers(
        create_small_table(spark, enumerate(texts), "item_id long, text string")
    )
    expected = [
        ("Why? And how? ", "Thus. "),
        (texts[1], ""),
        ("Pick one\n", "(B) this"),
        ("", ""),
    ]
    assert [row[1:] for row in sort_rows(split_df)] == expected


def test_sample_corpus_leaks_match_verbatim_quotes(spark, sample_dir):
    items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    quoted_item_ids = {
        document.doc_id: [item.item_id for item in items if item.text in document.text]
        for document in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    result = benchmark_leaks(spark, sample_dir).collect()
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in result
    } == quoted_item_ids
    assert (
        sum(row.contaminated for row in result)
        == sum(map(bool, quoted_item_ids.values()))
        > 0
    )
