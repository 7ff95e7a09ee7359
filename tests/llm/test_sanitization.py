"""Test sanitization against reference regexes and counts in Python. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from idweave import runtime
from idweave.llm import sanitization
from idweave.llm.corpus import read_documents
from idweave.llm.identifiers import DETECTORS, Detector, identifier_spans
from idweave.llm.jobs import pii_spans
from idweave.llm.sanitization import Policy, find_revealing_terms, sanitize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    generate_words,
)

REPEATED_EVIDENCE_POLICY = Policy(max_disclosure=0.9, min_texts=3)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def corpus():
    """Return test rows in which Quillfeather, Marlowe and Oz co-occur with only one email address.

    Marlowe shares a prefix with the common word "market".
    """
    texts = [
        f"Write to Quillfeather Marlowe of Oz at Q@example.com on day {i}"
        for i in range(3)
    ]
    texts += [
        "Write to Quillfeather Marlowe of Oz at q@example.com by way of Harbourside"
    ] * 2
    texts += [f"Harbourside {i} q@example.com" for i in range(2)] + [
        "Harbourside is quiet"
    ]
    texts += ["Zanzibar 192.0.2.1"] * 5
    texts += [
        f"Write to the market of example com at noon on day {i % 3} by way of q"
        for i in range(200)
    ]
    return list(enumerate(texts))


def test_identifier_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        *"@..--+  _()\né😀a0159",
        "a@b.c",
        "256",
        "007",
        "192.0.2.1",
        "+1 (555) 010",
        "0" * 14,
    ]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    rows = (
        create_documents_df(spark, enumerate(texts))
        .select("text", identifier_spans(col("text")))
        .collect()
    )
    assert {span.kind for _, spans in rows for span in spans} == set(REFERENCE_RULES)
    for text, spans in rows:
        assert [(span.kind, span.start, span.end) for span in spans] == brute_force(
            text
        )


def test_disclosure_is_pmi_normalized_by_entity_information_content(spark):
    actual = dict(
        find_revealing_terms(
            create_documents_df(spark, corpus()), REPEATED_EVIDENCE_POLICY
        ).collect()
    )
    n = len(corpus())
    partial_disclosure = math.log((4 / n) / (7 / n * 5 / n)) / -math.log(7 / n)
    expected = dict.fromkeys(["quillfeather", "marlowe", "oz"], 1) | dict.fromkeys(
        ["harbourside", "har*"], partial_disclosure
    )
    assert actual == pytest.approx(
        expected | {"qui*": 1 + math.log(5 / 6) / math.log(n / 7)}
    )


@pytest.mark.parametrize("broadcast_limit", [0, runtime.BROADCAST_LIMIT_BYTES])
def test_revealing_terms_are_generalized_or_redacted_in_all_documents(
    spark, tune, monkeypatch, broadcast_limit
):
    tune(rows_per_task=2)
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    sanitized_df = sanitize(
        create_documents_df(spark, corpus()), REPEATED_EVIDENCE_POLICY
    )
    result = dict(sanitized_df.select("doc_id", "sanitized").collect())
    assert result[0] == "Write to [REMOVED] mar* of [REMOVED] at [EMAIL] on day 0"
    assert result[7] == "[REMOVED] is [REMOVED]"
    assert result[8] == "Zanzibar [IP]"
    assert all(result[doc_id] == text for doc_id, text in corpus()[13:])


def test_partial_broadcast_of_common_terms_does_not_change_result(spark, monkeypatch):
    documents_df = create_documents_df(spark, corpus())
    revealing_terms_df = runtime.checkpoint(find_revealing_terms(documents_df))
    expected = sort_rows(sanitize(documents_df, revealing=revealing_terms_df))
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(sanitization, "_MAX_COMMON_TERMS", 30)
    assert sort_rows(sanitize(documents_df, revealing=revealing_terms_df)) == expected


def test_default_policy_redacts_entity_specific_terms_and_preserves_clean_texts(spark):
    result = dict(
        sanitize(create_documents_df(spark, corpus()))
        .select("doc_id", "sanitized")
        .collect()
    )
    assert result[0] == "Write to qui* mar* of [REMOVED] at [EMAIL] on day 0"
    assert result[8] == "[REMOVED] [IP]"
    assert result[7] == "har* is quiet"
    assert all(result[doc_id] == text for doc_id, text in corpus()[13:])


def test_disclosure_matches_reference_on_random_corpus(spark):
    rng = random.Random(2)
    texts = [
        (generate_words(rng, 6), rng.choice([0, 0, 0, *range(12)])) for _ in range(400)
    ]
    rows = [
        (i, " ".join([*words, f"#{entity}" if entity else ""]))
        for i, (words, entity) in enumerate(texts)
    ]
    term_counts = Counter(word for words, _ in texts for word in set(words))
    entity_counts = Counter(entity for _, entity in texts)
    cooccurrence_counts = Counter(
        (entity, word) for words, entity in texts for word in set(words) if entity
    )
    expected = {}
    for (entity, word), n in cooccurrence_counts.items():
        disclosure = math.log(
            400 * n / entity_counts[entity] / term_counts[word]
        ) / math.log(400 / entity_counts[entity])
        if disclosure >= 0.3:
            expected[word] = max(disclosure, expected.get(word, 0))
    terms_df = find_revealing_terms(
        create_documents_df(spark, rows),
        Policy([Detector("case", "#[0-9]+")], max_disclosure=0.3),
    )
    assert dict(terms_df.filter("term RLIKE '^[a-z]+$'").collect()) == pytest.approx(
        expected
    )


def test_injected_names_are_redacted_across_documents_with_few_false_positives(spark):
    rng = random.Random(3)

    def generate_sentences():
        return " ".join(f"{generate_text(rng, 10).capitalize()}." for _ in range(3))

    names = [f"Mo{''.join(rng.choices('cdfgjpqwxy', k=8))}" for _ in range(100)]
    contact_texts = [
        f"{generate_sentences()} Write to {name} at n{i}@example.com"
        for i, name in enumerate(names)
    ]
    mention_texts = [
        f"{name} had scurvy. {generate_sentences()}"
        for name in names
        for _ in range(rng.randint(1, 4))
    ]
    texts = [
        *contact_texts,
        *mention_texts,
        *(generate_sentences() for _ in range(4700)),
    ]
    result = dict(
        sanitize(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "sanitized")
        .collect()
    )
    assert not any(name in " ".join(result.values()) for name in names)
    assert (
        sum(result[i] != texts[i] for i in range(len(texts) - 4700, len(texts)))
        < 4700 / 100
    )


def test_cooccurrence_counts_only_whole_words_within_window(spark):
    texts = [f"{i} outside near Scurvy close beyond" for i in range(3)] + ["other"] * 50
    policy = Policy(
        [*DETECTORS, Detector("diagnosis", "(?i)scurvy")],
        window=8,
        broader=lambda word: lit("word"),
    )
    [row] = (
        sanitize(create_documents_df(spark, enumerate(texts)), policy)
        .filter("doc_id = 0")
        .collect()
    )
    assert row.sanitized == "0 outside word [DIAGNOSIS] word beyond"


def test_handles_edge_cases_overlapping_spans_and_pathological_regex_inputs(spark):
    cases = {
        "x@192.0.2.1 😀 +4111 1111 1111 116!": "[EMAIL][IP] 😀 [PHONE][CARD]!",
        "@ " + "a" * 300_000: "@ " + "a" * 300_000,
        "a@b" + ".c" * 100_000: "[EMAIL]",
        "+" + "1 " * 100_000 + "2" * 200_000: "+" + "1 " * 100_000 + "2" * 200_000,
        "é a@b.c " * 20_000: "[REMOVED] [EMAIL] " * 20_000,
    }
    rows = [*EDGE_CASE_ROWS, *enumerate(cases, start=100)]
    result_df = sanitize(create_documents_df(spark, rows, clashing=True)).select(
        "doc_id", "sanitized"
    )
    assert sort_rows(result_df) == sort_rows(
        (doc_id, cases.get(text, text or "")) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitize(create_documents_df(spark, [])).count() == 0


def test_pii_spans_match_reference_on_sample_corpus(spark, sample_dir):
    texts = dict(read_documents(spark, sample_dir).select("doc_id", "text").collect())
    result = pii_spans(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        expected = brute_force(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialized_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in REFERENCE_RULES
        )
