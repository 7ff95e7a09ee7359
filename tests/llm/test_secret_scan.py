"""Tests for secret scanning, including accuracy on held-out findings. All credentials are synthetic."""

import random
import re
import string
import zlib
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit

from idweave.llm.secret_scan import (
    CONTEXT_BUCKETS,
    SecretFilter,
    common_words,
    find_candidates,
    scan_secrets,
    train_filter,
)
from idweave.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
WORDS = "apple river stone cloud table green window paper".split()


def generate_labelled_findings(seed, n_rows):
    """Yield (doc_id, text, path) rows that cycle through one secret and five kinds of false positive.

    Each false positive differs from the secret in one feature: context, length, character set, dictionary words or path.
    """
    rng = random.Random(seed)

    def generate_string(length, alphabet=string.ascii_lowercase):
        return "".join(rng.choices(alphabet, k=length))

    for doc_id in range(n_rows):
        path, line = [
            ("app/settings", f"password = {generate_string(20)}"),
            ("app/settings", f"checksum = {generate_string(20)}"),
            ("app/settings", f"password = {generate_string(6)}"),
            ("app/settings", f"password = {generate_string(20, string.digits)}"),
            ("app/settings", f"password = {''.join(rng.sample(WORDS, 4))}"),
            ("app/fixtures", f"password = {generate_string(20)}"),
        ][doc_id % 6]
        yield doc_id, f"{generate_text(rng, 20)} {line} {generate_text(rng, 20)}", path


def expected_candidates(text):
    """Scan the text sequentially and yield the (start, end) span of each assigned value and long token."""
    pos, token_chars = 0, set(string.ascii_letters + string.digits + "_+/-")
    while pos < len(text):
        assignment_match = re.compile(
            r"""[:=][ \t]{0,3}["']?((?!//)[^\s"'`,;=]{6,})""", re.ASCII
        ).match(text, pos)
        end = next(
            (i for i in range(pos, len(text)) if text[i] not in token_chars), len(text)
        )
        is_long_token = end - pos >= 16 and text[pos - 1 : pos] not in token_chars
        if assignment_match or (
            is_long_token and re.search("[A-Z0-9]", text[pos + 1 : end])
        ):
            start, pos = assignment_match.span(1) if assignment_match else (pos, end)
            yield start, pos
        else:
            pos += 1


def expected_features(path, before, value, after):
    def get_char_class(char):
        classes = string.ascii_lowercase, string.ascii_uppercase, string.digits, char
        return next(index for index, members in enumerate(classes) if char in members)

    def tokenize(text):
        return re.findall("[A-Z]?[a-zé]+|[A-Z]+|[:=]", text)

    lower_value = value.lower()
    word_matches = (
        (i, word)
        for i in range(len(value))
        for word in WORDS
        if lower_value.startswith(word, i)
    )
    counts = [
        len({i + offset for i, word in word_matches for offset in range(len(word))})
    ]
    counts += [
        list(pairwise(map(get_char_class, value))).count(transition)
        for transition in product(range(4), repeat=2)
    ]
    for alphabet in ("bcdfghjklmnpqrstvwxz", string.hexdigits):
        counts.append(
            sum(
                char in alphabet and next_char in alphabet
                for char, next_char in pairwise(lower_value)
            )
        )
    counts.append(sum(char == next_char for char, next_char in pairwise(value)))
    context = {
        "path": tokenize(path),
        "before": tokenize(before.split("\n")[-1])[-3:],
        "after": tokenize(after.split("\n")[0])[:2],
    }
    hashes = (
        zlib.crc32(f"{field} {token.lower()}".encode())
        for field, tokens in context.items()
        for token in tokens
    )
    buckets = {hash_value % CONTEXT_BUCKETS for hash_value in hashes}
    return [
        len(value),
        *(n / len(value) for n in counts),
        *(float(i in buckets) for i in range(CONTEXT_BUCKETS)),
    ]


def create_documents_with_source(spark, rows):
    return create_small_table(spark, rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def labelled(spark):
    findings_df = find_candidates(
        create_documents_with_source(spark, generate_labelled_findings(1, 900))
    ).withColumn("is_secret", col("doc_id") % 6 == 0)
    null_cases_df = create_small_table(
        spark,
        [(None, None, None, None, False)] * 2 + [("a", "b", "c", "d", None)],
        FINDINGS_SCHEMA,
    )
    return findings_df.unionByName(null_cases_df, allowMissingColumns=True)


@pytest.fixture(scope="module")
def secret_filter(labelled):
    return train_filter(labelled, [*WORDS, "it's"], max_findings=800)


def test_filter_rejects_every_kind_of_false_positive(spark, secret_filter):
    findings_df = scan_secrets(
        create_documents_with_source(spark, generate_labelled_findings(2, 600)),
        secret_filter,
    )
    predictions = dict(findings_df.select("doc_id", "is_secret").collect())
    assert len(predictions) == 600
    assert (
        sum(is_secret != (doc_id % 6 == 0) for doc_id, is_secret in predictions.items())
        <= 3
    )


def test_random_forest_is_independent_of_partitioning(labelled, secret_filter):
    retrained_filter = train_filter(
        labelled.repartition(7), [*WORDS, "it's"], max_findings=800
    )
    assert (
        retrained_filter.forest.toDebugString.splitlines()[1:]
        == secret_filter.forest.toDebugString.splitlines()[1:]
    )


def test_find_candidates_returns_values_spans_and_context(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    values = ["hunter22", "0123abcd4567", "MADEUP0000TOKEN00000", private_key]
    text = "😀 pwd={} é token: '{}' an {} incomprehensibilities a=b https://example.com\n{} end".format(
        *values
    )
    candidates = find_candidates(
        create_documents_with_source(spark, [(1, text, None)])
    ).collect()
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == values
    )
    assert (candidates[0].path, candidates[0].before, candidates[-1].after) == (
        "",
        "😀 pwd=",
        " end",
    )


def test_length_coverage_and_context_features(spark):
    findings_df = create_small_table(
        spark,
        [("src/test", "far\ndbPassword = ", "RiverStone42xappl", " next", True)],
        FINDINGS_SCHEMA,
    )
    features = (
        SecretFilter(tuple(WORDS))
        .with_features(findings_df)
        .first()
        .features.toArray()
        .tolist()
    )
    context_tokens = (b"path test", b"before password", b"before far", b"after next")
    context_features = [
        features[-CONTEXT_BUCKETS:][zlib.crc32(token) % CONTEXT_BUCKETS]
        for token in context_tokens
    ]
    assert features[:3] == [17, 10 / 17, 10 / 17] and context_features == [1, 1, 0, 1]


def test_candidates_and_features_match_reference_on_fuzzed_text(spark):
    rng = random.Random(4)
    fragments = [
        *"==::  \t\n\"',;/_-é😀",
        "//",
        "River",
        "stone",
        "apple",
        "KEY",
        "00ff",
        "qzkvjwxh",
        "dbPassword",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(400)]
    candidates_df = find_candidates(
        create_documents_with_source(
            spark, [(i, text, "src/testData") for i, text in enumerate(texts)]
        )
    )
    rows = SecretFilter(tuple(WORDS)).with_features(candidates_df).collect()
    expected_spans = [
        (i, *span) for i, text in enumerate(texts) for span in expected_candidates(text)
    ]
    assert (
        len(expected_spans) > 400
        and sorted((row.doc_id, row.start, row.end) for row in rows) == expected_spans
    )
    for row in rows:
        text, start, end = texts[row.doc_id], row.start, row.end
        expected = expected_features(
            "src/testData",
            text[max(0, start - 40) : start],
            text[start:end],
            text[end : end + 40],
        )
        assert row.features.toArray().tolist() == expected


def test_score_equal_to_threshold_is_classified_as_secret(spark):
    assert scan_secrets(
        create_documents_with_source(spark, generate_labelled_findings(3, 1)),
        SecretFilter(()),
        threshold=1.0,
    ).first()[-2:] == (1.0, True)


def test_scans_edge_case_rows_and_long_texts_without_truncation(spark, secret_filter):
    line = "password = qzkvjwxhtplmbrgfdnsc"
    rows = [
        *EDGE_CASE_ROWS,
        (None, line),
        (20, line),
        (20, line),
        (21, "é " * 200_000 + line),
    ]
    rows.append((22, "checksum = " + "a1" * 50_000))
    documents_df = create_documents_df(spark, rows, clashing=True).withColumn(
        "path", lit("fixtures")
    )
    findings_df = scan_secrets(
        documents_df, secret_filter, path=lit("app/settings")
    ).select("doc_id", "start", "is_secret")
    assert sort_rows(findings_df) == [(20, 11, True)] * 2 + [
        (21, 400_011, True),
        (22, 11, False),
        (None, 11, True),
    ]


def test_handles_empty_inputs(spark, secret_filter):
    assert (
        scan_secrets(create_documents_with_source(spark, []), secret_filter).count()
        == 0
        and common_words(create_documents_with_source(spark, [])) == []
    )
    unfiltered_df = scan_secrets(
        create_documents_with_source(spark, generate_labelled_findings(3, 6)),
        train_filter(create_small_table(spark, [], FINDINGS_SCHEMA)),
    )
    assert [row.is_secret for row in unfiltered_df.collect()] == [True] * 6


def test_common_words_uses_document_frequency(spark):
    rows = [
        (1, "A rare rare rare tie word."),
        (2, "A word, also tie of"),
        (3, None),
        (4, "A word here"),
    ]
    assert common_words(create_documents_df(spark, rows)) == ["word", "tie"]
    assert common_words(create_documents_df(spark, rows), min_share=3 / 8) == ["word"]
