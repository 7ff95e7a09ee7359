"""Tests for the toxicity model, including accuracy on held-out texts. The insults are synthetic test data."""

import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from idweave.llm.corpus import read_corpus_table
from idweave.llm.jobs import is_held_out, toxicity_scores
from idweave.llm.subwords import Minibatch, SubwordClassifier, Subwords
from idweave.llm.toxicity import (
    drop_toxic,
    toxicity_measures,
    toxicity_score,
    train_toxicity,
)
from idweave.runtime import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    generate_words,
)

INSULTS = ("dimwitted", "gudgeon", "popinjay")


def generate_toxic_text(rng, insults):
    words = generate_words(rng, 60) + rng.choices(insults, k=3)
    return " ".join(rng.sample(words, len(words)))


def plain_bag(text):
    """Return the relative subword frequency per hash bucket, using a character-by-character reference implementation."""
    multiplier, hashes = 0x9E3779B97F4A7C15, []

    def hash_ngram(ngram):
        hash_value = 0
        for char in ngram:
            hash_value = (
                (hash_value ^ hash_value >> 29 ^ ord(char)) * multiplier % 2**64
            )
        return hash_value

    for word in (f"<{word}>" for word in re.findall(r"[^\W_]+", text.lower())):
        hashes_by_length = {
            n: [hash_ngram(word[i : i + n]) for i in range(len(word) - n + 1)]
            for n in range(3, 7)
        }
        word_hash = (
            (
                1
                + sum(
                    ngram_hash ^ ngram_hash >> 29 for ngram_hash in hashes_by_length[3]
                )
            )
            * multiplier
            % 2**64
        )
        hashes += [
            word_hash,
            *(
                ngram_hash
                for ngram_hashes in hashes_by_length.values()
                for ngram_hash in ngram_hashes
            ),
        ]
    return {
        bucket: n / len(hashes)
        for bucket, n in Counter(hash_value >> 42 for hash_value in hashes).items()
    }


def create_labels_df(spark, rows):
    return create_small_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (
            100 + i,
            generate_text(rng, 60) if i % 5 else generate_toxic_text(rng, INSULTS),
        )
        for i in range(400)
    ]
    labels = [(100 + i, int(i % 5 == 0)) for i in range(400)]
    labels += [(1, 0), (5, 0), (5, 0), (6, 0), (8, 0), (7, None), (None, 1)]
    return create_documents_df(
        spark, rows + EDGE_CASE_ROWS, clashing=True
    ), create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training, max_per_class=200)


def test_detects_unseen_misspellings_without_false_positives(model):
    rng = random.Random(2)
    misspelled_texts = [
        generate_toxic_text(rng, ("DIMWITTTED", "gudgeonn", "poppinjay"))
        for _ in range(100)
    ]
    assert model.scores(pa.array(misspelled_texts)).min() >= 0.3
    assert (
        model.scores(pa.array([generate_text(rng, 60) for _ in range(300)])).max() < 0.3
    )


def test_score_is_softmax_of_mean_embedding_logits(model):
    texts = pa.array(["You gudgeon, you", "a", "", "Ünï 日本語"])
    rows, buckets, frequencies = model.subwords.bags(texts)
    embeddings = dict(zip(model.buckets, model.embeddings))
    mean_embeddings = np.zeros((len(texts), len(model.output)))
    for row, bucket, frequency in zip(rows, buckets, frequencies):
        mean_embeddings[row] += frequency * embeddings.get(bucket, 0)
    logits = mean_embeddings @ model.output + model.bias
    assert model.scores(texts) == pytest.approx(
        np.exp(logits[:, 1] - np.logaddexp(*logits.T)), abs=1e-5
    )


def test_subword_bags_and_gradients_match_reference():
    texts = ["You gudgeon, you", "a", "", "Ünï 日本語 you"]
    rng = np.random.default_rng(1)
    batch = Minibatch(pa.array(texts), np.array([1, 0, 0, 1]), np.array([1, 2, 3, 0.5]))
    bags = [*map(plain_bag, texts)]
    actual = {
        (row, bucket): frequency
        for row, bucket, frequency in zip(*Subwords().bags(batch.texts))
    }
    assert actual == pytest.approx(
        {(row, bucket): bag[bucket] for row, bag in enumerate(bags) for bucket in bag}
    )

    buckets = np.array(sorted(set().union(*bags)))
    frequencies = np.array([[bag.get(bucket, 0) for bucket in buckets] for bag in bags])
    initial_params = (
        rng.normal(size=shape) for shape in ((len(buckets), 3), (3, 2), 2)
    )
    classifier = SubwordClassifier(Subwords(), buckets, *initial_params)

    def compute_loss(name, index, delta):
        perturbed = replace(classifier, **{name: getattr(classifier, name).copy()})
        getattr(perturbed, name)[index] += delta
        logits = frequencies @ perturbed.embeddings @ perturbed.output + perturbed.bias
        return batch.weights @ (
            np.logaddexp(*logits.T) - logits[range(len(texts)), batch.labels]
        )

    gradients = classifier.gradients(batch)
    assert gradients.loss == pytest.approx(compute_loss("bias", 0, 0))
    gradients = gradients._replace(
        embeddings=gradients.embeddings[np.argsort(gradients.rows)]
    )
    for name in ("embeddings", "output", "bias"):
        indices = np.ndindex(getattr(classifier, name).shape)
        finite_differences = [
            (compute_loss(name, index, 1e-5) - compute_loss(name, index, -1e-5)) / 2e-5
            for index in indices
        ]
        assert getattr(gradients, name).ravel() == pytest.approx(
            finite_differences, abs=1e-7
        )


def test_training_covers_all_subwords_and_resolves_label_conflicts_as_toxic(spark):
    rng = random.Random(3)
    rows = [
        (i, generate_text(rng, 60) if i % 3 else generate_toxic_text(rng, INSULTS))
        for i in range(150)
    ]
    labels = [(i, 0) for i in range(150)] + [(i, 1) for i in range(0, 150, 3)]
    trained_model = train_toxicity(
        create_documents_df(spark, rows), create_labels_df(spark, labels)
    )
    assert trained_model.buckets.tolist() == sorted(
        {bucket for _, text in rows for bucket in plain_bag(text)}
    )
    assert trained_model.embeddings.any(axis=1).all()
    assert (
        trained_model.scores(pa.array([text for _, text in rows])) >= 0.3
    ).tolist() == [i % 3 == 0 for i in range(150)]


def test_window_score_detects_toxic_passage_missed_by_document_score(spark, model):
    rng = random.Random(4)
    clean_text = generate_text(rng, 5000)
    toxic_passage = " ".join(generate_toxic_text(rng, INSULTS) for _ in range(3))
    rows = enumerate(
        [f"{clean_text} {toxic_passage} {clean_text}", clean_text, toxic_passage, None]
    )
    scored_rows = (
        create_documents_df(spark, rows)
        .orderBy("doc_id")
        .select(toxicity_measures(spark, model))
        .collect()
    )
    mixed_doc, clean_doc, short_doc, null_doc = (
        measures for (measures,) in scored_rows
    )
    assert max(mixed_doc.score, clean_doc.window_score) < 0.3 <= mixed_doc.window_score
    assert [short_doc.window_score, null_doc.window_score] == pytest.approx(
        [short_doc.score, null_doc.score], abs=1e-6
    )


def test_score_equal_to_threshold_is_classified_as_toxic(spark, model):
    documents_df, [score] = create_documents_df(
        spark, [(1, "bake limo")]
    ), model.scores(pa.array(["bake limo"]))
    assert [
        drop_toxic(documents_df, model, float(threshold)).count()
        for threshold in (score, np.nextafter(score, 1))
    ] == [0, 1]


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_toxicity(
        *(df.repartition(5) for df in training), max_per_class=200
    )
    assert np.array_equal(retrained_model.buckets, model.buckets) and np.array_equal(
        retrained_model.embeddings, model.embeddings
    )


def test_retains_edge_case_rows_and_scores_long_texts_without_truncation(spark, model):
    documents_df = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (50, "bake limo " * 50_000 + "gudgeon " * 5000)],
        clashing=True,
    )
    filtered_df = drop_toxic(documents_df, model, 0.3)
    assert filtered_df.columns == documents_df.columns
    assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(EDGE_CASE_ROWS)


def test_model_without_training_labels_predicts_non_toxic(spark):
    untrained_model = train_toxicity(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        create_documents_df(spark, EDGE_CASE_ROWS)
        .select(F.max(toxicity_score(spark, untrained_model)))
        .first()[0]
        < 0.01
    )
    assert drop_toxic(create_documents_df(spark, []), untrained_model, 0.3).count() == 0


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    scores = toxicity_scores(spark, sample_dir).collect()
    ground_truth = dict(labels_df.select("doc_id", "toxic").collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    held_out_rows = [
        row for row in scores if row.held_out and row.doc_id in ground_truth
    ]
    assert (
        np.mean([row.predicted == ground_truth[row.doc_id] for row in held_out_rows])
        > 0.93
    )

    flipped_labels_df = labels_df.withColumn(
        "toxic", when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sort_rows(toxicity_scores(spark, str(tmp_path))) == sort_rows(scores)
