"""Toxicity scoring with a subword classifier, trained on a bounded sample and applied to each text in full.

Spark samples the documents and counts their subwords by class. The driver streams the sample one partition at a time
to fit the model, and holds a table whose size is bounded by the number of hash buckets. Only the model is broadcast.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, pmod

from idweave.functions.chance import random_bits
from idweave.llm.batches import rebatch_by_bytes
from idweave.llm.cluster import ship_library
from idweave.llm.corpus import to_valid_utf8
from idweave.llm.subwords import Minibatch, SubwordClassifier, Subwords, fit
from idweave.runtime import broadcast_if_small, checkpoint

# Each word expands to about twenty subwords, so subword bags are built from smaller batches than usual.
_BAG_BYTES = 256 << 10

# Each task emits partial counts for all its subwords, so more tasks would mostly increase shuffle size.
_SAMPLE_TASKS = 8

# Target minibatches per epoch and maximum batch size. An epoch has more minibatches if the size limit requires it.
_BATCHES_PER_EPOCH, _LARGEST_BATCH = 32, 128

# With a million buckets, some show a class association of about this many standard deviations by chance alone.
_CLASS_ASSOCIATION_NOISE = 5.0
_MIN_LEARNING_RATE_SCALE = 1e-4

WINDOW_WORDS = 200


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    min_steps: int = 128,
    subwords: Subwords = Subwords(),
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier on the documents (``doc_id``, ``text``) that ``labels`` marks as ``toxic`` 0 or 1.

    Samples at most ``max_per_class`` documents per class and reweights them to the true class proportions.
    There are no other limits: training uses every subword of the full texts and runs as many complete epochs as
    needed to reach ``min_steps`` steps. The text is the only input feature.

    Null ids and null labels are ignored. Duplicate ids and duplicate texts count once, as toxic if any label is toxic.
    With no labels at all, every text scores near 0.
    """
    ship_library(documents.sparkSession)
    labelled = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    labelled = checkpoint(
        labelled.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = checkpoint(
        _sample_training_texts(documents, labelled, max_per_class, seed)
    )
    n_labelled = _class_sizes(labelled)
    n_sampled = _class_sizes(sample)
    class_weights = n_labelled / n_sampled.clip(1)

    def iter_minibatches() -> Iterator[Minibatch]:
        batch_size = int(
            np.clip(n_sampled.sum() // _BATCHES_PER_EPOCH, 1, _LARGEST_BATCH)
        )
        n_epochs = -(
            -min_steps * batch_size // max(n_sampled.sum(), _BATCHES_PER_EPOCH)
        )
        rows = (
            row
            for _ in range(n_epochs)
            for row in sample.toLocalIterator(prefetchPartitions=True)
        )
        for texts, classes in (zip(*batch) for batch in batched(rows, batch_size)):
            yield Minibatch(
                pa.array(texts), np.array(classes), class_weights[list(classes)]
            )

    buckets, doc_freqs = _count_texts_by_bucket(sample, subwords)
    class_priors = (n_labelled + [1, 0.001]) / (n_labelled.sum() + 1)
    return fit(
        subwords,
        buckets,
        _learning_rate_scales(doc_freqs),
        class_priors,
        iter_minibatches(),
        seed=seed,
    )


def toxicity_measures(
    spark: SparkSession,
    model: SubwordClassifier,
    text: Column | str = "text",
    window_words: int = WINDOW_WORDS,
) -> Column:
    """Return a struct of ``score``, the probability that the full, untruncated text is toxic, and ``window_score``.

    The model averages over subwords, so non-toxic text around a toxic passage dilutes ``score``. ``window_score``
    avoids this by taking the maximum score of any ``window_words`` consecutive words. Null is scored as empty text.
    """
    ship_library(spark)
    scorer = spark.sparkContext.broadcast(model.scorer)

    @arrow_udf("score double, window_score double")
    def measure(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], 2 << 20)
        scores = np.hstack(
            [
                np.empty((2, 0)),
                *(
                    scorer.value.scores(batch["text"], window_words)
                    for batch in batches
                ),
            ]
        )
        return pa.StructArray.from_arrays(list(scores), ["score", "window_score"])

    return measure(to_valid_utf8(text))


def toxicity_score(
    spark: SparkSession, model: SubwordClassifier, text: Column | str = "text"
) -> Column:
    """Return the ``score`` field of ``toxicity_measures``."""
    return toxicity_measures(spark, model, text)["score"]


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all columns.

    A score equal to the threshold is toxic. Ids are ignored, so duplicate rows are all kept or all dropped.
    Empty input gives an empty result.
    """
    return documents.filter(toxicity_score(documents.sparkSession, model) < threshold)


def _class_sizes(df: DataFrame) -> np.ndarray:
    return np.array(
        df.select(count_if(col("toxic") == 0), count_if(col("toxic") == 1)).first()
    )


def _sample_training_texts(
    documents: DataFrame, labelled: DataFrame, max_per_class: int, seed: int
) -> DataFrame:
    """Sample distinct texts and their ``toxic`` labels in a seeded random order. Only sampled texts are shuffled."""
    random_order = random_bits(seed, "toxicity", "doc_id"), "doc_id"
    non_toxic, toxic = (
        labelled.filter(f"toxic = {label}").orderBy(*random_order).limit(max_per_class)
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(non_toxic.union(toxic), 2 * max_per_class)
    texts = documents.select("doc_id", to_valid_utf8("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduped_by_id = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    deduped_by_text = deduped_by_id.groupBy("text").agg(F.max("toxic").alias("toxic"))
    shuffle_key = random_bits(seed, "order", "text")
    partitioned = deduped_by_text.repartitionById(
        _SAMPLE_TASKS, pmod(shuffle_key, lit(_SAMPLE_TASKS)).cast("int")
    )
    return partitioned.sortWithinPartitions(shuffle_key, "text")


def _count_texts_by_bucket(
    sample: DataFrame, subwords: Subwords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash buckets that occur in the sample and their document frequencies per class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 1 << subwords.bucket_bits), np.int32)
        for batch in rebatch_by_bytes(batches, _BAG_BYTES):
            row_indices, buckets, _ = subwords.bags(batch["text"])
            flat_indices = (
                batch["toxic"].to_numpy()[row_indices] << subwords.bucket_bits | buckets
            )
            np.add.at(doc_freqs.reshape(-1), flat_indices, np.int32(1))
        seen = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": seen,
                "harmless": doc_freqs[0, seen],
                "toxic": doc_freqs[1, seen],
            }
        )

    by_bucket = sample.mapInArrow(
        count_partition, "bucket int, harmless int, toxic int"
    ).groupBy("bucket")
    totals = (
        by_bucket.agg(F.sum("harmless").cast("int"), F.sum("toxic").cast("int"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, *doc_freqs = (column.to_numpy() for column in totals.columns)
    return buckets.astype(np.int64), np.array(doc_freqs)


def _learning_rate_scales(doc_freqs: np.ndarray) -> np.ndarray:
    """Return each bucket's learning rate scale, which approaches 1 for a significant and strong class association.

    Subwords far outnumber examples. With a uniform learning rate, rare subwords would overfit to individual texts.
    """
    class_priors = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    # Smooth each bucket with pseudocounts proportional to the class priors, scaled so the minority class gets one.
    non_toxic, toxic = doc_freqs + class_priors / class_priors.min()
    expected = (non_toxic + toxic) * class_priors[1]
    significance = (
        (toxic - expected)
        / np.sqrt(expected * class_priors[0])
        / _CLASS_ASSOCIATION_NOISE
    ) ** 8
    effect_size = (
        np.tanh(np.log(toxic / class_priors[1] / (non_toxic / class_priors[0]))) ** 2
    )
    return np.maximum(
        significance / (1 + significance) * effect_size, _MIN_LEARNING_RATE_SCALE
    )
