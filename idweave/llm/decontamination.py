"""Detect benchmark contamination by querying a BM25 index of test items with every passage of the training text.

Retrieval is bag-of-words, so it tolerates edits and changes in case and punctuation. Each candidate above the score
threshold is then verified by exact n-gram overlap with its question and answer. Boilerplate shared between items,
such as an instruction, is not evidence of a leak. The index is broadcast, so documents are never shuffled.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from idweave.llm.batches import (
    as_list,
    count_pairs,
    segment_ids,
    rebatch_by_bytes,
    split_words,
)
from idweave.llm.bm25 import BlockMaxIndex, build_weighted_postings
from idweave.llm.cluster import ship_library
from idweave.llm.corpus import drop_rows, to_valid_utf8, text_digest
from idweave.operators.lookup import lookup
from idweave.runtime import checkpoint

# Maximum number of words per index entry. Passages are sliding windows of twice this size with this stride, so any
# copy of an entry is fully contained in at least one passage.
_STRIDE = 64

# Matches everything before the last sentence or line that contains a word.
_ALL_BUT_LAST_SENTENCE = (
    r"(?s)^(.*(?:[.?!]\s|\n))(?=\s*+[^\s\p{L}\p{N}]{0,3}[\p{L}\p{N}])"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a text leaks a test item.

    A passage must match ``min_score`` of the BM25 weight of the question, the answer, or a chunk of either. In the
    surrounding text, matching n-grams of ``run_words`` words must cover at least ``min_words`` words of the item,
    including ``min_overlap`` of both the question and the answer. These fractions are computed over each part's
    item-specific words, if it has any: those not in any n-gram shared with a differently worded item.

    Alternatively, it is enough to cover ``min_overlap`` of the item-specific words of the question, the answer or the
    whole item, and at least ``min_words`` of them. Shorter items must match in full, and items with fewer than
    ``run_words`` words are ignored.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4
    min_words: int = 8

    def covered(self, words: list[int], passage: list[int]) -> np.ndarray:
        """Return a mask of the ``words`` covered by n-grams found in ``passage``, with n capped at ``len(words)``."""
        n = min(self.run_words, len(words))
        mask = np.zeros(len(words), bool)
        passage_ngrams = set(zip(*(passage[i:] for i in range(n))))
        for start, ngram in enumerate(zip(*(words[i:] for i in range(n)))):
            if ngram in passage_ngrams:
                mask[start : start + n] = True
        return mask

    def is_leak(
        self, covered: list[np.ndarray], specific_masks: list[np.ndarray]
    ) -> bool:
        """Return whether an item is leaked, given masks of the covered and item-specific question and answer words."""

        def has_overlap(mask: np.ndarray, min_count: int) -> bool:
            return mask.sum() >= max(min_count, self.min_overlap * len(mask))

        combined = np.concatenate(covered)
        specific = [mask[keep] for mask, keep in zip(covered, specific_masks)]
        both_match = all(
            has_overlap(subset if len(subset) else mask, 1)
            for subset, mask in zip(specific, covered)
        )
        any_match = any(
            has_overlap(mask, self.min_words)
            for mask in (*specific, np.concatenate(specific))
        )
        return (
            combined.all()
            or (both_match and combined.sum() >= self.min_words)
            or any_match
        )


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer`` (the last sentence). A single sentence gets an empty answer."""
    text = to_valid_utf8("text")
    question = coalesce(
        nullif(regexp_extract(text, _ALL_BUT_LAST_SENTENCE, 1), lit("")), text
    )
    answer = substr(text, length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and test item it leaks. Clean documents produce no rows.

    ``items`` has ``item_id``, ``question`` and ``answer``. The result has ``doc_id``, ``text_sha256``, ``item_id``,
    the best passage's ``score``, and ``question_overlap`` and ``answer_overlap`` (null if that part has no words).

    Texts are searched in full, regardless of length. Null text is treated as empty and null ids are passed through.
    Duplicate documents are each reported, items are deduplicated, and empty input returns no rows.
    Thresholds are inclusive, and extra columns are ignored.

    The index is sharded by ``max_index_bytes`` of item text, and the documents are scanned once per shard. Sharding
    does not affect the result. A shard is stored as flat arrays and uses about ten times its text size in each
    Python worker.
    """
    spark = documents.sparkSession
    ship_library(spark)
    items = checkpoint(
        _with_shared_ngrams(checkpoint(_tokenize_items(items, rule)), rule)
    )
    entries = checkpoint(_entries(items, rule))
    postings = checkpoint(
        build_weighted_postings(entries).join(entries.select("entry", "item"), "entry")
    )
    n_shards = max(
        1, math.ceil((items.select(F.sum("n_bytes")).first()[0] or 0) / max_index_bytes)
    )
    texts = documents.select(
        "doc_id",
        text_digest("text").alias("text_sha256"),
        to_valid_utf8("text").alias("text"),
    )
    metrics_ddl = "score double, question_overlap double, answer_overlap double"
    schema = f"{texts.drop('text').schema.toDDL()}, {items.select('item_id').schema.toDDL()}, {metrics_ddl}"

    def find_shard_leaks(shard: int) -> DataFrame:
        in_shard = pmod(xxhash64("item"), lit(n_shards)) == shard
        index = _ItemIndex(
            items.filter(in_shard).toArrow(), postings.filter(in_shard).toArrow(), rule
        )
        index_bc = spark.sparkContext.broadcast(index)
        leaks = checkpoint(
            texts.mapInArrow(
                lambda it: map(index_bc.value.leaks, rebatch_by_bytes(it)), schema
            )
        )
        index_bc.unpersist()
        return leaks

    return reduce(DataFrame.union, map(find_shard_leaks, range(n_shards)))


def drop_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return drop_rows(documents, find_leaks(documents, items, rule))


def _tokenize_items(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Deduplicate the items, assign each a numeric ``item`` key, and split questions and answers into word arrays."""

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        return pa.ListArray.from_arrays(
            offsets, words.dictionary_decode().cast(pa.string())
        )

    deduped = items.select(
        "item_id", *(to_valid_utf8(name).alias(name) for name in ("question", "answer"))
    ).distinct()
    tokenized = deduped.select(
        "item_id",
        monotonically_increasing_id().alias("item"),
        (octet_length("question") + octet_length("answer")).alias("n_bytes"),
        tokenize("question").alias("question"),
        tokenize("answer").alias("answer"),
    )
    return tokenized.filter(F.size("question") + F.size("answer") >= rule.run_words)


def _with_shared_ngrams(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Add ``stock``: the start offsets, in question + answer, of n-grams shared with a differently worded item."""
    item_words = items.select("item", concat("question", "answer").alias("words"))
    starts = sequence(lit(1), F.size("words") - rule.run_words + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice("words", start, rule.run_words))
    )
    ngrams = item_words.withColumn("wording", xxhash64("words"))
    ngrams = ngrams.select("item", "wording", posexplode(hashes).alias("start", "run"))
    freq = ngrams.groupBy("run").agg(
        count("*").alias("count"), (F.min("wording") < F.max("wording")).alias("differ")
    )
    shared = lookup(
        ngrams,
        checkpoint(freq.filter("differ")),
        ["run"],
        "left_semi",
        counted_in="count",
    )
    return items.join(
        shared.groupBy("item").agg(collect_list("start").alias("stock")), "item", "left"
    )


def _entries(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Build index entries by splitting each item into equal-sized chunks.

    The question and answer are chunked separately if each is long enough to count as a leak on its own.
    """

    def split_into_chunks(words: Column) -> Column:
        size = ceil(F.size(words) / ceil(F.size(words) / _STRIDE)).cast("int")
        starts = sequence(lit(1), F.size(words), size)
        return transform(
            starts,
            lambda start: F.slice(words, least(start, F.size(words) - size + 1), size),
        )

    is_separable = least(F.size("question"), F.size("answer")) >= rule.min_words
    parts = when(is_separable, array("question", "answer")).otherwise(
        array(concat("question", "answer"))
    )
    entries = items.select(
        "item", explode(flatten(transform(parts, split_into_chunks))).alias("words")
    )
    return entries.withColumn("entry", monotonically_increasing_id())


class _ItemIndex:
    """One shard of test items, broadcast to tasks: their words as term ids and a BM25 index of their entries."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule) -> None:
        items = items.sort_by("item")
        terms = postings["term"].combine_chunks().dictionary_encode()
        _, first_rows, entries = np.unique(
            postings["entry"].to_numpy(), return_index=True, return_inverse=True
        )
        self._rule = rule
        self._term_numbers = {
            term: term_id for term_id, term in enumerate(as_list(terms.dictionary))
        }
        self._index = BlockMaxIndex(
            terms.indices.to_numpy(), entries, postings["impact"].to_numpy()
        )
        self._item_of_entry = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()[first_rows]
        )
        self._item_ids = items["item_id"].combine_chunks()

        def encode_words(word_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
            offsets = np.append(
                0, np.cumsum(pc.list_value_length(word_lists).to_numpy())
            )
            return (
                pc.index_in(pc.list_flatten(word_lists), terms.dictionary).to_numpy(),
                offsets,
            )

        self._parts = encode_words(items["question"]), encode_words(items["answer"])
        self._item_bounds = self._parts[0][1] + self._parts[1][1]
        shared = items["stock"].combine_chunks()
        shared_starts = (
            self._item_bounds[pc.list_parent_indices(shared).to_numpy()]
            + shared.flatten().to_numpy()
        )
        self._is_own = np.ones(self._item_bounds[-1], bool)
        self._is_own[shared_starts[:, None] + np.arange(rule.run_words)] = False

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the ``find_leaks`` rows for one batch of texts."""
        words, offsets = split_words(batch["text"])
        vocab_ids = np.fromiter(
            map(self._term_numbers.get, as_list(words.dictionary), repeat(-1)), np.int64
        )
        terms = vocab_ids[words.indices.to_numpy()]

        rows, items, metrics = [], [], []
        for (row, item), hits in self._retrieve(terms, offsets).items():
            starts, scores = zip(*hits)
            parts = [
                term_ids[bounds[item] : bounds[item + 1]].tolist()
                for term_ids, bounds in self._parts
            ]
            is_specific = self._is_own[
                self._item_bounds[item] : self._item_bounds[item + 1]
            ]
            context = slice(
                max(0, min(starts) - len(is_specific)),
                max(starts) + 2 * _STRIDE + len(is_specific),
            )
            passage = terms[offsets[row] : offsets[row + 1]][context].tolist()
            covered = [self._rule.covered(part, passage) for part in parts]
            if self._rule.is_leak(covered, np.split(is_specific, [len(parts[0])])):
                rows.append(row)
                items.append(item)
                metrics.append(
                    [
                        round(max(scores), 6),
                        *(mask.mean() if len(mask) else None for mask in covered),
                    ]
                )

        result = batch.drop_columns("text").take(pa.array(rows, pa.int64()))
        result = result.append_column(
            "item_id", self._item_ids.take(pa.array(items, pa.int64()))
        )
        for i, name in enumerate(("score", "question_overlap", "answer_overlap")):
            result = result.append_column(
                name, pa.array([values[i] for values in metrics], pa.float64())
            )
        return result

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each (text row, item) pair to the word offset and score of every passage that retrieves the item."""
        n_passages = (-(-np.diff(offsets) // _STRIDE) - 1).clip(1)
        passage_offsets = np.append(0, np.cumsum(n_passages))
        positions = np.flatnonzero(terms >= 0)
        rows = segment_ids(offsets)[positions]
        strides = (positions - offsets[rows]) // _STRIDE
        base = passage_offsets[rows]
        passages = np.concatenate(
            [
                base + (strides - 1).clip(0),
                base + np.minimum(strides, n_passages[rows] - 1),
            ]
        )
        queries, query_terms, _ = count_pairs(passages, np.tile(terms[positions], 2))

        hits = defaultdict(list)
        passage_to_row = segment_ids(passage_offsets)
        for passage, entry, score in self._index.search(
            queries, query_terms, self._rule.min_score
        ):
            row = int(passage_to_row[passage])
            hits[row, self._item_of_entry[entry]].append(
                ((passage - passage_offsets[row]) * _STRIDE, score)
            )
        return hits
