"""Secret scanning: a broad regex finds candidate credentials, and a random forest filters out false positives.

The model is trained on labelled findings. Its features are the candidate's length, character transition rates and
dictionary word coverage, plus the words in its path and surrounding context. Only built-in DataFrame functions and
Spark ML are used, so no text leaves the JVM.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    crc32,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    struct,
    substring_index,
    transform,
)

from idweave.functions.barriers import with_pushdown_barrier
from idweave.functions.chance import random_bits
from idweave.llm.corpus import to_valid_utf8
from idweave.llm.spans import match_spans, prefix_scan, with_slicer
from idweave.runtime import checkpoint

FINDING_COLUMNS = ("path", "before", "value", "after")

# Words typical of placeholder credentials, which may be missing from a corpus's common words.
PLACEHOLDER_WORDS = (
    "access api change default dummy env example fake here insert key none null password placeholder redacted "
    "replace sample secret test todo token value xxx your"
).split()

# Candidate patterns: a private key block, any assigned value, or a long token with a digit or an inner capital.
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_ASSIGNMENT = r"""[:=][ \t]{0,3}["']?"""
_ASSIGNED_VALUE = rf"""{_ASSIGNMENT}(?!//)[^\s"'`,;=]{{6,}}+"""
_TOKEN = r"[\w+/-](?<![\w+/-]{2})(?=[\w+/-]{15})(?=[a-z_+/-]*+[A-Z0-9])[\w+/-]++"
_CANDIDATE = f"{_PRIVATE_KEY}|{_ASSIGNED_VALUE}|{_TOKEN}"

# Number of feature hashing buckets for path and context words.
CONTEXT_BUCKETS = 512

_CONTEXT_CHARACTERS = 40
_SHORTEST_WORD, _LONGEST_WORD = 3, 12

# Transitions between adjacent characters. Each one's count, normalized by candidate length, is a feature.
_CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")
_TRANSITIONS = (
    *(
        f"{current_class}(?={next_class})"
        for current_class in _CHARACTER_CLASSES
        for next_class in _CHARACTER_CLASSES
    ),
    "(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])",
    "(?i)[0-9a-f](?=[0-9a-f])",
    r"(.)(?=\1)",
)


def find_candidates(documents: DataFrame, path: Column | str = "source") -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and the ``FINDING_COLUMNS`` for each candidate credential in ``text``.

    ``before`` and ``after`` hold the surrounding context. These rows are labelled manually for ``train_filter``.
    """

    def build_finding(slice_text, match: Column) -> Column:
        value = regexp_replace(match["value"], f"^{_ASSIGNMENT}", "")
        end = match["end"]
        start = end - F.length(value)
        before = slice_text(start - _CONTEXT_CHARACTERS, start)
        after = slice_text(end, end + _CONTEXT_CHARACTERS)
        fields = {
            "start": start,
            "end": end,
            "before": before,
            "value": value,
            "after": after,
        }
        return struct(*(column.alias(name) for name, column in fields.items()))

    texts = documents.select(
        "doc_id",
        to_valid_utf8(path).alias("path"),
        with_pushdown_barrier(to_valid_utf8("text")).alias("text"),
    )
    matched = texts.withColumn(
        "matches", with_pushdown_barrier(match_spans(col("text"), _CANDIDATE))
    )
    findings = with_slicer(
        col("text"),
        lambda slice_text: transform(
            "matches", lambda match: build_finding(slice_text, match)
        ),
    )
    return matched.filter(size("matches") > 0).select(
        "doc_id", "path", inline(findings)
    )


def common_words(documents: DataFrame, min_share: float = 2e-5) -> list[str]:
    """Build a dictionary from the corpus itself, sorted by descending document frequency.

    A lowercase word is included if its document frequency is at least two and at least ``min_share`` of the sum of all
    document frequencies. The result therefore has at most ``1 / min_share`` words, regardless of corpus size.
    """
    word_pattern = rf"(?<=\s)[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?=[\s,.])"
    words = explode(
        array_distinct(regexp_extract_all("text", lit(word_pattern), 0))
    ).alias("word")
    counts = checkpoint(documents.select(words).groupBy("word").count())
    min_count = max(2, min_share * (counts.select(F.sum("count")).first()[0] or 0))
    return [
        word
        for word, _ in counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .collect()
    ]


@dataclass(frozen=True)
class SecretFilter:
    """A random forest and the dictionary used by its features. If ``forest`` is None, every finding scores 1.0."""

    dictionary: tuple[str, ...]
    forest: RandomForestClassificationModel | None = None

    def with_features(self, findings: DataFrame) -> DataFrame:
        """Add a ``features`` vector column to a DataFrame that has the ``FINDING_COLUMNS``."""
        length = greatest(F.length("value"), lit(1))
        transition_rates = (
            regexp_count("value", lit(pattern)) / length for pattern in _TRANSITIONS
        )
        value_features = array(
            length.cast("double"),
            _covered_characters(self.dictionary) / length,
            *transition_rates,
        )
        buckets = sequence(lit(0), lit(CONTEXT_BUCKETS - 1))
        context_features = transform(
            buckets, lambda bucket: array_contains("context", bucket).cast("double")
        )
        metadata = {"ml_attr": {"num_attrs": 2 + len(_TRANSITIONS) + CONTEXT_BUCKETS}}
        features = array_to_vector(concat(value_features, context_features)).alias(
            "features", metadata=metadata
        )
        return findings.withColumn(
            "context", with_pushdown_barrier(_context_features())
        ).select(*findings.columns, features)

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the finding is a real credential, averaged over the trees."""
        if self.forest is None:
            return findings.withColumn("score", lit(1.0))
        probability = with_pushdown_barrier(vector_to_array(col("probability"))[1])
        return self.forest.transform(self.with_features(findings)).select(
            *findings.columns, probability.alias("score")
        )


def _covered_characters(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` covered by at least one dictionary word, ignoring case."""
    word_literals = ", ".join(f"'{word}'" for word in dictionary)
    word_ends = expr(f"""
        transform(
            regexp_extract_all(lower(value), '(?s)(?=([a-z]{{0,{_LONGEST_WORD}}})).', 1),
            (ahead, i) -> i + aggregate(
                sequence({_SHORTEST_WORD}, {_LONGEST_WORD}),
                0,
                (longest, n) -> IF(n <= length(ahead) AND substring(ahead, 1, n) IN ({word_literals}), n, longest)
            )
        )""")
    return size(
        F.filter(prefix_scan(word_ends, greatest), lambda max_end, i: max_end > i)
    )


def _context_features() -> Column:
    """Return the hash buckets of the path words and the nearest words on the same line, prefixed by location."""

    def tokenize(text: Column | str) -> Column:
        return regexp_extract_all(text, lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+|[:=]"), 0)

    def hash_words(prefix: str, words: Column) -> Column:
        terms = transform(words, lambda word: concat(lit(f"{prefix} "), lower(word)))
        return transform(
            terms, lambda term: (crc32(term) % CONTEXT_BUCKETS).cast("int")
        )

    before = F.slice(reverse(tokenize(substring_index("before", "\n", -1))), 1, 3)
    after = F.slice(tokenize(substring_index("after", "\n", 1)), 1, 2)
    return array_distinct(
        concat(
            hash_words("path", tokenize("path")),
            hash_words("before", before),
            hash_words("after", after),
        )
    )


def train_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_findings: int = 20_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on up to ``max_findings`` random rows with the ``FINDING_COLUMNS`` and a boolean ``is_secret``.

    Unlabelled and duplicate rows are dropped, and null strings are treated as empty. If there is no training data,
    the returned filter keeps every finding.
    """
    labelled = findings.filter("is_secret IS NOT NULL").select(
        *(to_valid_utf8(name).alias(name) for name in FINDING_COLUMNS),
        col("is_secret").cast("int").alias("label"),
    )
    sort_keys = random_bits(seed, "findings", *labelled.columns), *labelled.columns
    # Fix the partition count and row order so that bootstrap sampling, and thus the model, ignores input partitioning.
    sampled_rows = labelled.distinct().orderBy(*sort_keys).limit(max_findings)
    sample = checkpoint(sampled_rows.repartition(4).sortWithinPartitions(*sort_keys))
    words = tuple(
        sorted(
            {
                *PLACEHOLDER_WORDS,
                *(word for word in dictionary if re.fullmatch("[a-z]+", word)),
            }
        )
    )
    untrained_filter = SecretFilter(words)
    if sample.isEmpty():
        return untrained_filter

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    training_data = checkpoint(
        untrained_filter.with_features(sample).select("features", "label")
    )
    training_data = training_data.withMetadata("label", label_metadata)
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=12, featureSubsetStrategy="onethird", seed=seed
    )
    return replace(untrained_filter, forest=classifier.fit(training_data))


def scan_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``start``, ``end``, ``score`` and ``is_secret`` per candidate, never its value.

    Texts are scanned without truncation. A null text or path is treated as empty, rows with null or duplicate ids are
    each reported, and ``threshold`` is inclusive. Other columns are ignored. Texts without candidates produce no
    rows, and empty input produces an empty result.
    """
    scored = secret_filter.score(find_candidates(documents, path))
    return scored.select(
        "doc_id",
        "path",
        "start",
        "end",
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )
