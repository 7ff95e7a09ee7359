"""String similarity joins: find similar but unequal strings within a block using equi-joins on substrings or tokens.

All joins are exact. They match each block's distinct strings first, then join back to the records.
In a self-join, the record with the shorter string comes first. Strings are never truncated, and the number of rows
generated for a long one, such as a note pasted into a name field, is at most linear in its length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, sort_array, struct

from idweave.functions.comparators import (
    Comparator,
    containment,
    edit_similarity,
    word_overlap,
    word_set,
)
from idweave.operators.blocking import Blocks, PairPrefilter
from idweave.operators.lookup import lookup
from idweave.runtime import checkpoint

# The substring search looks up longer strings by a prefix of this length.
MAX_SUBSTRING_LENGTH = 32

# The number of segments is cubic in string length, so longer strings are bucketed by length instead.
MAX_SEGMENTED_LENGTH = 40

# Bitmask over 32 character classes: one bit if a class occurs in the string, another if it occurs at least twice.
_LETTER_MASK_SQL = """aggregate(
    transform(split(text, ''), letter -> shiftleft(1L, ascii(letter) % 32)),
    0L,
    (seen, bit) -> seen | bit | shiftleft(seen & bit, 32))"""

# An edit clears at most one bit of the longer string's mask, so comparing two integers prunes most non-matches.
_LETTER_PREFILTER = PairPrefilter(
    "letters", "letters", "bit_count(_digest_2 & ~_digest_1) <= k_2"
)


def _max_edits_sql(length: str, similarity: float | str) -> str:
    # The epsilon keeps floating-point error from truncating a whole number to the integer below.
    return f"int((1D - {similarity}) * {length} + 1e-9)"


def meets_similarity_sql(field: str, similarity: float | str) -> str:
    """SQL for whether a pair's texts reach an edit similarity, given as a number or a column."""
    max_length = f"greatest(length({field}_1), length({field}_2))"
    # levenshtein exits early and returns -1 once the distance exceeds the threshold.
    return f"levenshtein({field}_1, {field}_2, {_max_edits_sql(max_length, similarity)}) >= 0"


def find_substring_pairs(blocks: Blocks, field: str) -> DataFrame:
    """Return the pairs in which one string is a proper substring of the other."""
    block_cols = blocks.common_fields

    def match_texts(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        needles = shorter.selectExpr(
            "*", f"left(text, {MAX_SUBSTRING_LENGTH}) AS needle"
        )
        lengths = [
            length
            for (length,) in needles.select(F.length("needle")).distinct().collect()
        ]
        haystacks = longer.selectExpr(
            *block_cols, "xxhash64(text) AS whole_hash", "text AS whole"
        )
        substrings = (
            haystacks.selectExpr(
                "*",
                f"explode(regexp_extract_all(whole, '(?s)(?=(.{{1,{MAX_SUBSTRING_LENGTH}}})).')) AS rest",
            )
            .withColumn("size", explode(lit(lengths).cast("array<int>")))
            .filter("size <= length(rest)")
            .selectExpr(*block_cols, "left(rest, size) AS needle", "whole_hash")
        )
        hits = lookup(
            substrings,
            needles.select(*block_cols, "needle").distinct(),
            [*block_cols, "needle"],
            "left_semi",
        )
        candidates = checkpoint(
            hits.distinct()
            .join(haystacks, [*block_cols, "whole_hash"])
            .filter("needle != whole")
        )
        pairs = Blocks(needles, candidates, [(*block_cols, "needle")]).pairs()
        matches = pairs.filter("text_1 != whole_2 AND contains(whole_2, text_1)")
        return matches.select(
            *(f"{name}_1" for name in block_cols), "text_1", "whole_2"
        )

    return _join_on_related_texts(blocks, field, match_texts)


def near_pairs(blocks: Blocks, field: str, similarity: float) -> DataFrame:
    """The pairs whose texts differ but have at least this edit similarity, which must be above 0.

    A text that may be k edits away is cut into k + 1 segments. Some segment i is then untouched, with at most
    i edits before it and k - i after it, which tells where in the shorter text to look for it (Li et al., 2011).
    The few long texts are simply compared with all that are about as long.
    """
    block_cols = blocks.common_fields
    index_cols = (*block_cols, "text", "letters", "k")

    def explode_segments(
        texts: DataFrame, sizes_sql: str, shifts_sql: str
    ) -> DataFrame:
        """Key each string by every segment it could share with a string whose length is in ``sizes_sql``."""
        return (
            texts.selectExpr(
                "*", "length(text) AS own", f"{_LETTER_MASK_SQL} AS letters"
            )
            .filter(f"own <= {MAX_SEGMENTED_LENGTH}")
            .selectExpr("*", f"explode({sizes_sql}) AS size")
            .selectExpr("*", f"{_max_edits_sql('size', similarity)} AS k")
            .filter(f"k > 0 AND size - own <= k AND size <= {MAX_SEGMENTED_LENGTH}")
            .selectExpr("*", "explode(sequence(0, k)) AS i")
            .selectExpr(
                "*",
                "i * size DIV (k + 1) AS start",
                "(i + 1) * size DIV (k + 1) AS stop",
            )
            .selectExpr("*", f"explode({shifts_sql}) AS shift")
            .selectExpr(
                *index_cols,
                "xxhash64(size, i, substr(text, start + shift + 1, stop - start)) AS segment",
            )
        )

    def bucket_by_length(texts: DataFrame, max_length: str) -> DataFrame:
        """Key each string by every log2 bucket from its length to ``max_length``, if that is too long to segment."""
        buckets_sql = f"explode(sequence(floor(log2(length(text))), floor(log2({max_length})))) AS segment"
        annotated = texts.selectExpr(
            "*",
            f"{_LETTER_MASK_SQL} AS letters",
            f"{_max_edits_sql('length(text)', similarity)} AS k",
        )
        return annotated.filter(f"{max_length} > {MAX_SEGMENTED_LENGTH}").selectExpr(
            *index_cols, buckets_sql
        )

    def match_texts(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        sizes_sql = f"sequence(own, int(own / {similarity}D) + 1)"
        shifts_sql = "sequence(greatest(-i, own - size - (k - i)), least(i, own - size + (k - i)))"
        sides = [
            explode_segments(shorter, sizes_sql, shifts_sql).union(
                bucket_by_length(shorter, f"length(text) / {similarity}D + 1")
            ),
            explode_segments(longer, "array(own)", "array(0)").union(
                bucket_by_length(longer, "length(text)")
            ),
        ]
        return (
            Blocks(*sides, keys=[(*block_cols, "segment")])
            .pairs(screen=_LETTER_PREFILTER)
            .filter(
                "length(text_1) < length(text_2) OR length(text_1) = length(text_2) AND text_1 < text_2"
            )
            .filter(meets_similarity_sql("text", similarity))
            .select(*(f"{name}_1" for name in block_cols), "text_1", "text_2")
        )

    return _join_on_related_texts(blocks, field, match_texts)


def overlapping_pairs(blocks: Blocks, field: str, similarity: float) -> DataFrame:
    """Return the pairs of unequal strings with a ``word_overlap`` of at least ``similarity``, which must be above 0.

    Uses prefix filtering (Xiao et al., 2008): with tokens sorted rarest first, matching strings share a token in
    their prefixes. The string with fewer tokens counts as the shorter one and needs an even shorter prefix.
    Very frequent tokens therefore generate few candidate pairs.
    """
    block_cols = blocks.common_fields

    def match_texts(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        tokenized = [
            texts.withColumn("word", explode(word_set(col("text"))))
            for texts in (shorter, longer)
        ]
        token_counts = checkpoint(
            tokenized[0].union(tokenized[1]).groupBy(*block_cols, "word").count()
        )

        def explode_prefixes(tokens: DataFrame, min_overlap: float) -> DataFrame:
            rarest_first = sort_array(collect_list(struct("count", "word")))[
                "word"
            ].alias("words")
            with_counts = lookup(
                tokens, token_counts, [*block_cols, "word"], counted_in="count"
            )
            texts = with_counts.groupBy(*block_cols, "text").agg(rarest_first)
            prefix = (
                f"slice(words, 1, {_max_edits_sql('size(words)', min_overlap)} + 1)"
            )
            return checkpoint(
                texts.selectExpr(
                    *block_cols,
                    "text",
                    "size(words) AS size",
                    f"explode({prefix}) AS word",
                )
            )

        sides = explode_prefixes(
            tokenized[0], 2 * similarity / (1 + similarity)
        ), explode_prefixes(tokenized[1], similarity)
        return (
            Blocks(*sides, keys=[(*block_cols, "word")])
            .pairs()
            .filter("size_1 < size_2 OR size_1 = size_2 AND text_1 < text_2")
            .filter(word_overlap(col("text_1"), col("text_2")) >= similarity)
            .select(*(f"{name}_1" for name in block_cols), "text_1", "text_2")
        )

    return _join_on_related_texts(blocks, field, match_texts)


# Takes blocks, a field and a threshold. Returns, without duplicates, at least all unequal pairs that meet it.
TextJoin = Callable[[Blocks, str, float], DataFrame]


@dataclass(frozen=True)
class SearchableComparator:
    """A comparator with a similarity join that finds its matching pairs, avoiding an all-pairs comparison.

    A value that does not match itself, such as a string without tokens, must not match any other value.
    """

    score: Comparator
    join: TextJoin

    def __call__(self, a: Column, b: Column) -> Column:
        return self.score(a, b)


def declared_join(comparator: Comparator) -> TextJoin | None:
    """Return the similarity join of a ``SearchableComparator`` or built-in comparator, or None if it has none."""
    builtin_joins = {
        containment: lambda blocks, field, _: find_substring_pairs(blocks, field),
        edit_similarity: near_pairs,
        word_overlap: overlapping_pairs,
    }
    return (
        comparator.join
        if isinstance(comparator, SearchableComparator)
        else builtin_joins.get(comparator)
    )


def _join_on_related_texts(
    blocks: Blocks, field: str, match_texts: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Match the distinct strings in each block, then join the matches back to the records.

    ``match_texts`` takes two DataFrames of block columns and ``text``, and returns the block columns, the shorter
    string and the longer string.
    """
    block_cols = list(blocks.common_fields)
    n_partitions = blocks.left.sparkSession.sparkContext.defaultParallelism
    # Each string explodes into many rows, so repartition even small inputs across all cores.
    distinct_texts = (
        side.selectExpr(*block_cols, f"{field} AS text").dropna().distinct()
        for side in blocks.sides
    )
    texts = [
        checkpoint(df.repartition(n_partitions, *df.columns)) for df in distinct_texts
    ]
    text_pairs = match_texts(texts[0], texts[-1]).toDF(*block_cols, field, "_text")
    if blocks.right is not None:
        text_pairs = text_pairs.unionByName(
            match_texts(texts[1], texts[0]).toDF(*block_cols, "_text", field)
        )

    left = checkpoint(blocks.left.join(text_pairs.distinct(), [*block_cols, field]))
    right = blocks.sides[-1].withColumn("_text", col(field))
    return (
        Blocks(left, right, [(*block_cols, "_text")]).pairs().drop("_text_1", "_text_2")
    )
