"""A BM25 inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

Blocks are entry ID ranges shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2013), so a single sum of block
maxima can prune a block for a query. In the remaining blocks, WAND advances one cursor per term and scores only
the entries that could still reach the threshold. Each step is vectorized across queries.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, log1p, size

from idweave.llm.batches import segment_ids, concat_ranges, split_by_size
from idweave.operators.lookup import lookup
from idweave.runtime import checkpoint

_BLOCK_MAXIMA_PER_BATCH = 200_000
_NO_ENTRY = (1 << 32) - 1

# Floating-point tolerance for upper bounds, which sum the same values as scores but in a different order.
_SCORE_TOLERANCE = 1e-6


def build_weighted_postings(
    entries: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Build ``entry``, ``term``, ``impact`` postings from a DataFrame with one ``words`` array per ``entry``.

    Impacts are BM25 term scores normalized by the entry's total. A query's score is then the fraction of the entry
    that it matches, from 0 to 1, so one threshold works for both short and long entries.
    """
    n_entries, mean_length = entries.select(count("*"), avg(size("words"))).first()
    words = entries.select(
        "entry", size("words").alias("length"), explode("words").alias("term")
    )
    postings = checkpoint(
        words.groupBy("entry", "length", "term").agg(count("*").alias("frequency"))
    )
    postings = lookup(
        postings, postings.groupBy("term").count(), ["term"], counted_in="count"
    )

    idf = log1p((n_entries - col("count") + 0.5) / (col("count") + 0.5))
    length_norm = k1 * (1 - b + b * col("length") / (mean_length or 1))
    score = idf * col("frequency") * (k1 + 1) / (col("frequency") + length_norm)
    return postings.select(
        "entry",
        "term",
        (score / F.sum(score).over(Window.partitionBy("entry"))).alias("impact"),
    )


class BlockMaxIndex:
    """Inverted index over zero-based term and entry IDs. A run is one term's postings within one block."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ) -> None:
        keys = terms.astype(np.int64) << 32 | entries
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = impacts[order]
        self._block_size = block_size
        terms = terms[order]
        blocks = entries[order] // block_size
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._n_blocks = int(blocks.max(initial=0)) + 1
        self._run_bounds = np.append(starts, len(keys))
        self._run_blocks = blocks[starts]
        self._run_maxima = np.maximum.reduceat(self._impacts, starts)
        self._first_runs = np.searchsorted(
            terms[starts], np.arange(terms.max(initial=-1) + 2)
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every match scoring at least ``threshold``.

        Query ``queries[i]`` contains term ``terms[i]``. These pairs must be distinct and sorted by query.
        """
        n_runs = np.diff(self._first_runs)[terms]
        query_costs = np.bincount(queries, n_runs).astype(np.int64) + self._n_blocks
        for start, end in split_by_size(query_costs, _BLOCK_MAXIMA_PER_BATCH):
            batch = slice(*np.searchsorted(queries, [start, end]))
            runs = concat_ranges(self._first_runs[terms[batch]], n_runs[batch])
            groups = (
                np.repeat((queries[batch] - start) * self._n_blocks, n_runs[batch])
                + self._run_blocks[runs]
            )
            is_candidate = (
                np.bincount(groups, self._run_maxima[runs])
                >= threshold - _SCORE_TOLERANCE
            )[groups]
            for group, entry, score in self._wand(
                groups[is_candidate], runs[is_candidate], threshold
            ):
                yield start + group // self._n_blocks, entry, score

    def _wand(
        self, groups: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND on each (query, block) group until no remaining entry can reach the threshold."""
        cursors = self._run_bounds[runs]
        while len(cursors):
            entries = self._keys[cursors] & _NO_ENTRY
            order = np.argsort(
                groups * self._block_size + entries % self._block_size, kind="stable"
            )
            groups = groups[order]
            runs = runs[order]
            cursors = cursors[order]
            entries = entries[order]
            group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
            group_idx = segment_ids(np.append(group_starts, len(groups)))

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            upper_bounds = np.cumsum(self._run_maxima[runs])
            upper_bounds -= np.append(0, upper_bounds)[group_starts][group_idx]
            pivots = np.minimum.reduceat(
                np.where(
                    upper_bounds >= threshold - _SCORE_TOLERANCE, entries, _NO_ENTRY
                ),
                group_starts,
            )

            # If no cursor precedes the pivot, score it and advance past it. Otherwise advance earlier cursors to it.
            is_aligned = entries[group_starts] == pivots
            scores = np.add.reduceat(
                np.where(entries == pivots[group_idx], self._impacts[cursors], 0),
                group_starts,
            )
            hits = is_aligned & (scores >= threshold)
            yield from zip(
                groups[group_starts][hits].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            has_pivot = (pivots != _NO_ENTRY)[group_idx]
            skips = ((pivots + is_aligned)[group_idx] - entries)[has_pivot].clip(0)
            cursors = np.searchsorted(
                self._keys, self._keys[cursors[has_pivot]] + skips
            )
            groups, runs = groups[has_pivot], runs[has_pivot]
            is_active = cursors < self._run_bounds[runs + 1]
            groups = groups[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]
