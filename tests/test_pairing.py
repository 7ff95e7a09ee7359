"""Test blocking, pattern counting and matching against a brute-force reference, with and without optimizations."""

import itertools
import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import (
    explode,
    levenshtein,
    lit,
    pandas_udf,
    sequence,
    spark_partition_id,
)

from idweave import runtime
from idweave.functions.comparators import edit_similarity, word_overlap
from idweave.operators import census
from idweave.operators.blocking import Blocks
from idweave.operators.census import pattern_counts
from idweave.operators.comparison import (
    BY_CONTAINMENT,
    BY_EDIT_SIMILARITY,
    EXACT,
    Comparison,
    prepare_for_comparison,
)
from idweave.operators.copies import RecordSet
from idweave.operators.matching import WeightRule, covering_keys
from idweave.operators.profiling import distinct_value_counts
from idweave.operators.resolution import Resolver
from idweave.operators.text_joins import (
    SearchableComparator,
    near_pairs,
    find_substring_pairs,
    overlapping_pairs,
)
from idweave.operators.weights import AgreementRates, epilink_weight
from idweave.plans import pairing
from idweave.runtime import create_small_table
from idweave.schema import LINK_FIELDS
from tests import brute_force, made_up

RECORDS = made_up.generate_link_records(240, seed=3)
SIDES = {"one table": [RECORDS], "two tables": [RECORDS[::2], RECORDS[1::2]]}


def create_blocks(spark, sides, **options):
    return Blocks(
        *(
            prepare_for_comparison(
                spark.createDataFrame(made_up.as_arrow("clean_labs", rows))
            )
            for rows in sides
        ),
        **options,
    )


def id_pairs(pairs_df):
    return sorted(
        sorted(row) for row in pairs_df.select("row_id_1", "row_id_2").collect()
    )


def expected_ids(pairs):
    return sorted(sorted([a["row_id"], b["row_id"]]) for a, b in pairs)


def test_worked_example(spark):
    # Synthetic person records.
    rows = [
        (1, date(1980, 2, 3), "ANN", "SMITH", "900101111", "ANN SMITH"),
        (2, date(1980, 2, 3), "ANN", "SMITH LEE", "900101111", "ANN SMITH LEE"),
        (3, date(1980, 2, 3), "BOB", "SMITH", None, "BOB SMITH"),
        (4, date(1975, 7, 9), "JON", "PARK", "900102222", "JON PARK"),
        (5, date(1975, 7, 9), "JOHN", "PARK", "900102222", "JOHN PARK"),
        (6, None, "ANN", "SMITH", "900101111", "ANN SMITH"),
        (7, date(1990, 1, 1), None, "DIAZ", None, None),
        (8, date(1990, 1, 1), None, "WONG", None, None),
    ]
    records_df = create_small_table(
        spark,
        rows,
        "row_id long, dob date, firstname string, lastname string, ssn9 string, subname string",
    )
    comparison = Comparison(records_df.columns[1:], BY_EDIT_SIMILARITY.comparators)
    n_distinct = distinct_value_counts(records_df, fields=comparison.fields)
    assert list(n_distinct.values()) == [4, 5, 5, 3, 6]

    weights = AgreementRates.assumed(n_distinct).weight(), epilink_weight(n_distinct)
    pairs_df = comparison.compare(Blocks(records_df).pairs()).select(
        "row_id_1", "row_id_2", "cmp_subname", *weights
    )
    expected = [
        (1, 2, 0.692308, -2.374005, 0.711548),
        (1, 3, 0.666667, -7.621932, 0.559204),
        (2, 3, 0.461538, -13.869860, 0.295297),
        (4, 5, 0.888889, -2.374005, 0.758592),
        (7, 8, np.nan, -13.869860, 0.184848),
    ]
    np.testing.assert_allclose(
        np.array(sorted(pairs_df.collect()), dtype=float), expected, atol=1e-6
    )

    lenient = Comparison(["subname"], comparison.comparators, cutoff=0.68)
    assert dict(
        pattern_counts(Blocks(records_df), lenient)
        .select("pattern", "n_pairs")
        .collect()
    ) == {"1": 2, "0": 3}


@pytest.mark.parametrize("sides", SIDES.values(), ids=SIDES)
@pytest.mark.parametrize("broadcast_limit", [runtime.BROADCAST_LIMIT_BYTES, 0])
def test_tiling_generates_each_pair_exactly_once(
    spark, tune, monkeypatch, sides, broadcast_limit
):
    tune()
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    blocks = create_blocks(spark, sides)
    expected = expected_ids(brute_force.candidate_pairs(*sides))
    assert blocks.workload.n_large_blocks
    assert id_pairs(blocks.pairs()) == expected
    assert blocks.count() == len(expected)


def test_pruning_records_without_candidates_preserves_all_pairs(spark, tune):
    tune(rows_per_task=50)
    sides = [
        [record for record in RECORDS if record["dob"] == date(1980, 2, 3)],
        RECORDS,
    ]
    assert (
        id_pairs(create_blocks(spark, sides).pairs())
        == expected_ids(brute_force.candidate_pairs(*sides))
        != []
    )


def test_skewed_block_is_distributed_across_partitions(spark, tune):
    tune(pairs_per_task=2_000_000)
    df = spark.range(18_000).selectExpr(
        "id AS row_id", "date_from_unix_date(int(IF(id % 3 = 0, 0, id))) AS dob"
    )
    partition_sizes = [
        row["count"]
        for row in Blocks(df).pairs().groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 * 5999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_duplicates_with_few_candidates_are_distributed_across_partitions(spark, tune):
    tune(rows_per_task=10_000)
    small_df, large_df = (
        spark.range(0, n, 1, 40).selectExpr("1 AS row_id", "DATE '1900-01-01' AS dob")
        for n in (3, 80_000)
    )
    partition_sizes = [
        row["count"]
        for row in Blocks(small_df, large_df)
        .pairs()
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 240_000
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("sides", SIDES.values(), ids=SIDES)
@pytest.mark.parametrize(
    ("comparison", "affordable"),
    [(BY_CONTAINMENT, 0), (BY_CONTAINMENT, 1000), (EXACT, 4), (BY_EDIT_SIMILARITY, 4)],
)
def test_pattern_counts_are_exact_for_oversized_blocks(
    spark, tune, sides, comparison, affordable
):
    tune()
    tune(affordable=affordable)
    blocks = create_blocks(spark, sides)
    assert blocks.is_crowded
    expected = Counter(
        brute_force.pattern(a, b, comparison is BY_CONTAINMENT)
        for a, b in brute_force.candidate_pairs(*sides)
    )
    assert (
        dict(pattern_counts(blocks, comparison).select("pattern", "n_pairs").collect())
        == expected
    )


@pytest.mark.parametrize("sides", SIDES.values(), ids=SIDES)
@pytest.mark.parametrize(
    ("counted", "threshold"),
    [(RECORDS, -45), (RECORDS, 20), (RECORDS, 500), (RECORDS[:2], 150)],
)
def test_candidate_pruning_preserves_all_matches(
    spark, tune, sides, counted, threshold
):
    """When distinct counts come from only two records, some fields weight disagreement higher than agreement."""
    tune()
    counts = brute_force.distinct_counts(counted)
    rule = WeightRule(AgreementRates.assumed(dict(zip(LINK_FIELDS, counts))), threshold)
    pairs = brute_force.candidate_pairs(*sides)
    expected = [
        pair
        for pair in pairs
        if brute_force.fs_weight(brute_force.pattern(*pair), counts) >= threshold
    ]
    assert id_pairs(rule.matches(create_blocks(spark, sides))) == expected_ids(expected)


@given(
    arrays(bool, (2,) * 5),
    st.lists(st.floats(1e-6, 1), min_size=5, max_size=5),
    st.floats(1, 1e9),
)
def test_covering_keys_cover_every_acceptable_pattern(
    acceptable, selectivities, pairs_per_record
):
    keys = covering_keys(
        acceptable,
        pairs_per_record,
        {
            name: selectivity * pairs_per_record
            for name, selectivity in zip("abcde", selectivities)
        },
    )
    for agreements in np.argwhere(acceptable):
        agreeing_fields = set(itertools.compress("abcde", agreements))
        assert any(agreeing_fields.issuperset(key) for key in keys)


@pytest.fixture(scope="module")
def similar_texts(spark):
    rng = np.random.default_rng(5)
    texts = {
        "".join(rng.choice(list("aaabé"), size=rng.integers(1, 24))) for _ in range(260)
    }
    long_text = "".join(rng.choice(list("abcé😀"), size=90))
    texts |= {
        long_text[start:stop] + suffix
        for start in (0, 2)
        for stop in range(28, 90, 3)
        for suffix in ("", "x")
    }
    texts_df = create_small_table(
        spark,
        [(text, date(1980, 2, 3), text) for text in texts],
        "profile string, dob date, text string",
    )
    return texts, Blocks(texts_df, id_column="profile")


def test_finds_all_substring_pairs(similar_texts):
    texts, blocks = similar_texts
    actual = find_substring_pairs(blocks, "text").select("text_1", "text_2").collect()
    assert sorted(actual) == sorted(
        (a, b) for a, b in itertools.permutations(texts, 2) if a in b
    )


@pytest.mark.parametrize("characters_per_edit", [3, 5])
def test_finds_all_pairs_within_edit_distance(similar_texts, characters_per_edit):
    texts, blocks = similar_texts
    actual = (
        near_pairs(blocks, "text", 1 - 1 / characters_per_edit)
        .select("text_1", "text_2")
        .collect()
    )
    pairs = itertools.combinations(texts, 2)
    expected = [
        (a, b)
        for a, b in pairs
        if brute_force.edit_distance(a, b) * characters_per_edit <= max(len(a), len(b))
    ]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


@pytest.mark.parametrize(
    ("sides", "cutoff"), list(zip(SIDES.values(), [0.6, 1.0])), ids=SIDES
)
def test_pattern_counts_are_exact_for_searchable_comparators(
    spark, tune, sides, cutoff
):
    def field_agrees(a, b, name):
        x, y = brute_force.value(a, name), brute_force.value(b, name)
        if None in (x, y) or name not in comparators:
            return x is not None and x == y
        if name == "lastname":
            return 1 - brute_force.edit_distance(x, y) / max(len(x), len(y)) >= cutoff
        x, y = (set(text.split(" ")) - {""} for text in (x, y))
        return len(x & y) / max(1, len(x | y)) >= cutoff

    tune(crowded_above=12, worth_narrowing=0)
    custom_comparator = SearchableComparator(
        lambda a, b: word_overlap(b, a), overlapping_pairs
    )
    comparators = {
        "subname": word_overlap,
        "street": custom_comparator,
        "lastname": edit_similarity,
    }
    pairs = brute_force.candidate_pairs(*sides)
    expected = Counter(
        "".join(str(int(field_agrees(a, b, name))) for name in LINK_FIELDS)
        for a, b in pairs
    )
    counts_df = pattern_counts(
        create_blocks(spark, sides), Comparison(comparators=comparators, cutoff=cutoff)
    )
    assert dict(counts_df.select("pattern", "n_pairs").collect()) == expected


def test_word_overlap_counts_avoid_pair_enumeration_in_oversized_block(spark):
    """Every street contains the token ST; enumerating all five billion pairs would be too slow for a test."""
    street_expr = "concat_ws(' ', id DIV 2, 'N' || id DIV 2 % 5000, 'ST', IF(id % 2 = 0, 'APT', NULL)) AS street"
    df = spark.range(100_000).selectExpr(
        "id AS row_id", "DATE'1900-01-01' AS dob", street_expr
    )
    counts_df = pattern_counts(
        Blocks(df), Comparison(["dob", "street"], {"street": word_overlap}, cutoff=0.75)
    )
    assert dict(counts_df.select("pattern", "n_pairs").collect()) == {
        "11": 50_000,
        "10": math.comb(100_000, 2) - 50_000,
    }


def test_subset_pruning_gives_exact_counts_for_twelve_low_cardinality_fields(
    spark, tune, monkeypatch
):
    def capture_subsets(*args):
        subset_dfs.append(runtime.checkpoint(shared_subsets(*args)))
        return subset_dfs[-1]

    tune(crowded_above=12, worth_narrowing=0, affordable=0)
    shared_subsets = census.shared_subsets
    subset_dfs = []
    fields = [f"field_{n}" for n in range(12)]
    monkeypatch.setattr(census, "shared_subsets", capture_subsets)
    values = np.random.default_rng(1).integers(20, size=(1000, 12))
    rows = [(n, 0, *row) for n, row in enumerate(values.tolist())]
    df = create_small_table(
        spark, rows, ", ".join(f"{name} int" for name in ["row_id", "dob", *fields])
    )
    bitmasks = ((values[:, None] == values) @ (1 << np.arange(12))[::-1])[
        np.triu_indices(1000, 1)
    ] | 1 << 12
    counts_df = pattern_counts(Blocks(df), Comparison(["dob", *fields]))
    assert dict(counts_df.select("bits", "n_pairs").collect()) == Counter(
        bitmasks.tolist()
    )
    assert subset_dfs[0].count() < 1000 * 2**12 / 10


def test_very_long_text_is_matched_without_segmentation(spark):
    """A segment search on a note pasted into a name field would generate more than a billion rows."""
    note = "".join(np.random.default_rng(6).choice(list("abcdefgh "), size=3000))
    texts = [note, note[:-1] + "!", note[1500:1520], "someone else"]
    rows = [(n, date(1980, 2, 3), text) for n, text in enumerate(texts)]
    blocks = Blocks(
        create_small_table(spark, rows, "row_id long, dob date, text string")
    )
    assert id_pairs(near_pairs(blocks, "text", 0.6)) == [[0, 1]]
    assert id_pairs(find_substring_pairs(blocks, "text")) == [[0, 2], [1, 2]]


def test_skewed_surname_is_counted_without_pair_enumeration(spark):
    """A third of the block shares one surname; enumerating its five billion pairs would be too slow for a test."""
    n_records = 300_000
    comparison = Comparison(["dob", "lastname", "medrec"])
    lastname_expr = "IF(id % 3 = 0, 'SMITH', string(id DIV 3)) AS lastname"
    df = spark.range(n_records).selectExpr(
        "id AS row_id", "DATE'1900-01-01' AS dob", lastname_expr, "id AS medrec"
    )
    n_same_surname_pairs = math.comb(n_records // 3, 2) + n_records // 3
    counts = dict(
        pattern_counts(Blocks(df), comparison).select("pattern", "n_pairs").collect()
    )
    assert counts == {
        "110": n_same_surname_pairs,
        "100": math.comb(n_records, 2) - n_same_surname_pairs,
    }


def test_exact_duplicates_are_counted_and_grouped_without_pair_enumeration(spark):
    """Enumerating all 45 billion pairs of duplicates would be too slow for a test."""
    n_duplicates, (record,) = 300_000, made_up.generate_link_records(1, seed=1)
    record_df = create_blocks(spark, [[record]]).left
    duplicates_df = record_df.withColumn(
        "row_id", explode(sequence(lit(1), lit(n_duplicates)))
    ).repartition(8)

    counts = (
        pattern_counts(Blocks(duplicates_df), BY_CONTAINMENT)
        .select("pattern", "n_pairs")
        .collect()
    )
    assert counts == [
        (brute_force.pattern(record, record), n_duplicates * (n_duplicates - 1) // 2)
    ]
    groups_df = Resolver(
        WeightRule(AgreementRates.assumed(dict.fromkeys(LINK_FIELDS, 100)))
    ).groups(RecordSet.of(duplicates_df))
    assert groups_df.groupBy("group_id", "group_size").count().collect() == [
        (1, n_duplicates, n_duplicates)
    ]


def test_supports_pandas_udf_comparator(spark, odd_dir):
    @pandas_udf("double")
    def has_same_length(a: pd.Series, b: pd.Series) -> pd.Series:
        return (a.str.len() == b.str.len()).astype(float).where(a.notna() & b.notna())

    pairs = pairing.custom_comparator_pairs(
        spark, odd_dir, has_same_length, ["lastname"], prepare=None
    ).collect()
    surnames = {
        record["row_id"]: brute_force.value(record, "lastname")
        for record in made_up.generate_edge_case_tables()["clean_labs"]
    }
    for pair in pairs:
        a, b = surnames[pair.id1], surnames[pair.id2]
        assert pair.cmp_lastname == (a and b and float(len(a) == len(b)))
        assert pair.pattern[LINK_FIELDS.index("lastname")] == str(
            int(pair.cmp_lastname or 0)
        )


def test_rejects_comparator_for_unknown_field():
    with pytest.raises(ValueError, match="nickname"):
        Comparison(comparators={"nickname": levenshtein})
