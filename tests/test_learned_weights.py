"""Tests the jobs that use EM estimates against a brute-force pairwise reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from idweave.plans import inputs_sql, review_sql, weighting
from idweave.schema import LINK_FIELDS
from tests import brute_force
from tests.support import assert_same_rows, sql_rows


class WeightedPairs:
    """All candidate pairs for the given records, with their Fellegi-Sunter, EpiLink and EM weights."""

    def __init__(self, records):
        pairs = brute_force.candidate_pairs(records)
        counts = brute_force.distinct_counts(records)
        patterns = [brute_force.pattern(a, b) for a, b in pairs]
        self.ids = [tuple(sorted((a["row_id"], b["row_id"]))) for a, b in pairs]
        self.m, self.u, self.match_share = brute_force.em_fit(patterns, counts)
        self.fs = [brute_force.fs_weight(pattern, counts) for pattern in patterns]
        self.epi = [brute_force.epi_weight(pattern, counts) for pattern in patterns]
        self.em = [
            brute_force.log_odds(pattern[1:], self.m, self.u) for pattern in patterns
        ]
        self.probability = [
            brute_force.match_probability(weight, self.match_share)
            for weight in self.em
        ]


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def labs(data_dir):
    return WeightedPairs(sql_rows("FROM clean_labs", data_dir))


def test_em_parameters(spark, data_dir, labs):
    rates = zip(LINK_FIELDS[1:], labs.m, labs.u)
    expected = [
        {"field_name": name, "m": m, "u": u, "match_share": labs.match_share}
        for name, m, u in rates
    ]
    assert_same_rows(weighting.em_parameters(spark, data_dir), expected)


def test_em_weights(spark, data_dir, labs):
    expected = [
        {"id1": id1, "id2": id2, "weight": weight, "match_probability": probability}
        for (id1, id2), weight, probability in zip(labs.ids, labs.em, labs.probability)
    ]
    assert_same_rows(weighting.em_weights(spark, data_dir), expected, tolerance=1e-6)


def test_compare_weight_rules(spark, data_dir, labs):
    label_by_pair = {
        (row["id1"], row["id2"]): row["is_match"]
        for row in sql_rows(review_sql.MERGED_LABELS, data_dir)
    }
    label_counts = defaultdict(Counter)
    for ids, fs, probability, epi in zip(labs.ids, labs.fs, labs.probability, labs.epi):
        label_counts[
            round(fs, 6) >= 20, round(probability, 6) >= 0.5, round(epi, 6) >= 0.4
        ][label_by_pair[ids]] += 1
    expected = [
        (*decisions, counts.total(), counts[1], counts[0])
        for decisions, counts in label_counts.items()
    ]
    assert sorted(weighting.compare_weight_rules(spark, data_dir).collect()) == sorted(
        expected
    )


def test_combined_weight_report(spark, data_dir):
    combined_pairs = WeightedPairs(sql_rows(inputs_sql.COMBINED_RECORDS, data_dir))
    bins = defaultdict(list)
    for method in ("fs", "em", "epi"):
        for weight in (round(weight, 6) for weight in getattr(combined_pairs, method)):
            bins[
                method, math.floor(weight * 10 if method == "epi" else weight / 10)
            ].append(weight)
    expected = [
        {
            "method": method,
            "bin_no": bin_no,
            "n_pairs": len(weights),
            "min_weight": min(weights),
            "max_weight": max(weights),
        }
        for (method, bin_no), weights in bins.items()
    ]
    assert_same_rows(
        weighting.combined_weight_report(spark, data_dir), expected, tolerance=2e-6
    )
