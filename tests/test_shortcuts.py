"""End-to-end job tests for the optimized code paths used on very large blocks."""

import pytest

from idweave.plans import handover, linkage, pairing, people, review, weighting
from idweave.streaming import linking
from tests.expected_sql import EXPECTED
from tests.support import assert_same_rows, sql_rows

# Together, these jobs cover every large-block optimization.
OPTIMIZED_JOBS = [
    pairing.lab_dedup_pairs,
    pairing.lab_registry_pairs,
    pairing.multi_key_pairs,
    pairing.name_comparator_agreement,
    weighting.weight_histogram,
    linkage.link_then_dedup,
    linkage.person_id_merges,
    linkage.contested_links,
    people.link_labs_to_registry,
    people.person_group_conflicts,
    handover.resume_from_saved_inputs,
    review.review_audit,
    linking.stream_dedup_pairs,
    linking.stream_link_to_existing,
    linking.stream_person_groups,
]


@pytest.mark.parametrize("job", OPTIMIZED_JOBS)
def test_large_block_optimizations_preserve_results(spark, odd_dir, tune, job):
    tune()
    assert_same_rows(job(spark, odd_dir), sql_rows(EXPECTED[job], odd_dir))
