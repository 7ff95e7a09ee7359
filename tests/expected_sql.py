"""Reference queries for the jobs whose expected output can be expressed in SQL."""

from idweave.plans import (
    audits,
    audits_sql,
    backtest,
    backtest_sql,
    cleaning,
    cleaning_sql,
    handover,
    handover_sql,
    linkage,
    linkage_sql,
    pairing,
    pairing_sql,
    people,
    people_sql,
    preparation,
    preparation_sql,
    recovery,
    recovery_sql,
    review,
    review_sql,
    surveillance,
    surveillance_sql,
    validation,
    validation_sql,
    weighting,
    weighting_sql,
)
from idweave.streaming import linking, linking_sql, tallies, tallies_sql

EXPECTED = {
    preparation.prepare_new_labs: preparation_sql.PREPARED_NEW_LABS,
    preparation.prepare_existing_labs: preparation_sql.PREPARED_EXISTING_LABS,
    preparation.prepare_registry: preparation_sql.PREPARED_REGISTRY,
    preparation.drop_missing_birth_dates: preparation_sql.REGISTRY_WITH_BIRTH_DATES,
    preparation.stack_feeds: preparation_sql.STACKED_FEEDS,
    preparation.sort_new_labs: preparation_sql.SORTED_NEW_LABS,
    cleaning.fill_blank_attributes: cleaning_sql.FILLED_ATTRIBUTES,
    cleaning.standardize_names: cleaning_sql.STANDARD_NAMES,
    cleaning.phonetic_keys: cleaning_sql.PHONETIC_KEYS,
    cleaning.standardize_phones: cleaning_sql.STANDARD_PHONES,
    cleaning.standardize_ssns: cleaning_sql.STANDARD_SSNS,
    cleaning.standardize_addresses: cleaning_sql.STANDARD_ADDRESSES,
    cleaning.standardize_birth_dates: cleaning_sql.STANDARD_BIRTH_DATES,
    cleaning.standardize_sex: cleaning_sql.STANDARD_SEX,
    cleaning.recode_county: cleaning_sql.RECODED_COUNTIES,
    cleaning.invalid_name_rejects: cleaning_sql.NAME_REJECTS,
    audits.feed_attrition: audits_sql.FEED_ATTRITION,
    audits.repeated_row_ids: audits_sql.REPEATED_ROW_IDS,
    audits.missing_value_counts: audits_sql.MISSING_VALUE_COUNTS,
    audits.column_profile: audits_sql.COLUMN_PROFILE,
    audits.field_frequencies: audits_sql.FIELD_FREQUENCIES,
    audits.audit_model_inputs: audits_sql.MODEL_INPUT_DRIFT,
    audits.block_sizes: audits_sql.BLOCK_SIZES,
    audits.blocking_key_report: audits_sql.BLOCKING_KEY_COSTS,
    pairing.lab_dedup_pairs: pairing_sql.LAB_PAIRS_BY_CONTAINMENT,
    pairing.lab_pairs_edit_similarity: pairing_sql.LAB_PAIRS_BY_EDIT_SIMILARITY,
    pairing.registry_dedup_pairs: pairing_sql.REGISTRY_PAIRS,
    pairing.lab_registry_pairs: pairing_sql.LAB_REGISTRY_PAIRS,
    pairing.custom_comparator_pairs: pairing_sql.LAB_PAIRS_BY_WORD_OVERLAP,
    pairing.multi_key_pairs: pairing_sql.MULTI_KEY_PAIRS,
    pairing.pattern_counts_by_source: pairing_sql.PATTERN_COUNTS_BY_SOURCE,
    pairing.name_comparator_agreement: pairing_sql.NAME_COMPARATOR_AGREEMENT,
    weighting.fs_weights: weighting_sql.FELLEGI_SUNTER_WEIGHTS,
    weighting.epi_weights: weighting_sql.EPILINK_WEIGHTS,
    weighting.weight_histogram: weighting_sql.WEIGHT_HISTOGRAM,
    weighting.threshold_sweep: weighting_sql.THRESHOLD_SWEEP,
    review.review_sheet: review_sql.REVIEW_SHEET,
    review.merge_review_labels: review_sql.MERGED_LABELS,
    review.review_audit: review_sql.REVIEW_STATUSES,
    review.verdict_reliability: review_sql.VERDICT_RELIABILITY,
    review.pattern_label_coverage: review_sql.PATTERN_LABEL_COVERAGE,
    validation.leave_one_out_patterns: validation_sql.LEAVE_ONE_OUT_ERRORS,
    linkage.link_then_dedup: linkage_sql.PERSON_ASSIGNMENTS,
    linkage.link_to_existing: linkage_sql.BEST_LINKS,
    linkage.dedup_unlinked: linkage_sql.NEW_PEOPLE,
    linkage.person_id_merges: linkage_sql.PERSON_ID_MERGES,
    linkage.contested_links: linkage_sql.CONTESTED_LINKS,
    linkage.sender_link_rates: linkage_sql.SENDER_LINK_RATES,
    linkage.merge_into_existing: linkage_sql.MERGED_STORE,
    recovery.link_across_birth_dates: recovery_sql.PEOPLE_ACROSS_BIRTH_DATES,
    recovery.birth_date_conflicts: recovery_sql.BIRTH_DATE_CONFLICTS,
    recovery.rebuild_person_ids: recovery_sql.REBUILT_PERSON_IDS,
    backtest.backtest_linkage: backtest_sql.RECOVERED_PERSON_IDS,
    people.link_labs_to_registry: people_sql.REGISTRY_LINKS,
    people.reweigh_registry_links: people_sql.REWEIGHED_REGISTRY_LINKS,
    people.lab_person_groups: people_sql.PERSON_GROUPS,
    people.person_master_records: people_sql.MASTER_RECORDS,
    people.person_group_conflicts: people_sql.GROUP_CONFLICTS,
    surveillance.people_tested_by_week: surveillance_sql.PEOPLE_BY_WEEK,
    handover.export_model_inputs: handover_sql.MODEL_INPUT_TOTALS,
    handover.resume_from_saved_inputs: handover_sql.REGISTRY_LINK_PATTERNS,
    handover.pair_set_store: handover_sql.PRIOR_PAIRS,
    tallies.stream_prepare_new_labs: tallies_sql.RECORD_VERSIONS,
    tallies.stream_feed_quality: tallies_sql.FEED_QUALITY,
    tallies.stream_review_labels: tallies_sql.LATEST_LABELS,
    linking.stream_dedup_pairs: linking_sql.COMPLETED_PAIRS,
    linking.stream_link_to_existing: linking_sql.LINKS_UNDER_FIXED_WEIGHTS,
    linking.stream_person_groups: linking_sql.GROUPS_UNDER_FIXED_WEIGHTS,
}
