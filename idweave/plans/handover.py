"""Export model inputs and pair sets as self-contained snapshots that downstream jobs can resume from."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType

from idweave.operators import profiling
from idweave.operators.blocking import Blocks
from idweave.operators.census import compute_pattern_coverage
from idweave.operators.comparison import BY_CONTAINMENT, prepare_for_comparison
from idweave.operators.feeds import LAB_RECORD_COLUMNS, union_with_source
from idweave.operators.labels import with_records
from idweave.operators.standardize import with_birth_parts
from idweave.operators.weights import AgreementRates
from idweave.plans import inputs
from idweave.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    create_small_table,
)
from idweave.schema import BIRTH_PARTS, LINK_FIELDS, TABLES, schema_of
from idweave.sources import datasets
from idweave.sources.pair_sets import PairSets, load_pair_sets, save_pair_sets
from idweave.sources.tables import read_table

MODEL_INPUT_SCHEMAS = {
    "labs": schema_of(*TABLES["clean_labs"].names, *BIRTH_PARTS),
    "existing": StructType(
        [StructField("row_id", StringType()), *schema_of(*LAB_RECORD_COLUMNS[1:])]
    ),
    "registry": schema_of("row_id", *LINK_FIELDS, *BIRTH_PARTS),
    **dict.fromkeys(inputs.PRIOR_RECORD_SETS, TABLES["prior_records"]),
}


def _build_model_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "labs":
        return with_birth_parts(read_table(spark, data_dir, "clean_labs"))
    if name == "existing":
        return inputs.load_existing_records(spark, data_dir)
    if name == "registry":
        return inputs.load_registry_records(spark, data_dir)
    return read_table(spark, data_dir, "prior_records").filter(
        col("record_set") == name
    )


def save_model_input(
    spark: SparkSession, data_dir: str, out_dir: str, name: str
) -> None:
    """Write one of the datasets in ``MODEL_INPUT_SCHEMAS`` as CSV."""
    datasets.save_csv(_build_model_input(spark, data_dir, name), f"{out_dir}/{name}")


def load_model_input(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a saved model input with its declared schema so that identifiers remain strings."""
    return datasets.load_csv(spark, f"{out_dir}/{name}", MODEL_INPUT_SCHEMAS[name])


def export_model_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three feeds and three prior training sets as CSV and return control totals of the written files."""
    out_dir = out_dir or new_scratch_path(spark, "model-inputs")
    run_concurrently(
        spark,
        *(
            partial(save_model_input, spark, data_dir, out_dir, name)
            for name in MODEL_INPUT_SCHEMAS
        ),
    )
    saved = {
        name: load_model_input(spark, out_dir, name).select(*LINK_FIELDS)
        for name in MODEL_INPUT_SCHEMAS
    }
    totals = profiling.compute_control_totals(
        union_with_source(saved, "data_set"), by=["data_set"]
    )
    dataset_fields = create_small_table(
        spark, product(saved, LINK_FIELDS), "data_set string, field_name string"
    )
    return dataset_fields.join(totals, dataset_fields.columns, "left").fillna(0)


def score_saved_inputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compute each pattern's pair count, record counts and weight using only the saved ``labs`` and ``registry``."""
    prepared = (
        prepare_for_comparison(load_model_input(spark, out_dir, name))
        for name in ("labs", "registry")
    )
    labs, cases = run_concurrently(
        spark, *(partial(checkpoint, records) for records in prepared)
    )
    patterns, n_distinct = run_concurrently(
        spark,
        lambda: compute_pattern_coverage(Blocks(labs, cases), BY_CONTAINMENT),
        lambda: profiling.distinct_value_counts(labs, cases),
    )
    patterns = patterns.withColumnsRenamed({"n_left": "n_labs", "n_right": "n_cases"})
    weight = AgreementRates.assumed(n_distinct).weight()
    return BY_CONTAINMENT.spell_out(patterns).select(
        "pattern", "n_pairs", "n_labs", "n_cases", weight.alias("weight")
    )


def resume_from_saved_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score lab-to-registry pairs from the inputs in ``out_dir``, first writing any that are missing or incomplete."""
    out_dir = out_dir or new_scratch_path(spark, "model-inputs")
    missing_inputs = [
        name
        for name in ("labs", "registry")
        if not datasets.is_saved(spark, f"{out_dir}/{name}")
    ]
    run_concurrently(
        spark,
        *(
            partial(save_model_input, spark, data_dir, out_dir, name)
            for name in missing_inputs
        ),
    )
    return score_saved_inputs(spark, out_dir)


def _build_prior_pair_sets(spark: SparkSession, data_dir: str) -> PairSets:
    records = read_table(spark, data_dir, "prior_records")
    pairs = read_table(spark, data_dir, "prior_pairs")
    # A pair set includes the records of its sides (link_1 and link_2 for link) and any others its pairs reference.
    side_ids = records.selectExpr(
        "regexp_replace(record_set, '_[12]$', '') AS pair_set", "row_id"
    )
    referenced_ids = pairs.selectExpr("pair_set", "explode(array(id1, id2)) AS row_id")
    set_records = checkpoint(
        side_ids.union(referenced_ids).distinct().join(records, "row_id")
    )

    compared = BY_CONTAINMENT.compare(
        with_records(pairs, prepare_for_comparison(records), "left")
    )
    pattern_expr = "IF(row_id_1 IS NULL OR row_id_2 IS NULL, NULL, pattern) AS pattern"
    values = profiling.unpivot_fields(
        prepare_for_comparison(set_records, ["pair_set"]), by=["pair_set"]
    ).distinct()
    return PairSets(
        records=set_records,
        pairs=compared.selectExpr(
            *pairs.columns, *BY_CONTAINMENT.score_columns, pattern_expr
        ),
        frequencies=values.groupBy("pair_set", "field_name").agg(
            expr("1 / count(*) AS frequency")
        ),
    )


def pair_set_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the prior models' labelled pairs and their records as ``pair_sets`` and return the reloaded pairs."""
    path = f"{out_dir or new_scratch_path(spark, 'pair-sets')}/pair_sets"
    save_pair_sets(_build_prior_pair_sets(spark, data_dir), path)
    loaded = load_pair_sets(spark, path)
    pairs_with_names = with_records(
        loaded.pairs, loaded.records.select("row_id", "subname").distinct(), "left"
    )
    return pairs_with_names.select(
        *TABLES["prior_pairs"].names, "pattern", "subname_1", "subname_2"
    )


JOBS = (export_model_inputs, resume_from_saved_inputs, pair_set_store)
