"""Term frequency adjustments for agreement weights (Winkler, 1989).

The standard weight treats all matching values of a field equally. But a care home's phone number, a common surname or
the default birth date is shared by many unrelated people, while a rare value is stronger evidence than average.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log2, min_by, struct, when

from idweave.operators.lookup import lookup
from idweave.operators.profiling import unpivot_fields
from idweave.operators.weights import AgreementRates, round_weight
from idweave.runtime import checkpoint

_VALUE_KEY = ("field_name", "field_value")


def compute_frequency_adjustments(
    pairs: DataFrame, records: DataFrame, rates: AgreementRates, *pair_key: str
) -> DataFrame:
    """Return, per ``pair_key``, the ``adjustment`` to the pair's weight under ``rates`` and its ``weakest_field``.

    For each field that matches exactly, the value's relative frequency in the prepared ``records`` replaces the
    field's ``u`` probability. The weakest field has the lowest adjustment. Pairs with no exact match are omitted.
    """
    fields = list(rates.u)
    shared = pairs.selectExpr(
        *pair_key,
        *(f"IF({name}_1 = {name}_2, {name}_1, NULL) AS {name}" for name in fields),
    )
    agreements = unpivot_fields(checkpoint(shared), fields, by=pair_key).filter(
        "field_value IS NOT NULL"
    )
    value_counts = (
        unpivot_fields(records, fields)
        .groupBy(*_VALUE_KEY)
        .agg(count("*").alias("n_holders"))
    )

    u = coalesce(*(when(col("field_name") == name, rates.u[name]) for name in fields))
    adjustment = log2(u * records.count() / col("n_holders"))
    weakest = min_by("field_name", struct(round_weight(adjustment), "field_name"))
    # Nearly all pairs agree on state, so this join has hot keys.
    with_counts = lookup(agreements, value_counts, _VALUE_KEY)
    return with_counts.groupBy(*pair_key).agg(
        F.sum(adjustment).alias("adjustment"), weakest.alias("weakest_field")
    )
