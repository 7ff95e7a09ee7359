"""Field-by-field comparison of record pairs.

A pair has the columns ``<field>_1`` and ``<field>_2``. Comparison adds a score ``cmp_<field>``, which is null
if either value is missing. The agreement pattern records which fields agree, both as a human-readable
string of 0s and 1s and as the integer bitmask ``bits`` used for grouping.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from idweave.functions.comparators import Comparator, containment, edit_similarity
from idweave.functions.text import NULL_TEXT
from idweave.schema import LINK_FIELDS


def missing_to_null(column: str, data_type: str) -> str:
    """Return a SQL expression that converts empty strings and the ``NULL_TEXT`` sentinel to null."""
    return (
        f"IF({column} IN ('', '{NULL_TEXT}'), NULL, {column})"
        if data_type == "string"
        else column
    )


def prepare_for_comparison(
    records: DataFrame,
    keep: Sequence[str] = ("row_id",),
    fields: Sequence[str] = LINK_FIELDS,
) -> DataFrame:
    """Select ``keep`` and ``fields``, normalizing missing values in ``fields`` to null.

    Normalizing once per record, before the join, leaves only a plain equality check per pair.
    """
    dtypes = dict(records.dtypes)
    return records.selectExpr(
        *keep, *(f"{missing_to_null(name, dtypes[name])} AS {name}" for name in fields)
    )


@dataclass(frozen=True)
class Comparison:
    """Configuration of the fields to compare and their comparators.

    A field without a comparator scores 1 if identical, else 0. A field agrees if its score is at least ``cutoff``.
    """

    fields: Sequence[str] = LINK_FIELDS
    comparators: Mapping[str, Comparator] = field(default_factory=dict)
    cutoff: float = 1.0

    def __post_init__(self) -> None:
        unknown_fields = set(self.comparators) - set(self.fields)
        if unknown_fields:
            raise ValueError(
                f"Comparators given for fields that are not compared: {sorted(unknown_fields)}"
            )
        if not 0 < self.cutoff <= 1:
            raise ValueError(
                f"The cutoff must be above 0 and at most 1, not {self.cutoff}"
            )

    @property
    def score_columns(self) -> tuple[str, ...]:
        """The score column names, in field order."""
        return tuple(f"cmp_{name}" for name in self.fields)

    @property
    def exact_fields(self) -> tuple[str, ...]:
        """The fields compared by exact equality."""
        return tuple(name for name in self.fields if name not in self.comparators)

    def bit(self, name: str) -> int:
        """Return the field's mask in ``bits``; the first field is the most significant bit."""
        return 1 << (len(self.fields) - 1 - self.fields.index(name))

    def bits_of(self, names: Collection[str]) -> int:
        """Return the agreement bitmask for ``names``, ignoring fields that are not compared."""
        return sum(self.bit(name) for name in self.fields if name in names)

    def compare(self, pairs: DataFrame, given: Collection[str] = ()) -> DataFrame:
        """Add the score columns, ``bits`` and ``pattern``. Unused columns are pruned and never computed.

        ``given`` lists the fields whose scores are already present in ``pairs``.
        """
        scored = pairs.withColumns(
            {
                f"cmp_{name}": self._score(name)
                for name in self.fields
                if name not in given
            }
        )
        bits = self._bits(lambda name: f"cmp_{name} >= {self.cutoff}D")
        return scored.withColumn("bits", bits).withColumn("pattern", self._pattern())

    def spell_out(self, patterns: DataFrame) -> DataFrame:
        """Decode ``bits`` into ``pattern`` and 0/1 score columns, so patterns can be weighted like pairs."""
        scores = (
            f"double(bits & {self.bit(name)} != 0) AS cmp_{name}"
            for name in self.fields
        )
        return patterns.selectExpr("*", *scores).withColumn("pattern", self._pattern())

    def identical_bits(self) -> Column:
        """Return the bitmask of fields that match exactly, ignoring the comparators."""
        return self._bits(lambda name: f"{name}_1 = {name}_2")

    def n_missing(self) -> Column:
        """Count the fields that are missing on either side of a compared pair."""
        return expr(" + ".join(f"int({score} IS NULL)" for score in self.score_columns))

    def exact_patterns(self, patterns: Collection[int]) -> np.ndarray:
        """Project agreement bitmasks onto the exact fields.

        Returns a boolean array with one axis per exact field (0 differs, 1 agrees), true where any pattern matches.
        """
        mask = np.zeros(1 << len(self.fields), dtype=bool)
        mask[list(patterns)] = True
        return mask.reshape((2,) * len(self.fields)).any(
            axis=tuple(map(self.fields.index, self.comparators))
        )

    def _score(self, name: str) -> Column:
        if name in self.comparators:
            return self.comparators[name](col(f"{name}_1"), col(f"{name}_2")).cast(
                "double"
            )
        return expr(f"double({name}_1 = {name}_2)")

    def _bits(self, agreement_sql: Callable[[str], str]) -> Column:
        return expr(
            " | ".join(
                f"IF({agreement_sql(name)}, {self.bit(name)}L, 0L)"
                for name in self.fields
            )
        )

    def _pattern(self) -> Column:
        return expr(f"lpad(bin(bits), {len(self.fields)}, '0')")


EXACT = Comparison()
BY_CONTAINMENT = Comparison(comparators={"subname": containment})

# Produces the same patterns as EXACT, which is cheaper when the scores are not needed.
BY_EDIT_SIMILARITY = Comparison(comparators={"subname": edit_similarity})
