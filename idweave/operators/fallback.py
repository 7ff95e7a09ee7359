"""Fallback matching for pairs that birth date blocking misses due to a mistyped, missing or placeholder date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from idweave.functions.dates import are_dates_compatible
from idweave.operators.blocking import Blocks, Key
from idweave.operators.matching import WeightRule

# Each key combines an identifier with a name, since households share phones and unrelated people share an ssn4.
FALLBACK_KEYS: tuple[Key, ...] = (
    ("ssn4", "lastname_sdx"),
    ("phonenumber", "firstname_sdx"),
    ("subname", "zipcode"),
)


@dataclass(frozen=True)
class FallbackRule(WeightRule):
    """A weight rule that also requires compatible birth dates.

    A parent and child with the same name and address score as high as a true match; birth dates distinguish them.
    """

    inspected_fields = ("dob",)

    @classmethod
    def like(cls, rule: WeightRule) -> "FallbackRule":
        """Create a fallback rule with the same weights and threshold as ``rule``."""
        return cls(rule.rates, rule.threshold, rule.comparison)

    def accept(self, blocks: Blocks, with_self: bool) -> DataFrame:
        """Return the accepted pairs, with their match weight as ``score``."""
        return (
            super()
            .accept(blocks, with_self)
            .filter(are_dates_compatible(col("dob_1"), col("dob_2")))
        )
