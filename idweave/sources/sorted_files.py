"""Parquet files sorted by key, supporting key lookups without a full scan.

Each file holds a key range in small pages. Parquet stores min/max statistics for every page, so predicate pushdown
skips, across all columns, the pages that cannot contain a lookup key.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from idweave.runtime import broadcast_if_small
from idweave.tuning import Tuning

_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 200,
    "parquet.dictionary.page.size": 32 << 10,
}

# Dictionary filtering reads a row group's dictionary once per lookup key, which costs more than it saves.
READ_OPTIONS = {"parquet.filter.dictionary.enabled": False}

# A scan's filter must fit in one codegen method. The product of these limits caps the keys collected to the driver.
_KEYS_PER_SCAN, _MAX_SCANS = 1024, 16

# Spark pushes a longer IN list down as a single predicate, and Parquet then skips pages only by its min and max.
_KEYS_PER_LIST = 10

_TEXT_KEY_BYTES, _OTHER_KEY_BYTES = 128, 32


def write_sorted(df: DataFrame, folder: str, *key: str) -> None:
    """Write ``df`` range-partitioned and sorted by ``key``; a hot key can span files. ``df`` is evaluated twice."""
    sorted_df = df.repartitionByRange(*key, xxhash64(*df.columns)).sortWithinPartitions(
        *key
    )
    sorted_df.write.options(**_WRITE_OPTIONS).parquet(folder)


def should_push_down_keys(spark: SparkSession, n_keys: int, n_bytes: int) -> bool:
    """Return whether pushing down ``n_keys`` keys is within limits and cheaper than a full scan of ``n_bytes``."""
    return n_keys <= min(
        n_bytes / max(1, Tuning.of(spark).bytes_per_lookup), _KEYS_PER_SCAN * _MAX_SCANS
    )


class LookupKeys:
    """The distinct values, including null, of ``key``, which must be a short string, integer or date column."""

    def __init__(self, df: DataFrame, key: str) -> None:
        self._key = key
        self._values = df.select(col(key).alias("_sought")).distinct()
        self._kind, self._count = self._values.dtypes[0][1], self._values.count()

    def rows_of(self, scan: DataFrame, n_bytes: int) -> DataFrame:
        """Filter a scan of sorted files totaling ``n_bytes`` to the rows with these keys.

        The keys are pushed down if they are few relative to the data size. Otherwise this falls back to a full scan
        and a semi join, which still avoids a shuffle if the keys are small enough to broadcast.
        """
        if should_push_down_keys(scan.sparkSession, self._count, n_bytes):
            return reduce(DataFrame.union, map(scan.where, self._filters))
        key_bytes = _TEXT_KEY_BYTES if self._kind == "string" else _OTHER_KEY_BYTES
        lookup_keys = broadcast_if_small(self._values, self._count, key_bytes)
        return scan.join(
            lookup_keys, col(self._key).eqNullSafe(col("_sought")), "left_semi"
        )

    @cached_property
    def _filters(self) -> list[str]:
        # Hex-encode the keys so that the SQL literals need no escaping.
        encoded = self._values.select(
            "_sought", F.hex(col("_sought").cast("string"))
        ).collect()
        non_null = sorted(row for row in encoded if row[0] is not None)
        literals = [
            f"CAST(string(X'{hex_key}') AS {self._kind})" for _, hex_key in non_null
        ]
        first, *rest = [
            self._search(chunk) for chunk in batched(literals, _KEYS_PER_SCAN)
        ] or ["false"]
        return [
            (
                f"{self._key} IS NULL OR {first}"
                if len(non_null) < len(encoded)
                else first
            ),
            *rest,
        ]

    def _search(self, literals: Sequence[str]) -> str:
        """Build a SQL predicate that binary-searches the sorted keys, to reduce comparisons per scanned row."""
        if len(literals) <= _KEYS_PER_LIST:
            return f"{self._key} IN ({', '.join(literals)})"
        middle = len(literals) // 2
        lower = self._search(literals[:middle])
        upper = self._search(literals[middle:])
        return f"({self._key} < {literals[middle]} AND {lower} OR {self._key} >= {literals[middle]} AND {upper})"
