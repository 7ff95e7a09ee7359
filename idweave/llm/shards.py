"""Store token ids as binary shards in training order, so that a trainer can read them sequentially.

    shard-00000000.bin ...   contiguous fixed-length sequences of little-endian unsigned token ids
    index/                   Parquet, per write wave: each sequence's location, checksum and document boundaries
    plan/                    the write settings, so that an interrupted job resumes with the same ones
    manifest.json            the ``Layout``; written last, so a folder without it is incomplete

A keyed permutation assigns each sequence a slot (its position in training order), and each shard holds a range of
slots. A slot's file and byte offset are computed directly, so a trainer can resume at any step with a single seek.
"""

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bit_xor, col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from idweave.functions.barriers import with_pushdown_barrier
from idweave.llm.batches import as_list
from idweave.llm.cluster import freeing_shuffles, ship_library
from idweave.llm.feistel import Permutation
from idweave.llm.packing import PackedCorpus
from idweave.sources import datasets
from idweave.sources.files import find, qualify_path, write_json

_SEQUENCES_AT_A_TIME = 1024

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_INDEX = pa.schema(
    {
        "slot": pa.int64(),
        "sequence_id": pa.int64(),
        "shard": pa.int64(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Layout:
    """Metadata required to read a folder of shards."""

    n_sequences: int
    n_tokens: int
    length: int
    id_type: str
    pad_id: int
    sequences_per_shard: int
    key: str

    @property
    def n_shards(self) -> int:
        """Number of shard files. Only the last one can be smaller than the others."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.length * np.dtype(self.id_type).itemsize

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the shard number and byte offset of a slot."""
        shard, position = divmod(slot, self.sequences_per_shard)
        return shard, position * self.stride


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def arrow_uri(uri: str) -> str:
    """Convert a Spark URI to its PyArrow equivalent."""
    scheme, colon, rest = uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def require_reachable(spark: SparkSession, folder: str) -> None:
    """Fail fast if PyArrow cannot access ``folder``, rather than after tokenizing the whole corpus."""
    fs, path = FileSystem.from_uri(arrow_uri(qualify_path(spark, folder)))
    fs.get_file_info(path)


def write_shards(
    packed: PackedCorpus,
    folder: str,
    key: str,
    sequences_per_shard: int = 8192,
    pad_id: int = 0,
    n_waves: int = 2,
) -> DataFrame:
    """Write the sequences, permuted by ``key``, to a new ``folder`` shared by all executors and return the index.

    The index has one row per sequence: ``slot``, ``sequence_id``, ``shard``, ``byte_offset``, ``n_tokens`` excluding
    padding, the ``crc32`` of its stored bytes, and the integer ``doc_ids`` and ``doc_offsets`` of its pieces.
    Null or duplicate ids and null, empty or long texts are handled upstream by ``pack``. The one partial sequence is
    padded with ``pad_id``. Empty input produces no shards, but still writes a manifest and an empty index.

    Shards are written in ``n_waves`` ranges to limit how much shuffle data is on the executors' disks at once.
    Rerunning an interrupted job skips the completed waves, provided that the sequences and settings are unchanged.
    """
    spark = packed.pieces.sparkSession
    existing_entries = find(spark, folder, "*")
    if existing_entries and (
        "manifest.json" in existing_entries or "plan" not in existing_entries
    ):
        raise FileExistsError(f"{folder} is not empty")
    ship_library(spark)
    layout = Layout(
        packed.n_sequences,
        packed.n_tokens,
        packed.length,
        packed.id_type.str,
        pad_id,
        sequences_per_shard,
        key,
    )
    permutation = Permutation(layout.n_sequences, key)
    uri = arrow_uri(qualify_path(spark, folder))
    fingerprint = packed.pieces.agg(
        bit_xor(xxhash64("doc_id", "start", "sequence_id", "offset"))
    ).first()[0]
    datasets.pin_settings(
        spark,
        folder,
        asdict(layout) | {"n_waves": n_waves, "places": fingerprint},
        "plan",
    )

    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.slots(sequence_ids.to_numpy()))

    slot = with_pushdown_barrier(assign_slots("sequence_id"))
    pieces = packed.pieces.select(
        slot.alias("slot"), "sequence_id", "offset", col("doc_id").cast("long"), "ids"
    )
    shard = expr(f"slot DIV {sequences_per_shard}")
    shards_per_wave = max(1, -(-layout.n_shards // n_waves))
    for first_shard in range(0, max(1, layout.n_shards), shards_per_wave):
        if datasets.is_saved(
            spark, index_path := f"{folder}/index/from-{first_shard:08d}"
        ):
            continue
        # Slots are contiguous, so the partition boundaries are known exactly and need no sampling.
        wave_pieces = pieces.where(
            shard.between(first_shard, first_shard + shards_per_wave - 1)
        )
        partitioned = wave_pieces.repartitionById(
            shards_per_wave, (shard - first_shard).cast("int")
        ).sortWithinPartitions("slot", "offset")
        index = partitioned.mapInArrow(
            lambda batches: _write_range(batches, uri, layout),
            from_arrow_schema(_INDEX),
        )
        with freeing_shuffles(spark):
            datasets.save(index, index_path)
    write_json(spark, f"{folder}/manifest.json", asdict(layout))
    return read_index(spark, folder)


def _write_range(
    batches: Iterator[pa.RecordBatch], uri: str, layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Write sorted pieces to shard files and yield their index rows.

    Each shard is written to a temporary file and renamed once complete. Task retries are idempotent, so a lost
    executor leaves at most a hidden temporary file behind.
    """
    fs, folder = FileSystem.from_uri(uri)
    pieces = (
        piece
        for batch in batches
        for piece in zip(
            *map(as_list, batch.columns[:3]),
            batch["doc_id"].to_pylist(),
            as_list(batch["ids"]),
        )
    )
    for shard, shard_pieces in groupby(
        pieces, lambda piece: piece[0] // layout.sequences_per_shard
    ):
        fs.create_dir(folder)
        temp_path = f"{folder}/.{shard_name(shard)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for index_rows in batched(
                _write_sequences(shard_pieces, file, layout), _SEQUENCES_AT_A_TIME
            ):
                yield pa.record_batch(
                    [list(column) for column in zip(*index_rows)], schema=_INDEX
                )
        fs.move(temp_path, f"{folder}/{shard_name(shard)}")


def _write_sequences(
    pieces: Iterable[tuple], file: pa.NativeFile, layout: Layout
) -> Iterator[tuple]:
    pad_bytes = np.array(layout.pad_id, layout.id_type).tobytes()
    for (slot, sequence_id), sequence_pieces in groupby(pieces, itemgetter(0, 1)):
        _, _, offsets, doc_ids, ids = zip(*sequence_pieces)
        n_tokens = sum(map(len, ids)) // len(pad_bytes)
        record = b"".join([*ids, pad_bytes * (layout.length - n_tokens)])
        file.write(record)
        yield slot, sequence_id, *layout.locate(slot), n_tokens, zlib.crc32(
            record
        ), doc_ids, offsets


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder of shards."""
    wave_paths = datasets.current_versions(spark, f"{folder}/index")
    return spark.read.schema(from_arrow_schema(_INDEX)).parquet(*wave_paths.values())


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. ``folder`` is a URI or an absolute path."""
    fs, path = FileSystem.from_uri(arrow_uri(folder))
    with fs.open_input_stream(f"{path}/manifest.json") as manifest:
        layout = Layout(**json.loads(manifest.read()))
    first_shard, offset = layout.locate(first_slot)
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as file:
            file.seek(offset if shard == first_shard else 0)
            while block := file.read(layout.stride * _SEQUENCES_AT_A_TIME):
                yield from np.frombuffer(block, layout.id_type).reshape(
                    -1, layout.length
                )
