"""Small test corpora and shared helpers. All texts are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from idweave.llm.tokenizer import DEFAULT_FILE
from idweave.runtime import create_small_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row hash content kept group node count part ids start length offset score text_sha256 n_tokens n_bytes "
    "spans term toxic item_id signature value party rendered"
).split()

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "Twice the same row"),
    (5, "Twice the same row"),
    (6, "The same id"),
    (6, "with another text"),
    (None, "No id at all"),
    (None, "No id at all"),
    (7, "Ünïcödé \u00a0 日本語 😀 \x00 <|endoftext|> it's"),
    (8, "A very long text. " * 20_000),
    (9, "x" * 100_000),
]


def create_documents_df(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    documents_df = create_small_table(spark, rows, "doc_id long, text string")
    return (
        documents_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else documents_df
    )


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ba ke li mo nu ra se ti vo zu an er in on ul sha".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def sort_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
