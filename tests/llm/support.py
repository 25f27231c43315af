"""Shared test data and helpers for the corpus operator tests."""

from __future__ import annotations

import os
import random
import zlib
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from brookmill.llm.tables import SCHEMAS

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row words word hash start end length hits spans found term entity fingerprint group first copy score label "
    "draw block segment origin text_hash ids vector scaled lane rank a.b"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate seeded synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vo du pel sha ni or zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two WORDS"),
    (
        6,
        "\ufeffÉcole İstanbul STRAẞE ΟΔΟΣ e\u0301 \u0301x 日本語 😀\u00a0nbsp\u2028line \x00 \x1f",
    ),
    (7, "it's ~ a~b ~~ <|endoftext|> 3.14, 'll... \\"),
    (8, generate_text(40, seed=8)),
    (8, generate_text(40, seed=8)),
    (8, generate_text(30, seed=88)),
    (None, generate_text(25, seed=9)),
    (None, None),
    (-(1 << 63), "12345 !!!"),
    ((1 << 63) - 1, generate_text(60_000, seed=10)),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_COLUMNS if name not in df.columns),
    )


def collect_id_text_pairs(df: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs, asserting that any clashing columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS if name in row
    )
    return [(row["doc_id"], row["text"]) for row in rows]


@cache
def load_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(text: str | None, end_id: int) -> list[int]:
    return [*load_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


class Corpus:
    """A directory of Parquet corpus tables that can also be queried with DuckDB."""

    def __init__(self, directory: Path):
        self.path = str(directory)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def texts(self) -> dict[int, str]:
        return {row["doc_id"]: row["text"] for row in self.rows("documents")}

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(name, pq.read_table(f"{self.path}/{name}.parquet"))
            return pa.table(connection.sql(sql))
