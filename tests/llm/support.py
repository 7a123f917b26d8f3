"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cytotally.llm.corpus import WORD_PATTERN

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "ta"),
    "bb": ("sch", "ür", "eng", "pf", "ß"),
    "cc": ("да", "не", "ро", "ви"),
}

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "version",
    "key",
    "key_range",
    "code",
    "count",
    "runs",
    "lot",
    "grade",
    "a.b",
    "c d",
)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "12 34 -- 56",
        "nul\x00 and\x1c control",
    ),
    *(
        "ÀB Çd no break  wide é ΟΔΟΣ 日本語 \U0001f9ea end",
        "it's <|endoftext|> a.'s, U.S.\r\n\n",
    ),
    *("x" * 5000, generate_text(0, 250_000)),
)


def make_edge_case_documents() -> list[dict]:
    """Build documents with every edge-case text, duplicate texts, rows and ids, and null, negative and extreme ids."""
    rows = [{"doc_id": 10 * i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)]
    ids = (201, 202, 202, None, -5, 2**63 - 1, 203, 203)
    return rows + [
        {"doc_id": doc_id, "text": generate_text(seed, 40)}
        for doc_id, seed in zip(ids, (1, 1, 1, 2, 3, 4, 5, 6))
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def make_documents(texts) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def keeps_clashing_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def write_documents(folder: Path, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
