"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapstrata.frames import create_report_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "doc row node size kept spans score digest lines dropped copy ids part toxic a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces \t and\r\nmore \n space  ",
    "It's 1234.5, they'll say; we'd've 'll ''s",
    "no break  em 　 wide\u0085 next\x1c sep",
    "Größe İstanbul ÉCOLE é 日本語のテキスト 🙂🙂 x",
    "a <|endoftext|> b  <|endoftext|>\n<|endoftext|><|endof text|>",
    "nul\x00byte \x7f",
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text) rows, adding ``CLASHING_COLUMNS``."""
    df = create_report_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate the texts and edge cases, then add a duplicate row, a reused id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, rows[2][1]), (None, rows[1][1]), (None, None)]


def generate_text(
    num_words: int,
    seed: int,
    vocabulary: int = 5000,
    letters: str = "abcdefghiklmnoprstué",
) -> str:
    """Generate synthetic text in which a few words are common and most are rare."""
    rng = random.Random(seed)

    def to_word(number: int) -> str:
        quotient, remainder = divmod(number, len(letters))
        return letters[remainder] + (to_word(quotient) if quotient else "")

    return " ".join(
        to_word(int(vocabulary ** rng.random()) * 37) for _ in range(num_words)
    )


def read_sample_rows(folder: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))
