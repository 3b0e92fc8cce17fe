"""Small test corpora. All text is synthetic, and the unusual rows are intentional edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

_SYLLABLES = "an ble con de er ing is ly ment on pro re st ter the tion".split()


def prose(seed: int, words: int = 60) -> str:
    """Generate random lowercase words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "X",
    "É é\N{NO-BREAK SPACE}ß 😀 \x00 日本語 \N{KELVIN SIGN}",
    "a  b\n\n c \N{EM SPACE}d 's  \n",
    "a <|endoftext|> # b ",
    "z" * 30_000,
    "again " * 3000,
    prose(-1, 40_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*column_names, "row_count", "_salt", "odd.name")
        ),
    )
