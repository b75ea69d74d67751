"""Small synthetic corpora for the tests."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

SYLLABLES = "ba be ko ku li lo ma mi na ne ra ri so su ta te".split()

# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "block row others score kept n_words n_lines text_hash dropped position key label ids root "
    "circle place half trusted word fingerprint row_hash a.b"
).split()


def words(rng: Random, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate random text that is deterministic for a given seed."""
    return " ".join(words(Random(seed), word_count, syllables))


LONG_TEXT = generate_text(1, 200_000)
DUPLICATE_TEXT = generate_text(2, 70)

# Null, blank and very long texts, a duplicate row, two texts sharing an id, and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, DUPLICATE_TEXT),
    (5, DUPLICATE_TEXT),
    (6, generate_text(3, 60)),
    (6, generate_text(4, 80)),
    (None, DUPLICATE_TEXT),
    (None, None),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) pairs."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a constant string column for each name in CONFLICTING_COLUMNS."""
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def write_documents(data_dir: Path, texts: Iterable[str | None]) -> str:
    """Write the texts to documents.parquet with ids starting at 0 and return the directory."""
    texts = pa.array(texts, pa.string())
    table = pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)
