"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_SYLLABLES = "ba be di do en er fa gi ho in ka le mu na on pe ra si ta tu ve wo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size draw score digest locator content kept node bucket component signature shard "
    "position label features measures owner repo candidates findings host own licenses _metadata"
).split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, a few of them frequent and most rare."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))

    return " ".join(
        generate_word() + rng.choice([""] * 10 + [",", ".", ".\n"])
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Éa \N{NO-BREAK SPACE}b\N{LINE SEPARATOR}c 🌙 İ \x00 \x1c\x85",
    "éa \N{NO-BREAK SPACE}B\N{LINE SEPARATOR}C 🌙 İ \x00 \x1c\x85",
    "a b c a b c\n\n \nx <#>\nx <#>\nx <#>\r\n \n",
    "x" * 30_000,
    generate_text(0, 30_000),
]
EDGE_CASE_ROWS = [
    (index - 3, text, [None, "a", "é"][index % 3])
    for index, text in enumerate(EDGE_CASE_TEXTS)
]


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(spark.createDataFrame(table(rows)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_documents(folder: Path, rows: list[tuple]) -> Path:
    pq.write_table(table(rows), folder / "documents.parquet")
    return folder


def stored(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as tuples."""
    arrow_table = pq.read_table(
        data_dir / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_sql(query: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return conn.sql(query).to_arrow_table()
