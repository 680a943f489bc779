"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    *(
        "text_hash",
        "count",
        "row",
        "rank",
        "salt",
        "_salt",
        "size",
        "digest",
        "shard",
        "slot",
        "fingerprint",
        "root",
    ),
    *(
        "content",
        "kept",
        "keep_id",
        "score",
        "rejected",
        "spans",
        "offset",
        "seed",
        "item_id",
        "token_ids",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "İstanbul'da ÇAY içtik — 中文 🙂 é\x00\x1c\x85 it's 12³ ½",
    "12 + 34 = 46!",
    "  leading and trailing  \n\n",
]


def make_random_text(
    seed: int, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(word_count)
    )


def write_documents(folder: Path, rows: Iterable[tuple], files: int = 3) -> str:
    """Write (doc_id, text) or (doc_id, text, lang) rows, plus ``CLASHING_COLUMNS``, as a multi-file Parquet table."""
    rows = [(*row, None)[:3] for row in rows]
    fields = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    columns = {
        name: pa.array([row[index] for row in rows], data_type)
        for index, (name, data_type) in enumerate(fields.items())
    }
    table = pa.table(
        columns
        | {name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS}
    )
    (folder / "documents.parquet").mkdir(parents=True)
    for file_index in range(files):
        part = table.take(pa.array(range(file_index, len(rows), files), pa.int64()))
        pq.write_table(part, folder / "documents.parquet" / f"{file_index}.parquet")
    return str(folder)


def write_benchmark(folder: str, items: list[tuple]) -> None:
    """Write (item_id, text) rows as the benchmark table in the corpus directory."""
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    pq.write_table(table, Path(folder) / "benchmark.parquet")


def read_sample_rows(
    folder: Path, table_name: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, defaulting to its id and text columns."""
    table = pq.read_table(folder / f"{table_name}.parquet")
    return list(
        zip(
            *(
                table[column].to_pylist()
                for column in columns or (table.column_names[0], "text")
            )
        )
    )


def run_sql(query: str, folder: Path) -> pa.Table:
    """Run a DuckDB query against the documents table in a sample directory."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
