"""Test helpers and small corpora covering edge cases. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, collect_tuples
from tillroll import crosscheck

DOCS_SCHEMA = "doc_id long, text string"

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def generate_random_text(rng: random.Random, n_words: int) -> str:
    """Generate random text from a vocabulary large enough to avoid accidental duplicate passages."""
    syllables = "ka lo mi ne ru sa ti vo zé ün pra sto".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Build rows with exact and near duplicates, repeated passages and IDs, nulls and a long text."""
    rng = random.Random(seed)
    original = generate_random_text(rng, 120)
    passage = generate_random_text(rng, 60)
    phrase = generate_random_text(rng, 9)
    texts = [
        *(
            None,
            "",
            " \t\n",
            "one",
            "One",
            "two words",
            "\x00 \x00",
            "🎁 " * 120,
            "a" * 900,
        ),
        *[original] * 3,
        original.replace(" ", " \n\t"),
        original.upper(),
        *(apply_random_edits(rng, original, n_edits) for n_edits in (1, 1, 2, 3, 5, 9)),
        *(
            f"{generate_random_text(rng, 30)} {passage} {generate_random_text(rng, size)}"
            for size in (0, 1, 40)
        ),
        *(
            f"{generate_random_text(rng, 25)} {phrase} {generate_random_text(rng, 25)}"
            for _ in range(30)
        ),
        f"{passage} and again {passage}",
        f"{generate_random_text(rng, 40_000)} {passage}",
        *(" ".join(rng.choices("xy", k=150)) for _ in range(6)),
    ]
    rows = list(zip(rng.sample(range(-5, 500), len(texts)), texts, strict=True))
    duplicate_row = (700, generate_random_text(rng, 50))
    null_id_text = generate_random_text(rng, 50)
    rows += [
        duplicate_row,
        duplicate_row,
        (700, generate_random_text(rng, 5)),
        (None, original),
        (None, null_id_text),
        (None, None),
    ]
    return rng.sample(rows, len(rows))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCS_SCHEMA, rows).coalesce(3)


def assert_same_multiset(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    assert Counter(map(repr, collect_tuples(actual))) == Counter(map(repr, expected))


def flags_to_spans(flags: list[bool]) -> list[dict]:
    """Return a half-open span for each maximal run of true flags."""
    mask = "".join("x" if flag else " " for flag in flags)
    return [
        {"start": match.start(), "end": match.end()}
        for match in re.finditer("x+", mask)
    ]


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(crosscheck.statement(query_name)))
