"""Helpers for generating synthetic documents and checking corpus queries against reference SQL."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.environment import get_sample_dir
from tests.support.frames import assert_tables_equal, make_df
from tiffin.sql_definitions import build_sql_definition

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a  b ",
    "İ Σ ß\u00a0é\u2003文 😀\x00",
    "a\n\n b  ",
)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "words row key hash size fingerprint component_id text_hash at place ids part a.b"
)


def generate_text(seed: int, length: int = 200) -> str:
    """Generate sentences that mix frequent stop words with random words that rarely repeat."""
    rng, words = Random(seed), []
    for position in range(length):
        if rng.random() < 0.4:
            word = rng.choice("the the the of of and and to in a is it".split())
        else:
            word = "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 8)))
        words.append(
            word.title() if position % 12 == 0 else word + "." * (position % 12 == 11)
        )
    return " ".join(words)


def make_documents_df(texts: Iterable[str | None]) -> DataFrame:
    return make_df(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("other").alias(name) for name in _CONFLICTING_COLUMNS.split())
    )


def write_sample_with_rows(output_dir: Path, table: str, rows: list[dict]) -> str:
    """Write the smallest sample of ``table`` to ``output_dir`` with ``rows`` appended."""
    sample = pq.read_table(f"{get_sample_dir('sf0.001')}/{table}.parquet")
    extra_rows = pa.Table.from_pylist(rows, sample.schema)
    pq.write_table(
        pa.concat_tables([sample, extra_rows]), output_dir / f"{table}.parquet"
    )
    return str(output_dir)


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the named reference query on all columns the query returns."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(build_sql_definition(query_name)).to_arrow_table()
    assert_tables_equal(df.select(expected.column_names).toArrow(), expected)
