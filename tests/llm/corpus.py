"""Small test corpora. All texts, conversation turns and URLs are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.llm.tables import SCHEMAS
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.sources.tables import table_path
from tests.support.duck import assert_same_table, run_sql

# Three synthetic languages with distinct syllable sets.
SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ma mi mo".split(),
    "su": "su sü ler dur bur zel gül ün çe ru le ber".split(),
    "vy": "вы ра до ли ше ну жи бо ст ко ме ня".split(),
}


def prose(seed: object, words: int = 80, language: str = "ka") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = Random(f"{seed} {language}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


SHARED_LINE = "Kati nomo: " + prose("shared", 12)
ITEM = prose("item", 30)
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "ka",
    "Ka KI",
    "123 456 !!!",
    "ka\u00a0ki\u2003ko\x1fta\x85to\x00na",
    "É é İ ß 😀 𝔸 漢字かな",
    "ka\r\nka\r\nka\n ka\n\nka\nka",
    "<ka> #ki* $ko% &ta| " * 20,
    "ta ti to " * 40,
    prose("long", 40_000),
    f"{prose('before')} {ITEM} {prose('after')}",
    *[prose("copy")] * 3,
    *(f"{prose(i)}\n  {SHARED_LINE.upper()}\t\n{SHARED_LINE}" for i in range(5)),
]

ODD_TABLES = {
    "documents": [
        (3 * i - 9, text, "ka" if i % 5 else None, None, len(text) if text else None)
        for i, text in enumerate(ODD_TEXTS)
    ],
    "pages": [
        (1, None, None),
        (2, "", ""),
        (3, "example.net/en/", "no markup"),
        (
            4,
            "HTTP://WWW.Example.NET/en/x?u=http://org/fr/#f",
            "<article><p>One.<p>Two &amp; 3",
        ),
        (5, "http://example.net", "<nav><a href=/>Home</a></nav>"),
        (6, "https://badexample.net/en/", "<<<>>>&&&;<![x]><p <!--"),
        (7, "ftp://example.com:80/de/", "<div>" * 2_000 + "Deep."),
        (8, "://É.org/fr/\nx", "<script>var unfinished"),
        (9, "http://net/", "</p></div>Stray ends."),
        (10, "http://example.net/EN/", "<p>Tie.</p><p>Tie.</p>"),
        (11, "http://example.net?/en/", "<title>Only a title</title>"),
    ],
    "benchmark": [
        (1, ITEM),
        (1, ITEM),
        (2, None),
        (3, ""),
        (4, "?!"),
        (None, prose("unused", 20)),
    ],
    "labels": [(-9, 1, 0), (21, 0, None), (27, 1, 0), (33, None, 1), (999, 0, 0)],
    "conversations": [
        (1, 1, "assistant", "ki 😀"),
        (1, 0, "user", None),
        (2, None, "assistant", "last"),
        (2, 0, None, "no role"),
        (2, 0, "user", "tie"),
        (2, 0, "user", "tie"),
        (2, -300, "assistant", "first"),
        (2, 1_000, "assistant", "</turn>\n<turn>user\n"),
        (3, 5, "user", ""),
    ],
}


def write_corpus(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all corpus tables and return the warehouse path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a warehouse table without Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts with IDs starting at 0, coalesced to two partitions."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def assert_columns_match_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``result`` matches the SQL query's output on the columns the query returns."""
    expected = run_sql(data_dir, sql)
    assert_same_table(result.select(expected.column_names), expected)
