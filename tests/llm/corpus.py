"""Builders for small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.operators.columns import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()
# Names that the operators use for output or internal columns.
_CONFLICTING_COLUMNS = """_input_0 _key _key_hash _salt _range _origin _block key content shard SLOT score predicted words n_words
    label host kept failed_rules spans derived problem draw epoch weight position rank size node component component_id
    digest_1 place start length ids segment turns dimension block query_id anchor_id window word n form root""".split()


def generate_text(seed, n_words: int = 120) -> str:
    """Generate multi-line text of random pseudo-words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [90, 8, 2])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(_SYLLABLES[:3]) + "x"
    return " ".join(words)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return literal_table(spark, full_rows, DOCUMENT_SCHEMA)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, generate_text("long", 60_000), "books"),
        (5, generate_text("twice"), "web"),
        (5, generate_text("twice"), "web"),
        (5, generate_text("same id"), "books"),
        (None, generate_text("no id"), None),
        (None, None, None),
        (-6, "水洗\u3000ÉÉ\u00a0x \x00 😀 <|endoftext|>  it's", "web"),
        (7, "a a a a a a a a\nb #\nb #\nb #\r\n \n \n", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own columns or require quoting."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*_CONFLICTING_COLUMNS, "a.b`c")
            if name not in df.columns
        }
    )


def write_tables(folder, **tables: DataFrame | pa.Table) -> str:
    """Write ``tables`` as Parquet files in ``folder`` and return its path."""
    for name, table in tables.items():
        pq.write_table(
            table if isinstance(table, pa.Table) else table.toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)
