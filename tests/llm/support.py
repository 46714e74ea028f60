"""Small corpora and helpers for the tests. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

# Names of the operators' output and intermediate columns, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key_id key_hash kept own size count score spans words ids decoded overlap license "
    "lang_pred n_removed threshold toxic payload digest rank is_training _ a.b `c"
).split()


def words_of(text):
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "su", "ter", "on", "va", "pe", "dri", "ul"),
):
    """Generate ``num_words`` random words. Different seeds are unlikely to give the same text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def replace_words(text, positions, prefix="x"):
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


# (ID, text) rows covering nulls, blanks, unusual characters, duplicate rows and IDs, and long texts.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "12 + 34 ..."),
    (904, "İ ẞ É \x00 \U0001f600 日本語 ▁x▁▁ y "),
    (None, generate_text("no id", 50)),
    (None, None),
    (905, generate_text("twice", 60)),
    (905, generate_text("twice", 60)),
    (905, generate_text("same id", 40)),
    (-(2**63), generate_text("long", 90_000)),
    (2**63 - 1, "z" * 600_000),
]


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from tuples of ID, text and optional language."""
    records = [
        dict(
            zip(DOCUMENT_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    """Add a literal column for each conflicting name, with that name as its value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_preserved(result_df, replaced=()):
    """Assert that each conflicting column appears once and exactly those in ``replaced`` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != name} == set(
        replaced
    )


def run_reference_sql(query, data_dir, table_name):
    """Run a reference query in DuckDB against one table in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.execute(query).fetchall()
