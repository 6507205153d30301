"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from txnrisk.frames import create_local_df

# Column names the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key row _salt root fingerprint component_id ids scans content receiver score spans kept "
    "n_words stratum quality toxic grade seed item_id edits outcome unwanted draw a.b"
).split()

SYLLABLES = (
    "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou".split()
)


def generate_text(seed, n_words, syllables=SYLLABLES):
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text, positions):
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{position}"
    return " ".join(words)


def edge_case_rows():
    """Return (doc_id, text) rows covering nulls, empty and very long texts, ties and duplicates."""
    shared_text = generate_text("shared", 120)
    return [
        (5, None),
        (6, ""),
        (7, " \t\r\n\x0b\x0c "),
        (8, "Word"),
        (9, "two WORDS"),
        (-3, shared_text),
        (10, shared_text),
        (10, shared_text),
        (10, generate_text("same id", 80)),
        (11, replace_words(shared_text, [60])),
        (None, shared_text),
        (None, generate_text("no id", 70)),
        (None, None),
        (12, generate_text("long", 30_000) + "\n" + shared_text),
        (
            13,
            "Größe İstanbul ΣΟΦΟΣ 東京都\u00a0x\u2003 y\x1c \U0001f600\U0001f600 e\u0301 \x00 "
            * 20,
        ),
        (14, "a" * 40_000),
        (15, "again and " * 300),
        (16, "1234 ### \n\n\n'll 's <|endoftext|> ...   "),
        (2**62, generate_text("last", 60).upper()),
    ]


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition documents DataFrame, adding missing standard and clashing columns."""
    df = create_local_df(spark, rows, schema)
    n_chars = F.length("text").cast("long")
    standard_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("test"),
        "n_chars": n_chars,
    }
    defaults = standard_cols | dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    missing_cols = [
        value.alias(name) for name, value in defaults.items() if name not in df.columns
    ]
    return df.select("*", *missing_cols).coalesce(3)


def read_table_rows(data_dir, table="documents", columns=("doc_id", "text")):
    records = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def as_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )
