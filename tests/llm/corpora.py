"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "slice route content leads position run score label size epoch cutoff language origin fingerprint ids "
    "n_words n_tokens kept shard group key number rows _key_hash _carried_3 conv block turn"
).split()

_SYLLABLES = "ka lo mi ren tu sha vel or ni pe dra sun é ß ño".split()


def generate_text(seed, num_words=120):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  spaced   out  \n\n text   here　 now ",
    "it's we'll 'd 12345 3.14 !!! ... <|endoftext|> <s> <0x41>",
    "한글 😀😀 \U0010ffff ǅ İ É \x00 \x1f é",
    "a" * 5000,
    generate_text(0, 60_000),
]


def make_documents(spark, texts):
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "src0") for doc_id, text in enumerate(texts)],
    )


def make_edge_case_rows():
    """Return ordinary rows plus edge-case texts, nulls in every column, a duplicate row and a duplicate ID."""
    rows = [(doc_id, text, "en", "src0") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + i, generate_text(i + 1), "de", f"src{i % 3}") for i in range(12)]
    return [
        *rows,
        rows[-1],
        (100, generate_text(50), None, "src1"),
        (None, generate_text(51), "en", None),
        (-5, generate_text(1), None, None),
    ]


def make_edge_case_documents(spark):
    return with_clashing_columns(
        make_df(spark, DOCUMENT_SCHEMA, make_edge_case_rows()).repartition(3)
    )


def with_clashing_columns(df):
    extra_columns = [
        F.lit("theirs").alias(name)
        for name in (*CLASHING_COLUMNS, "dotted.name")
        if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("unordered")
    )


def sort_rows(rows):
    """Tuples sorted as ``tests.support.values`` sorts them."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
