"""Helpers for building small test corpora with edge-case rows."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic texts covering null, whitespace, Unicode and tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "NUL \0 and separators \x1c\x1f \x85\xa0 and \N{LINE SEPARATOR} stay",
    "ÉCOLE École İstanbul \N{KELVIN SIGN}elvin STRASSE straße e\N{COMBINING ACUTE ACCENT}",
    "😀👩‍👩‍👧 日本語のテキスト。 عربى ١٢٣",
    "it's   they'LL 'tis''ve  <|endoftext|> x<|endoftext|><|endoftext|>  \r\n\r\n end ",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an er th on ré ção ou ble ing sch ü ka mi".split()


def create_df(spark, rows, ddl="doc_id long, text string", partitions=3):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(partitions)


def with_edge_case_rows(texts):
    """Return (ID, text) rows plus edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-2))
    duplicate_id_row = (rows[1][0], "another text under a used id")
    return [*rows, rows[0], duplicate_id_row, (None, texts[2]), (None, None)]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(["zig", "zag"])
    return " ".join(words)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_rows_equal(df, expected):
    """Assert that a DataFrame's rows equal the expected tuples, ignoring order."""
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)
