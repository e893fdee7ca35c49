"""Column expressions and naming helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.plans.joins import key_join

# ASCII whitespace characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Return a 128-bit hash of `text_or_empty` for use as a join key."""
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def has_words(text: Column) -> Column:
    """Return whether `text` contains any character other than ASCII whitespace."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column."""
    temp_col = unused_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup_column(
    docs: DataFrame,
    keys: Sequence[Column],
    lookup_df: DataFrame,
    output_col: str,
    join: Callable[..., DataFrame] = key_join,
) -> DataFrame:
    """Left join `lookup_df` and add its last column as `output_col`, null for unmatched rows.

    The other columns of `lookup_df` must form a unique key and are matched to `keys` with null-safe
    equality. The default join relies on adaptive query execution to split skewed keys.
    """
    key_names = [unused_column_name(docs, f"key{i}") for i in range(len(keys))]
    keyed = docs.withColumns(dict(zip(key_names, keys, strict=True)))
    joined = join(
        keyed,
        lookup_df.toDF(*key_names, output_col),
        key_names,
        "left",
        nulls_match=True,
    )
    return joined.drop(*key_names)
