"""Test line deduplication against a pure-Python reference implementation."""

from collections import defaultdict

from starlane.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    create_df,
    lower,
    generate_text,
    assert_rows_equal,
    with_edge_case_rows,
)


def normalize_line(line):
    return lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_line_dedup(rows, min_chars, min_docs):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    max_doc_id_by_line = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_corpus():
    hot_line = "All Rights Reserved, " * 3
    min_length_line = "é" * 40
    short_line = "😀" * 39
    rare_line = generate_text(1, 20)
    texts = [
        f"{hot_line}\n{generate_text(n, 9)}\n\t{hot_line.upper()}\r\n{short_line}\n"
        for n in range(30)
    ]
    texts += [
        *[min_length_line] * 5,
        min_length_line.upper(),
        f"\xa0{min_length_line}",
        *[f"{rare_line}\n{rare_line}"] * 4,
    ]
    return with_edge_case_rows(
        [*texts, f"{hot_line}\nkept\n" * 30_000, f"{hot_line}\n{hot_line}"]
    )


def test_default_thresholds_match_reference_on_skewed_data(spark, as_at_scale):
    rows = make_corpus()
    assert_rows_equal(
        drop_common_lines(create_df(spark, rows)), reference_line_dedup(rows, 40, 5)
    )


def test_custom_thresholds_deduplicate_empty_lines(spark):
    rows = make_corpus()
    assert_rows_equal(
        drop_common_lines(create_df(spark, rows), 0, 2),
        reference_line_dedup(rows, 0, 2),
    )
