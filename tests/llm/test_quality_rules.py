"""Test that quality metrics match a Python reference and each rule rejects the text it targets."""

import random
from collections import Counter

from starlane.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.corpus import (
    create_df,
    generate_text,
    assert_rows_equal,
    with_edge_case_rows,
    split_words,
)
from tests.support import get_executed_plan


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_reference(spark):
    fragments = ["a ", "a ", "b\t", "A ", "<é>\n", "\n", " \r\n"]
    texts = ["".join(random.Random(n).choices(fragments, k=3 * n)) for n in range(60)]
    boundary_texts = [
        f"a b c d e {' '.join(map(str, range(n)))} a b c d e" for n in (39, 40)
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            *boundary_texts,
            "x " * 5,
            "x " * 6,
            f"{generate_text(1, 60_000)} " * 2,
        ]
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    actual = apply_quality_rules(create_df(spark, rows))
    assert_rows_equal(
        actual.select(*columns), [(doc_id, *measure(text)) for doc_id, text in rows]
    )
    assert actual.where("base_failed AND kept").isEmpty()


def test_each_rule_rejects_only_its_target_text(spark):
    lines = [f"the {generate_text(n, 7)}" for n in range(8)]
    clean_text = "\n".join(lines)
    failing_texts = {
        "too_short": "the rest is silence",
        "repeated_phrases": f"{lines[0]} {lines[0]}",
        "word_length": f"{clean_text} {'z' * 2000}",
        "symbols": clean_text.replace("the ", "the ###"),
        "few_letters": f"{clean_text} {' '.join(map(str, range(1000, 1040)))}",
        "shouting": clean_text.upper().replace("THE ", "the "),
        "few_stop_words": " ".join(f"item{n}" for n in range(60)),
        "repeated_lines": "".join(f"{line}\nmenu\nmenu\n" for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    docs = create_df(
        spark,
        [(text,) for text in (clean_text, *failing_texts.values())],
        "text string",
    )
    expected = [
        (clean_text, [], True),
        *[(text, [rule], False) for rule, text in failing_texts.items()],
    ]
    assert_rows_equal(
        apply_quality_rules(docs).select("text", "failed_rules", "kept"), expected
    )


def test_custom_rules_run_without_shuffle_or_python_udfs(spark):
    docs = create_df(spark, [(1, "one two"), (2, "one two three")])
    actual = apply_quality_rules(
        docs, [Rule("wordy", "n_words", at_most=2)], base_rules=[]
    )
    assert not any(
        node in get_executed_plan(actual) for node in ("Exchange", "Python", "Generate")
    )
    assert_rows_equal(
        actual.select("doc_id", "base_failed", "kept"),
        [(1, False, True), (2, False, False)],
    )
