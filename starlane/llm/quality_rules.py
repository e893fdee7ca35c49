"""Heuristic quality rules: a table of thresholds compiled into one projection."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.columns import (
    WHITE_SPACE,
    has_words,
    let,
    text_or_empty,
    with_struct_fields,
)

REPEAT_WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be by are this from or at an have not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les en un du une que est pour qui dans par pas au sur avec "
    "el y los del se las por con no una su para es al lo como"
).split()

_WORD = f"[^{WHITE_SPACE}]+"


class Rule(NamedTuple):
    """A text passes if `at_least <= measure <= at_most`, as a percentage of `per` if given.

    Ratios are unreliable for short texts, so texts with fewer than `from_words` words always pass.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Check for a violation, cross-multiplying to stay exact and avoid division by zero."""
        value = metrics[self.measure]
        denominator = F.lit(1)
        if self.per is not None:
            value = 100 * value
            denominator = metrics[self.per]
        too_low = (
            F.lit(False)
            if self.at_least is None
            else value < self.at_least * denominator
        )
        too_high = (
            F.lit(False) if self.at_most is None else value > self.at_most * denominator
        )
        return (metrics["n_words"] >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=20),
)

RULES = (
    Rule("word_length", "word_chars", per="n_words", at_least=250, at_most=1500),
    Rule("symbols", "n_symbols", per="n_words", at_most=25),
    Rule("few_letters", "n_letterless_words", per="n_words", at_most=30, from_words=20),
    Rule("shouting", "n_upper_case_words", per="n_words", at_most=50),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=2, from_words=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=40),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=30),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each text, with no shuffle or Python UDF.

    Words are delimited by ASCII whitespace, and lines without words are ignored. Adds:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_repeat_words`: words covered by 5-grams that occur more than once in the text;
    - `n_stop_words`, `n_letterless_words` and `n_upper_case_words`;
    - `n_lines`, `n_dup_lines` (equal to an earlier one), `n_bullet_lines`, `n_ellipsis_lines`;
    - `failed_rules` (names), `base_failed` (one of `base_rules` failed) and `kept` (none failed).

    A null or empty text has all-zero metrics and fails `too_short`. Thresholds are inclusive.
    """

    def evaluate_rules(metrics: Column) -> Column:
        def get_failed_rules(rule_set: Sequence[Rule]) -> Column:
            names = [F.when(rule.is_broken(metrics), rule.name) for rule in rule_set]
            return F.array_compact(F.array(*names).cast("array<string>"))

        failed_rules = get_failed_rules([*base_rules, *rules])
        return (
            metrics.withField("failed_rules", failed_rules)
            .withField("base_failed", F.size(get_failed_rules(base_rules)) > 0)
            .withField("kept", F.size(failed_rules) == 0)
        )

    return with_struct_fields(
        docs, let(_measure(text_or_empty(), stop_words), evaluate_rules)
    )


def _measure(text: Column, stop_words: Sequence[str]) -> Column:
    def compute_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(list(stop_words)))
            ),
            "n_letterless_words": _count_matching(words, r"\A\P{L}++\z"),
            "n_upper_case_words": _count_matching(
                words, r"\A\P{L}*+\p{Lu}{2}\P{Ll}*+\z"
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_matching(lines, r"\A\s*+[-*•]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), has_words)
    return let(F.struct(words.alias("words"), lines.alias("lines")), compute_metrics)


def _count_matching(items: Column, pattern: str) -> Column:
    return F.size(F.filter(items, lambda item: item.rlike(pattern)))


def _ends_in_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate n-grams. Only n-grams with matching hashes are compared as text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def to_text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("at")
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _filter_duplicate_entries(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, to_text_and_start), lambda entry: entry["text"]
    )
    n_covered = let(F.sort_array(duplicates["at"]), _count_covered_words)
    return F.when(F.size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` occurs more than once. It must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, has_duplicate)

    return let(F.sort_array(entries), filter_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
