"""Line- and document-level quality filtering, using built-in Spark functions and no shuffle.

Low-quality lines are removed first. A document is then rejected if too much of it was removed, or if
its original text is too short or too repetitive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from chartwork.llm.frames import pack_row, unpack_row
from chartwork.llm.words import WORD_PATTERN

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Common link and button labels.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "sign in",
    "sign up",
    "contact us",
)
# Phrases found in site-wide notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[>/]\s"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. A rejected line is attributed to the first of these rules that it fails:

    - navigation: it is one of the ``navigation_labels``, or has two or more menu separators and at
      least one per ``words_per_separator`` words.
    - boilerplate: it contains one of the ``notice_phrases`` and has at most ``longest_notice`` characters.
      Duplicates of an earlier line in the document are also boilerplate, counted in ``n_dup_lines``.
    - punctuation: it has no sentence-ending punctuation, or its number of symbols and punctuation runs
      (such as "!!") per word exceeds ``noise_per_word``.

    A document fails if it has fewer than ``min_words`` words, if more than ``max_repeat_percent`` of its
    words are in repeated trigrams, or if cleaning removes more than ``max_loss`` of its lines' characters.
    """

    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    words_per_separator: int = 5
    notice_phrases: Sequence[str] = BOILERPLATE_PHRASES
    longest_notice: int = 160
    noise_per_word: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss: float = 0.4


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean and score each row's ``text``, adding these columns and replacing any of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: counts over the
      original text. ``n_repeat_words`` counts the words in trigrams that occur more than once.
    - ``base_failed``: whether the text is too short or too repetitive.
    - ``clean_text``: the lines that contain a word and pass every line rule.
    - ``navigation_lines``, ``boilerplate_lines``, ``punctuation_lines``: counts of distinct failing lines.
    - ``lost_share`` and ``kept``: the fraction of characters removed and whether the document passes.

    Null text is treated as empty: its counts are 0 and ``kept`` is false. Duplicate rows are preserved.
    """
    text = coalesce("row.text", lit(""))
    tokenized = pack_row(documents).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )

    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("fault")
        )

    annotated = (
        tokenized.withColumn("repeats", _count_repeated_words(col("words")))
        .withColumn("judged", transform(array_distinct("lines"), classify_line))
        .withColumn(
            "passed", F.filter("judged", lambda line: line["fault"].isNull())["line"]
        )
    )

    def count_chars(array_col: str) -> Column:
        return length(concat_ws("", array_col)).cast("bigint")

    def count_failed_lines(rule: str) -> Column:
        return size(
            F.filter("judged.fault", lambda failed_rule: failed_rule == rule)
        ).cast("bigint")

    n_words = size("words").cast("bigint")
    n_repeat_words = col("repeats")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    loss_ratio = zeroifnull(
        try_divide(count_chars("lines") - count_chars("passed"), count_chars("lines"))
    )
    result = struct(
        n_words.alias("n_words"),
        count_chars("words").alias("word_chars"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        (size("lines") - size("judged")).cast("bigint").alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (col("lost_share") <= rules.max_loss)).alias("kept"),
        *(count_failed_lines(rule).alias(f"{rule}_lines") for rule in LINE_RULES),
        "lost_share",
        array_join("passed", "\n").alias("clean_text"),
    )
    return unpack_row(annotated.withColumn("lost_share", loss_ratio), result)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all of them."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def any_of(phrases: Sequence[str]) -> str:
        return "(?iu:" + ("|".join(map(re.escape, phrases)) or "(?!)") + ")"

    n_separators = count_matches(_MENU_SEPARATOR_PATTERN)
    n_noise = count_matches(f"{_SYMBOL_PATTERN}|{_REPEATED_PUNCTUATION_PATTERN}")
    is_label = line.rlike(rf"^\PL*+{any_of(rules.navigation_labels)}\PL*+$")
    is_menu = (n_separators >= 2) & (
        n_separators * rules.words_per_separator >= count_matches(WORD_PATTERN)
    )
    is_boilerplate = (length(line) <= rules.longest_notice) & line.rlike(
        any_of(rules.notice_phrases)
    )
    is_noisy = (n_noise > 0) & (
        n_noise > rules.noise_per_word * count_matches(WORD_PATTERN)
    )
    return (
        when(is_label | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as packed integers, with a hash in the high bits and the position in the
    low bits. Only those that share a hash are then sorted by their text.
    """

    def trigram_at(words: Column, start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def trigram_text(words: Column, start: Column) -> Column:
        return concat_ws(" ", *trigram_at(words, start))

    def find_candidate_keys(words: Column) -> Column:
        first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
        keys = transform(
            first_words,
            lambda _, pos: shiftleft(xxhash64(*trigram_at(words, pos)), 32) + pos,
        )
        return _evaluate_once(
            sort_array(keys),
            lambda keys: _adjacent_duplicates(keys, lambda key: shiftright(key, 32)),
        )

    def count_covered_words(words: Column) -> Column:
        starts = transform(
            find_candidate_keys(words),
            lambda key: key.bitwiseAND(2**31 - 1).cast("int"),
        )
        trigrams = transform(
            starts,
            lambda pos: struct(
                trigram_text(words, pos).alias("words"), pos.alias("start")
            ),
        )
        repeated = _evaluate_once(
            sort_array(trigrams),
            lambda trigrams: _adjacent_duplicates(
                trigrams, lambda trigram: trigram["words"]
            ),
        )
        positions = transform(
            repeated,
            lambda trigram: array(*(trigram["start"] + offset for offset in range(3))),
        )
        return size(array_distinct(flatten(positions)))

    return _evaluate_once(words, count_covered_words).cast("bigint")


def _adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items of a sorted array that have the same key as an adjacent item.

    The array should be bound with :func:`_evaluate_once` so that it is not recomputed for every item.
    """

    def is_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(get(sorted_items, index - 1))) | (
            key(item) == key(get(sorted_items, index + 1))
        )

    return F.filter(sorted_items, is_duplicate)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating the value once even if it is used for every array item.

    A named column does not guarantee this, because the optimizer may inline its expression.
    """
    return transform(array(value), func)[0]
