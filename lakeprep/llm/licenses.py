"""Detect licence notices with ordered signature rules, in a single JVM pass without a shuffle.

Text is tokenized into words: runs of digits, ASCII letters (lower-cased) and non-ASCII characters.
A rule is evaluated only where its keyword occurs, on a window of ``CONTEXT_WORDS`` words on either
side, so the cost is linear in the text length regardless of the number of rules and notices.

When detections overlap, the higher-priority one suppresses the other. At equal priority, a
detection contained in another is suppressed, and for identical spans the earlier rule wins.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    map_keys,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from lakeprep.functions.columns import prevent_filter_pushdown
from lakeprep.llm import license_rules
from lakeprep.llm.text import let, lower_ascii, pack_row, text_or_empty, unpack_row

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum number of words a signature can match on either side of its keyword.
CONTEXT_WORDS = 20

_SHORTHAND = {"~": "licen[sc]e", "#": "(?:version |v ?)?", " * ": "(?: [^ <]+){0,6}? "}
_RULES_BY_KEYWORD_TYPE = (
    "map<string, array<struct<regex: string, label: string, rule: string, "
    "priority: int, confidence: double, position: int>>>"
)


@dataclass(frozen=True)
class LicenseRule:
    """A ``signature`` in ``license_rules`` syntax, with its label, priority and confidence."""

    label: str
    signature: str
    priority: int = 2
    confidence: float = 0.8

    @property
    def keyword(self) -> str:
        """The word that must occur in a text for the rule to be evaluated."""
        keywords = re.findall(r"<(\w+)", self.signature)
        if len(keywords) != 1:
            raise ValueError(
                f"exactly one word must be marked with <: {self.signature}"
            )
        return keywords[0]

    @property
    def regex(self) -> str:
        """The signature with its shorthand expanded, matching whole words only."""
        expanded = re.sub(
            r"~|#| \* ", lambda match: _SHORTHAND[match[0]], self.signature
        )
        return f"(?<![^ ])(?:{expanded})(?![^ ])"


def _parse_rules(table: str, priority: int, confidence: float) -> list[LicenseRule]:
    lines = table.strip().splitlines()
    return [LicenseRule(*line.split(None, 1), priority, confidence) for line in lines]


def _add_spdx_operand_rules(rules: list[LicenseRule]) -> list[LicenseRule]:
    """Return ``rules`` plus one per SPDX id that matches it after OR or AND in an expression."""
    prefix = "(?<=spdx ~ identifier .{1,80} (?:or|and) )<"
    spdx_matches = [
        (rule, re.match(r"<spdx ~ identifier (\w.*)", rule.signature)) for rule in rules
    ]
    return rules + [
        replace(rule, signature=prefix + match[1])
        for rule, match in spdx_matches
        if match
    ]


# The most common short notices, as plain phrases.
PHRASE_RULES = (
    LicenseRule("mit", "under the <mit license"),
    LicenseRule("apache-2", "<apache license version 2"),
    LicenseRule("cc-by-nc", "<cc by nc"),
)
RULES = (
    *_parse_rules(license_rules.DENIALS, 5, 0.8),
    *_add_spdx_operand_rules(_parse_rules(license_rules.IDENTIFIERS, 4, 0.99)),
    *_parse_rules(license_rules.TEXTS, 3, 0.95),
    *PHRASE_RULES,
    *_parse_rules(license_rules.NAMES, 2, 0.8),
    *_parse_rules(license_rules.STATEMENTS, 1, 0.6),
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``license_score`` to every row.

    Each detection has a ``rule``, a ``label``, zero-based ``first_word`` and ``last_word`` offsets,
    and a ``suppressed`` flag. ``licenses`` holds the sorted labels of the unsuppressed detections,
    and the score is their highest confidence. A null or empty text has no words, no detections and
    a score of 0. Texts are never truncated, duplicate rows get the same detections, and empty input
    returns an empty DataFrame.
    """
    rules_by_keyword = defaultdict(list)
    for position, rule in enumerate(rules):
        extra_fields = {
            "regex": rule.regex,
            "rule": rule.signature,
            "position": position,
        }
        rules_by_keyword[rule.keyword].append(vars(rule) | extra_fields)
    rule_map = from_json(lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_TYPE)

    def scan_words(words: Column) -> Column:
        detections = let(
            array_intersect(map_keys(rule_map), words),
            lambda keywords: let(
                _find_matches(words, keywords, rule_map), _resolve_overlaps
            ),
        )
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    all_words = regexp_extract_all(
        lower_ascii(text_or_empty(text_col)), lit(WORD_PATTERN), 0
    )
    scanned = pack_row(docs, scan=prevent_filter_pushdown(let(all_words, scan_words)))
    unsuppressed = F.filter(
        "scan.detections", lambda detection: ~detection["suppressed"]
    )
    return unpack_row(
        scanned,
        n_words=col("scan.n_words"),
        detections=col("scan.detections"),
        licenses=array_sort(array_distinct(unsuppressed["label"])),
        license_score=coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
    )


def _find_matches(words: Column, keywords: Column, rule_map: Column) -> Column:
    """Return one array of detections per keyword occurrence that matches a rule, in text order."""

    def apply_rule(offset: Column, window: Column, rule: Column) -> Column:
        def build_detection(match: Column) -> Column:
            first_word = offset - regexp_count(substring_index(match, "<", 1), lit(" "))
            return struct(
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
                rule["position"].alias("position"),
                first_word.cast("long").alias("first_word"),
                (first_word + regexp_count(match, lit(" ")))
                .cast("long")
                .alias("last_word"),
            )

        match = regexp_substr(window, rule["regex"])
        return let(match, lambda match: when(match.isNotNull(), build_detection(match)))

    def match_rules_at(offset: Column) -> Column:
        start = greatest(offset - CONTEXT_WORDS, lit(0))
        window = concat_ws(
            " ",
            F.slice(words, start + 1, offset - start),
            concat(lit("<"), get(words, offset)),
            F.slice(words, offset + 2, CONTEXT_WORDS),
        )
        rules = rule_map[get(words, offset)]
        results = let(
            window,
            lambda text: transform(rules, lambda rule: apply_rule(offset, text, rule)),
        )
        return array_compact(results)

    nullable_offsets = transform(
        words, lambda word, offset: when(array_contains(keywords, word), offset)
    )
    keyword_offsets = when(
        size(keywords) > 0, array_compact(nullable_offsets)
    ).otherwise(array())
    return F.filter(
        transform(keyword_offsets, match_rules_at),
        lambda detections: size(detections) > 0,
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Flatten the detections and add a ``suppressed`` flag. Only nearby matches can overlap."""

    def suppresses(other: Column, current: Column) -> Column:
        start_diff = other["first_word"] - current["first_word"]
        end_diff = other["last_word"] - current["last_word"]
        is_disjoint = (other["first_word"] > current["last_word"]) | (
            current["first_word"] > other["last_word"]
        )
        is_earlier_rule = other["position"] < current["position"]
        contains = (
            (start_diff <= 0)
            & (end_diff >= 0)
            & ((start_diff < end_diff) | is_earlier_rule)
        )
        has_higher_priority = other["priority"] > current["priority"]
        return (~is_disjoint & has_higher_priority) | (
            (other["priority"] == current["priority"]) & contains
        )

    def flag_detections(detections: Column, index: Column) -> Column:
        nearby = F.slice(
            matches,
            greatest(index - 2 * CONTEXT_WORDS, lit(0)) + 1,
            4 * CONTEXT_WORDS + 1,
        )

        def with_suppressed_flag(current: Column) -> Column:
            suppressed = exists(
                flatten(nearby), lambda other: suppresses(other, current)
            )
            return current.withField("suppressed", suppressed).dropFields("position")

        return transform(detections, with_suppressed_flag)

    return flatten(transform(matches, flag_detections))
