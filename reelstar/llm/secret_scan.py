"""Detect credentials in texts, using regexes for known formats and a randomness score for unknown ones.

The scan is a single per-row expression of Spark built-ins. It needs no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reelstar.llm.arrays import let, prefix_sums
from reelstar.llm.randomness import ALPHABET, RandomnessModel


@dataclass(frozen=True)
class Rule:
    """A detection rule: the leftmost, non-overlapping matches of a Java regex, filtered by ``accepts``."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull


MIN_SECRET_LENGTH = 12
_ASSIGNMENT_PATTERN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_RULES = (
    # Match short values and filter them out afterwards, so that the search resumes after the value.
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        >= MIN_SECRET_LENGTH,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)


def make_random_string_rule(
    model: RandomnessModel,
    *,
    min_length: int = MIN_SECRET_LENGTH,
    min_log_ratio: float = 10.0,
) -> Rule:
    """Build the ``random`` rule, which flags strings at least ``exp(min_log_ratio)`` times more likely to be random.

    Every maximal run of at least ``min_length`` characters from ``ALPHABET`` is scored; the default is the minimum
    secret length of the known formats. Scores are summed over the run, so shorter runs need a higher score per
    character. Runs with no letters, such as numbers and separator lines, are ignored.
    """
    pattern = f"[{re.escape(ALPHABET)}]{{{min_length},}}"
    return Rule(
        "random",
        pattern,
        lambda match: match.rlike("[A-Za-z]") & (model.score(match) >= min_log_ratio),
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    text_column: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Scan each full text and add or replace the ``output`` column, an array of (``kind``, ``start``, ``end``) spans.

    A span covers its entire match. Offsets are zero-based code point indices, and ``end`` is exclusive. Rules run
    independently, so spans of different kinds may overlap. Spans are sorted by start, then by rule order. Null or
    empty texts have no spans. Duplicate rows get identical spans, and empty input produces empty output.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    spans = sort_array(
        concat(
            *(
                _find_spans(text, rule, rule_index)
                for rule_index, rule in enumerate(rules)
            )
        )
    )
    secrets = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn(output, secrets)


def _find_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    # Spark does not return match offsets. Derive end offsets from the cumulative lengths of each gap plus its match.
    segments = regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)
    end_offsets = prefix_sums(transform(segments, lambda segment: F.length(segment)))

    def build_span(length: Column, end: Column) -> Column:
        fields = {
            "start": end - length,
            "order": lit(rule_index),
            "end": end,
            "kind": lit(rule.kind),
        }
        return when(
            isnotnull(length),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    def build_accepted_spans(lengths: Column) -> Column:
        spans = F.filter(zip_with(lengths, end_offsets, build_span), isnotnull)
        return when(exists(lengths, isnotnull), spans).otherwise(array())

    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    return let(
        transform(matches, lambda match: when(rule.accepts(match), F.length(match))),
        build_accepted_spans,
    )
