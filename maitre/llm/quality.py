"""Rule-based document quality filtering, using only built-in Spark functions.

Scanning the text is the expensive step, so it happens once: ``compute_quality_metrics`` records the
metrics and one failure bit per rule. A policy is a bitmask over those failures, so changing the
policy or measuring each rule's impact needs only the metrics table.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    when,
)

from maitre.llm.documents import (
    ID_ONLY,
    pack_columns,
    repartition_small_input,
    unpack_columns,
)


class QualityRule(NamedTuple):
    """A named rule with a SQL predicate over the metrics that is true for failing documents."""

    name: str
    fails: str


# A rule's index is its bit position in stored metrics tables, so append new rules at the end.
RULES = (
    QualityRule("too_short", "n_words < 50"),
    QualityRule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule("symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule("repeated_lines", "100 * dup_line_chars > 30 * line_chars"),
    QualityRule("short_words", "word_chars < 2 * n_words"),
    QualityRule("long_words", "word_chars > 15 * n_words"),
    QualityRule("few_letters", "100 * n_letters < 60 * word_chars"),
    QualityRule("shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule("bullet_list", "n_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines"),
    QualityRule("teasers", "n_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule("damaged_encoding", "100 * n_damaged_chars > word_chars"),
)
RULE_BITS = {rule.name: 1 << index for index, rule in enumerate(RULES)}

# Rules enforced by each policy version. Published versions must never change.
POLICIES = {
    1: ("too_short", "repeated_phrases"),
    2: (
        "too_short",
        "repeated_phrases",
        "symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "bullet_list",
        "teasers",
        "damaged_encoding",
    ),
}
BASE_POLICY, CURRENT_POLICY = 1, 2

_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(packed)",
    "n_symbols": "regexp_count(packed, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(distinct_lines)",
    "n_repeat_words": "size(array_distinct(flatten(transform(repeats, i -> sequence(i, i + 2)))))",
    "n_lines": "size(lines)",
    "line_chars": "length(concat_ws('', lines))",
    "dup_line_chars": "length(concat_ws('', lines)) - length(concat_ws('', distinct_lines))",
    "n_letters": r"length(regexp_replace(packed, r'[^\p{L}\p{M}]+', ''))",
    "n_capitals": r"length(packed) - length(regexp_replace(packed, r'\p{Lu}+', ''))",
    "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'^\s*[-*•◦‣]\s'))",
    "n_ellipsis_lines": r"size(filter(lines, line -> right(line, 8) RLIKE r'(\.\.\.|…)\s*$'))",
    "n_damaged_chars": r"length(packed) - length(replace(packed, '�'))",
}


def compute_quality_metrics(
    docs: DataFrame, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Compute text metrics for each row, plus a ``failures`` bitmask of the rules it fails.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    in any trigram that occurs more than once, including its first occurrence.

    Null or empty text scores 0 on every metric and fails only ``too_short``. Rows are evaluated
    independently, so ids may be null or duplicated. A metric exactly at a rule's threshold passes.
    """
    text_sql = "coalesce(text, '')"
    # Sort the trigrams by hash so that duplicates are adjacent.
    trigrams_sql = """sort_array(transform(
        slice(words, 1, greatest(size(words) - 2, 0)),
        (word, at) -> struct(xxhash64(word, words[at + 1], words[at + 2]) AS hash, at AS at)
    ))"""
    repeats_sql = """filter(
        windows, (it, i) -> it.hash = get(windows, i - 1).hash OR it.hash = get(windows, i + 1).hash
    ).at"""
    metrics = (
        repartition_small_input(pack_columns(docs, keep))
        .selectExpr(
            "kept",
            rf"array_remove(split({text_sql}, r'\s'), '') AS words",
            rf"filter(split({text_sql}, '\n'), line -> line RLIKE r'\S') AS lines",
        )
        .selectExpr("*", f"{trigrams_sql} AS windows", "concat_ws('', words) AS packed")
        .selectExpr(
            "*", f"{repeats_sql} AS repeats", "array_distinct(lines) AS distinct_lines"
        )
        .selectExpr(
            "kept", *(f"bigint({sql}) AS {name}" for name, sql in _METRICS.items())
        )
    )
    failures_sql = " | ".join(
        f"IF({rule.fails}, {RULE_BITS[rule.name]}L, 0L)" for rule in RULES
    )
    return unpack_columns(metrics.withColumn("failures", expr(failures_sql)))


def rule_mask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(RULE_BITS[name] for name in set(rule_names))


def passes_policy(version: int) -> Column:
    """Return a predicate for metrics rows that pass every rule in the given policy version."""
    return col("failures").bitwiseAND(rule_mask(POLICIES[version])) == 0


def apply_policy(metrics: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add ``policy_version``, the pass/fail flag ``kept``, and the list of ``failed_rules``."""
    failed_rules = (
        when(expr(f"failures & {RULE_BITS[name]} != 0"), name)
        for name in POLICIES[version]
    )
    return metrics.withColumns(
        {
            "policy_version": lit(version),
            "kept": passes_policy(version),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )


def ablate_rules(metrics: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Report the impact on a policy of toggling each ``rule`` individually.

    ``failing`` counts the documents that fail the rule. ``decided`` counts those that also pass
    every other rule in the policy, and ``decided_words`` is their total word count. Disabling an
    ``enforced`` rule would keep these documents; enabling an unenforced rule would drop them. Empty
    input returns no rows.
    """
    policy_mask = rule_mask(POLICIES[version])
    rules = (
        expr(f"struct('{name}' AS rule, {bit}L AS bit)")
        for name, bit in RULE_BITS.items()
    )
    fails_rule = "failures & bit != 0"
    is_only_failure = f"failures & ({policy_mask}L | bit) = bit"
    return (
        metrics.groupBy("failures")
        .agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", inline(array(*rules)))
        .groupBy("rule", expr(f"bit & {policy_mask}L != 0 AS enforced"))
        .agg(
            expr(f"sum(IF({fails_rule}, documents, 0)) AS failing"),
            expr(f"sum(IF({is_only_failure}, documents, 0)) AS decided"),
            expr(f"sum(IF({is_only_failure}, words, 0)) AS decided_words"),
        )
    )
