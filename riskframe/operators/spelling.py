"""Spelling correction for categorical columns, using user-maintained tables of substring rules or allowed values.

These lookup tables are usually small enough to inline as one expression per column, which avoids a shuffle. Larger
tables are joined to the distinct spellings instead, with identical results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskframe.functions.numeric import count_true
from riskframe.functions.text import first_match
from riskframe.operators.joins import lookup_join
from riskframe.operators.profile import spelling_counts
from riskframe.sources.scratch import materialize

MAX_INLINED_ENTRIES = 200
# Fuzzy matching is unreliable for shorter strings: a single edit turns "No" into "Go".
MIN_FUZZY_MATCH_LENGTH = 3
_NGRAM_LENGTH = 3


def apply_rules(
    df: DataFrame, rules: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Replace each value that contains a rule's fragment, ignoring case, and count the changes in ``n_changed``.

    ``rules`` has columns ``(rule_id, column_name, fragment, replacement)``. Fragments are matched as literal
    substrings, and the lowest ``rule_id`` takes precedence.
    """
    rules = rules.filter(F.col("column_name").isin(list(columns))).withColumn(
        "fragment", F.lower("fragment")
    )
    repaired = _with_repairs(
        df, columns, keys, rules, F.lower, _match_first_rule, _match_first_rule_by_join
    )
    return _apply_repairs(repaired, columns).drop("n_unmatched")


def fuzzy_match_to_allowed(
    df: DataFrame, allowed: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Replace each value with the nearest allowed value within edit distance 1, ignoring case and surrounding spaces.

    ``allowed`` has columns ``(column_name, allowed_value)``; ties are broken by lowest code point. Adds ``n_changed``
    and ``n_unmatched``, which counts the row's non-null values that have no match and are left unchanged.
    """
    allowed = allowed.filter(F.col("column_name").isin(list(columns)))
    targets = allowed.withColumn("target", _normalize_text(F.col("allowed_value")))
    return _apply_repairs(
        _with_repairs(
            df,
            columns,
            keys,
            targets,
            _normalize_text,
            _match_nearest,
            _match_nearest_by_join,
        ),
        columns,
    )


def _with_repairs(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    lookup_df: DataFrame,
    normalize: Callable[[Column], Column],
    match_inline: Callable[[Column, list[Row]], Column],
    match_by_join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add ``_repair_<column>`` for each column, holding the replacement value or null if there is no match."""
    entries = lookup_df.limit(MAX_INLINED_ENTRIES + 1).collect()
    if len(entries) <= MAX_INLINED_ENTRIES:
        repairs = {
            f"_repair_{name}": match_inline(
                F.col(f"_text_{name}"),
                [entry for entry in entries if entry.column_name == name],
            )
            for name in columns
        }
        normalized_columns = {
            f"_text_{name}": normalize(F.col(name)) for name in columns
        }
        return (
            df.withColumns(normalized_columns)
            .withColumns(repairs)
            .drop(*normalized_columns)
        )

    spellings = spelling_counts(df, columns).withColumn(
        "text", normalize(F.col("spelling"))
    )
    repairs = materialize(match_by_join(spellings, lookup_df))
    for name in columns:
        column_repairs = repairs.filter(F.col("column_name") == name).select(
            "spelling", "repair"
        )
        df = lookup_join(df, column_repairs.toDF(name, f"_repair_{name}"), [name], keys)
    return df


def _apply_repairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    repaired = {name: F.coalesce(f"_repair_{name}", name) for name in columns}
    counts = {
        "n_changed": count_true(
            ~repaired[name].eqNullSafe(F.col(name)) for name in columns
        ),
        "n_unmatched": count_true(
            F.isnotnull(name) & F.isnull(f"_repair_{name}") for name in columns
        ),
    }
    return df.withColumns(repaired | counts).drop(
        *(f"_repair_{name}" for name in columns)
    )


def _match_first_rule(text: Column, rules: list[Row]) -> Column:
    sorted_rules = sorted(rules, key=lambda rule: rule.rule_id)
    return first_match(
        (text.contains(rule.fragment), rule.replacement) for rule in sorted_rules
    )


def _match_first_rule_by_join(spellings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each spelling's first matching rule, joining its n-grams to fragment prefixes to generate candidates."""
    text = F.col("text")
    ngrams = (
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"))
        for size in range(1, _NGRAM_LENGTH + 1)
    )
    ngram_index = spellings.withColumn(
        "gram", F.explode(F.array_distinct(F.concat(F.lit([""]), *ngrams)))
    )
    rule_prefixes = rules.withColumn("gram", F.substring("fragment", 1, _NGRAM_LENGTH))
    matches = ngram_index.join(rule_prefixes, ["column_name", "gram"]).filter(
        text.contains(F.col("fragment"))
    )
    return matches.groupBy("column_name", "spelling").agg(
        F.min_by("replacement", "rule_id").alias("repair")
    )


def _normalize_text(text: Column) -> Column:
    return F.lower(F.trim(text))


def _is_one_edit_away(text: Column, target: Column) -> Column:
    return (F.length(text) >= MIN_FUZZY_MATCH_LENGTH) & (
        F.levenshtein(text, target, 1) == 1
    )


def _match_nearest(text: Column, allowed: list[Row]) -> Column:
    sorted_entries = sorted(allowed, key=lambda entry: entry.allowed_value)
    exact_matches = [
        (text == entry.target, entry.allowed_value) for entry in sorted_entries
    ]
    fuzzy_matches = [
        (_is_one_edit_away(text, F.lit(entry.target)), entry.allowed_value)
        for entry in sorted_entries
    ]
    return first_match(exact_matches + fuzzy_matches)


def _match_nearest_by_join(spellings: DataFrame, allowed: DataFrame) -> DataFrame:
    """Find each spelling's nearest allowed value using symmetric delete matching.

    Strings within edit distance 1 become equal after deleting at most one character from each, so these deletion
    variants serve as the join key.
    """
    text, target = F.col("text"), F.col("target")

    def explode_deletions(column: Column) -> Column:
        length = F.length(column)
        variants = F.transform(
            F.sequence(F.lit(1), length + 1),
            lambda pos: F.overlay(column, F.lit(""), pos, 1),
        )
        return F.explode(F.array_distinct(variants))

    max_length = allowed.agg(F.max(F.length(target))).first()[0]
    spelling_variants = spellings.filter(F.length(text) <= max_length + 1).withColumn(
        "stem", explode_deletions(text)
    )
    candidates = spelling_variants.join(
        allowed.withColumn("stem", explode_deletions(target)), ["column_name", "stem"]
    )
    matches = candidates.filter((text == target) | _is_one_edit_away(text, target))
    best_match = F.min(F.struct(text != target, "allowed_value"))["allowed_value"]
    return matches.groupBy("column_name", "spelling").agg(best_match.alias("repair"))
