"""Column expressions for normalising and repairing categorical text."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each canonical value to the lowercase substrings or patterns that match it. Earlier entries take precedence.
NormalizationRules = Mapping[str, Sequence[str]]


def first_match(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the text of the first case whose condition is true, or null if none match."""
    case_expr = None
    for condition, text in cases:
        case_expr = (
            F.when(condition, text)
            if case_expr is None
            else case_expr.when(condition, text)
        )
    return F.lit(None).cast("string") if case_expr is None else case_expr


def yes_to_flag(text: Column) -> Column:
    """Return 1 for "yes" (case-insensitive) and 0 otherwise, including for null and whitespace-padded text."""
    return F.when(F.lower(text) == "yes", 1).otherwise(0)


def title_case(text: Column) -> Column:
    """Capitalise each letter that does not follow a letter, and lowercase the rest: "phd's" becomes "Phd'S"."""
    # initcap only treats spaces as word boundaries, so temporarily insert one before each run of letters.
    spaced = F.regexp_replace(F.lower(text), r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def _match_first_rule(
    text: Column,
    rules: NormalizationRules,
    predicate: Callable[[Column, Column], Column],
) -> Column:
    lowered = F.lower(text)
    return first_match(
        (reduce(or_, (predicate(lowered, F.lit(p)) for p in patterns)), canonical)
        for canonical, patterns in rules.items()
    )


def repair_by_substring(text: Column, rules: NormalizationRules) -> Column:
    """Return the first canonical value with a substring match in the lowercased text, or else the title-cased text."""
    return F.coalesce(_match_first_rule(text, rules, F.contains), title_case(text))


def repair_by_pattern(text: Column, rules: NormalizationRules) -> Column:
    """Return the first canonical value with a LIKE pattern matching the lowercased text, or else the original text."""
    return F.coalesce(_match_first_rule(text, rules, F.like), text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving their order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
