"""Infer candidate data quality rules for an engineer to approve.

Rules are inferred from an 80% training split and then evaluated on all rows, so each comes with
its failure rate on holdout data.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from smeltery.operators.quality import Rule, max_length, not_null_rule
from smeltery.operators.sketches import find_frequent_values
from smeltery.sources.files import create_literal_df

CANDIDATE_SCHEMA = (
    StructType()
    .add("column_name", "string")
    .add("rule_name", "string")
    .add("violation", "string")
    .add("failure_rate", "double")
    .add("max_failure_rate", "double")
    .add("holdout_failure_rate", "double")
    .add("holds", "boolean")
)

# Minimum fraction of rows for a format mask or a value to be included in a column's allowed set.
_MIN_FORMAT_SHARE = 0.02
_MIN_VALUE_SHARE = 0.0005

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Maps each format mask symbol to the regex for the tokens it represents.
_TOKEN_PATTERNS = {"A": r"\p{Lu}+", "9": "[0-9]+", "w": f"{_ALPHANUMERIC_PATTERN}+"}
_BLANK_OR_PADDED = r"^$|^\s|\s$"


def propose_rules(df: DataFrame, max_failure_rate: float = 0.1) -> DataFrame:
    """Propose null, length, padding, format, allowed-value and bound rules that most rows pass.

    ``Rule(rule_name, violation)`` turns an approved row into a rule for the quality jobs.
    In the output, ``failure_rate`` is the fraction of training rows that violate the rule,
    ``max_failure_rate`` is the alert threshold for a load, and ``holds`` is whether the holdout
    rows stayed within that threshold.
    """
    # Duplicate rows have the same hash, so they cannot leak across the train/holdout split.
    is_holdout = F.pmod(F.xxhash64(*df.columns), F.lit(5)) == 0
    candidates = list(_generate_candidate_rules(df.where(~is_holdout)))
    failure_rates = F.array(
        *(F.avg(rule.fails().cast("int")) for _, rule in candidates)
    )
    split_stats_df = df.groupBy(is_holdout).agg(
        F.count("*").alias("size"), failure_rates.alias("rates")
    )
    stats_by_split = {row[0]: row for row in split_stats_df.collect()}
    train_stats = stats_by_split.get(False)
    holdout_stats = stats_by_split.get(True)

    proposals = []
    for index, (column, rule) in enumerate(candidates):
        train_rate = train_stats.rates[index]
        if train_rate <= max_failure_rate:
            threshold = _compute_alert_threshold(
                train_rate, (holdout_stats or train_stats).size
            )
            holdout_rate = holdout_stats.rates[index] if holdout_stats else None
            holds = holdout_rate <= threshold if holdout_stats else None
            proposals.append(
                (
                    column,
                    rule.name,
                    rule.violation,
                    train_rate,
                    threshold,
                    holdout_rate,
                    holds,
                )
            )
    return create_literal_df(df.sparkSession, proposals, CANDIDATE_SCHEMA)


def _compute_alert_threshold(rate: float, row_count: int) -> float:
    """Return 1.5 times ``rate`` plus a sampling margin for ``row_count`` rows, capped at 1."""
    return min(1.5 * rate + 3 * math.sqrt(rate / row_count) + 3 / row_count, 1.0)


def _generate_candidate_rules(df: DataFrame) -> Iterator[tuple[str, Rule]]:
    row_count, *column_stats = df.agg(
        F.count("*"), *map(_build_column_stats, df.schema)
    ).collect()[0]
    for name, stats in zip(df.columns, column_stats):
        if stats.filled:
            yield from ((name, rule) for rule in _infer_limit_rules(name, stats))
    if string_cols := [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]:
        yield from _infer_format_and_value_rules(df.select(*string_cols), row_count)


def _build_column_stats(field: StructField) -> Column:
    stats = {"filled": F.count(field.name)}
    if isinstance(field.dataType, StringType):
        stats["usual_length"] = F.percentile(F.length(field.name), 0.99)
    elif isinstance(field.dataType, NumericType):
        stats["least"] = F.min(field.name)
    elif field.dataType.simpleString() in ("date", "timestamp", "timestamp_ntz"):
        stats["first_year"] = F.min(F.year(field.name))
    return F.struct(*(expr.alias(name) for name, expr in stats.items()))


def _infer_limit_rules(name: str, stats: Row) -> Iterator[Rule]:
    """Yield the not-null, length, padding and lower-bound rules that apply to a column.

    Numeric and temporal columns get no upper bound, because keys and timestamps keep growing.
    """
    yield not_null_rule(name)
    if "usual_length" in stats:
        yield max_length(name, 2 * math.ceil(stats.usual_length))
        yield Rule(
            f"padded_{name}", f"`{name}` RLIKE {_to_sql_literal(_BLANK_OR_PADDED)}"
        )
    if "least" in stats and stats.least >= 0:
        yield Rule(f"negative_{name}", f"`{name}` < 0")
    if "first_year" in stats:
        yield Rule(f"early_{name}", f"year(`{name}`) < {stats.first_year}")


def _infer_format_and_value_rules(
    strings_df: DataFrame, row_count: int
) -> Iterator[tuple[str, Rule]]:
    """Yield rules that allow each column's common formats and the frequent values matching them.

    The minimum share thresholds bound the number of formats and values collected.
    """
    format_mask = _to_format_mask(F.col("value")).alias("shape")
    unpivoted_df = strings_df.unpivot(
        [], strings_df.columns, "column_name", "value"
    ).dropna()
    mask_counts = unpivoted_df.groupBy("column_name", format_mask).count()
    allowed_masks = defaultdict(list)
    allowed_values = defaultdict(list)
    for row in sorted(
        mask_counts.where(F.col("count") >= _MIN_FORMAT_SHARE * row_count).collect()
    ):
        allowed_masks[row.column_name].append(row.shape)
    frequent_values = find_frequent_values(
        strings_df, strings_df.columns, _MIN_VALUE_SHARE
    )
    for row in sorted(frequent_values.select("*", format_mask).collect()):
        if row.shape in allowed_masks.get(row.column_name, ()):
            allowed_values[row.column_name].append(row.value)

    for name, masks in allowed_masks.items():
        pattern = _to_sql_literal(rf"\A(?:{'|'.join(map(_mask_to_regex, masks))})\z")
        yield name, Rule(f"misshapen_{name}", f"`{name}` NOT RLIKE {pattern}")
    for name, values in allowed_values.items():
        in_list = ", ".join(map(_to_sql_literal, values))
        yield name, Rule(f"unusual_{name}", f"`{name}` NOT IN ({in_list})")


def _to_format_mask(text: Column) -> Column:
    """Replace each token with its format mask symbol, e.g. 'AB-12 x7' becomes 'A-9 w'."""
    uppercase_or_digits = (
        f"(?:{_TOKEN_PATTERNS['A']}|{_TOKEN_PATTERNS['9']})(?!{_ALPHANUMERIC_PATTERN})"
    )
    text = F.regexp_replace(
        text,
        f"(?<!{_ALPHANUMERIC_PATTERN})(?!{uppercase_or_digits}){_TOKEN_PATTERNS['w']}",
        "w",
    )
    return F.regexp_replace(
        F.regexp_replace(text, _TOKEN_PATTERNS["A"], "A"), _TOKEN_PATTERNS["9"], "9"
    )


def _mask_to_regex(shape: str) -> str:
    return "".join(
        _TOKEN_PATTERNS.get(symbol) or _escape_regex_char(symbol) for symbol in shape
    )


def _escape_regex_char(character: str) -> str:
    return f"\\{character}" if character in r"\.[]{}()*+?^$|" else character


def _to_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL literal, escaping ``${...}`` to avoid Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"
