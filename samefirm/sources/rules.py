"""Apply user-defined text cleaning rules from a rules table of any size."""

from collections.abc import Iterator
from itertools import islice

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from samefirm.functions.text import remove_tokens, replace_terms
from samefirm.operators.skew import skewed_join
from samefirm.sources.workspace import Lookup, release_staged, stage

# Rule limit for one query plan. Larger rule sets use multiple passes or a join, with equal results.
MAX_RULES_PER_PLAN = 500


class RuleError(ValueError):
    """Raised when the rules table cannot be applied."""


def apply_text_rules(
    df: DataFrame, column: str, rules: DataFrame, target_field: str
) -> DataFrame:
    """Apply the field's ``replace`` rules in order, then drop its ``remove`` tokens."""
    replacements = _iter_replacements(_filter_rules(rules, target_field, "replace"))
    staged_dfs = []
    while chunk := list(islice(replacements, MAX_RULES_PER_PLAN)):
        df = df.withColumn(column, replace_terms(F.col(column), chunk))
        if len(chunk) == MAX_RULES_PER_PLAN:
            df = stage(df)
            release_staged(*staged_dfs)
            staged_dfs = [df]

    terms_df = _filter_rules(rules, target_field, "remove").select("term")
    terms = [row.term for row in terms_df.take(MAX_RULES_PER_PLAN + 1)]
    if len(terms) > MAX_RULES_PER_PLAN:
        return _remove_tokens_by_join(stage(df), column, Lookup(terms_df))
    return df.withColumn(column, remove_tokens(column, terms)) if terms else df


def flag_denied(
    df: DataFrame, column: str, rules: DataFrame, target_field: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where ``column`` equals one of the field's ``deny`` terms."""
    denylist = Lookup(
        _filter_rules(rules, target_field, "deny")
        .selectExpr("term AS _denied")
        .distinct()
    )
    joined = denylist.join_to(df, F.col(column) == F.col("_denied"), "left")
    return joined.select(*df.columns, F.isnotnull("_denied").alias(flag_column))


def _filter_rules(rules: DataFrame, target_field: str, kind: str) -> DataFrame:
    return rules.filter(
        (F.col("target_field") == target_field) & (F.col("rule_kind") == kind)
    )


def _iter_replacements(rules: DataFrame) -> Iterator[tuple[str, str]]:
    """Yield validated patterns and escaped replacements, fetching one partition at a time."""
    for rule in rules.orderBy("rule_id").toLocalIterator():
        _validate_pattern(rules.sparkSession, rule)
        yield rule.term, (rule.replacement or "").replace("\\", "\\\\").replace(
            "$", "\\$"
        )


def _validate_pattern(spark: SparkSession, rule: Row) -> None:
    """Check that the pattern compiles in the JVM regex engine that will run it."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(rule.term)
    except IllegalArgumentException as error:
        raise RuleError(
            f"Rule {rule.rule_id} has an invalid pattern: {rule.term!r}"
        ) from error


def _remove_tokens_by_join(df: DataFrame, column: str, terms: Lookup) -> DataFrame:
    """Remove tokens found in ``terms``, matching once per distinct text and joining back."""
    tokens = F.split(column, " ")
    exploded = (
        df.select(column)
        .distinct()
        .withColumn("term", F.explode(F.array_distinct(tokens)))
    )
    matched = skewed_join(exploded, terms, ["term"], "left_semi")
    terms_by_text = Lookup(
        matched.groupBy(column).agg(F.collect_list("term").alias("_listed"))
    )
    remaining_tokens = F.filter(
        tokens, lambda token: ~F.array_contains("_listed", token).eqNullSafe(True)
    )
    joined = skewed_join(df, terms_by_text, [column], "left")
    return joined.withColumn(column, F.array_join(remaining_tokens, " ")).select(
        *df.columns
    )
