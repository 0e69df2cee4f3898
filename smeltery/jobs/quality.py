"""Data quality jobs that quarantine, log, gate and repair invalid rows without failing on them."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.customers import CUSTOMERS, KEY_COLUMNS, is_deletion
from smeltery.operators.joins import join_dimension, join_null_safe
from smeltery.operators.quality import (
    Rule,
    fails_any_rule,
    failure_count_exprs,
    get_failures_with_reasons,
)
from smeltery.operators.versions import as_of_join
from smeltery.refinement import Refinement
from smeltery.sources.files import create_literal_df
from smeltery.sources.lake import (
    BAD_RECORDS,
    BRONZE,
    CONSTRAINT_FAILURES,
    HELD_LOADS,
    LOAD_VERDICTS,
    PUBLISHED_LOADS,
    REPAIRED,
    VIOLATIONS,
    Lake,
)
from smeltery.sources.scratch import Steps

VIOLATION_SCHEMA = StructType().add("check", "string").add("count", "long")


def log_violations(
    lake: Lake,
    df: DataFrame,
    rules: Sequence[Rule],
    check_name: str | None = None,
    log_table_name: str = VIOLATIONS,
) -> dict[str, int]:
    """Count the rows that fail each rule in a single pass, and log the nonzero counts.

    If ``check_name`` is given, the check is logged only once.
    """
    return _append_to_log(
        lake,
        log_table_name,
        df.agg(*failure_count_exprs(rules)).collect()[0].asDict(),
        check_name,
    )


def rebuild_quarantine(
    lake: Lake,
    df: DataFrame,
    table: Refinement = CUSTOMERS,
    run: int = 0,
    check_name: str | None = None,
) -> dict[str, int]:
    """Overwrite the bad-records table with the invalid rows of ``df``, as of a bronze ``run``.

    Revalidating the same rows therefore adds no duplicates. Failures per rule are counted during
    the write and logged once per ``check_name``.
    """
    observation = Observation()
    invalid_df = _get_invalid_rows(df, table).observe(
        observation, F.count("*"), *failure_count_exprs(table.rules)
    )
    lake[table.bad_records].replace(invalid_df.select("_raw.*"), run)
    failure_counts = {rule.name: observation.get[rule.name] for rule in table.rules}
    return _append_to_log(lake, table.violations, failure_counts, check_name)


def append_to_quarantine(
    lake: Lake, table: Refinement, after_run: int, through_run: int
) -> None:
    """Idempotently quarantine and log the invalid rows in a range of bronze runs."""
    quarantine_table = lake[table.bad_records]
    unchecked_df = lake[table.bronze].read_runs(
        max(after_run, quarantine_table.last_run()), through_run
    )
    quarantine_table.append(
        _get_invalid_rows(unchecked_df, table).select("_raw.*"), number=through_run
    )
    for run in quarantine_table.runs() if table.rules else []:
        if run.number > after_run:
            quarantined_df = table.as_checked(quarantine_table.read_run(run.number))
            log_violations(
                lake,
                quarantined_df,
                table.rules,
                f"bronze-{run.number}",
                table.violations,
            )


def quarantine_with_reasons(lake: Lake, df: DataFrame, rules: Sequence[Rule]) -> int:
    """Store the invalid rows with the rules each one fails, and return the row count."""
    return lake[CONSTRAINT_FAILURES].replace(get_failures_with_reasons(df, rules))


def repair_missing_emails(lake: Lake, source_df: DataFrame) -> int:
    """Move the quarantined rows whose email can be recovered to the repaired-records table.

    Uses the customer's latest non-null bronze email as of the row's timestamp, falling back to the
    current email in the source; ``repaired_from`` records which was used. Rows are deduplicated.
    Returns the number of rows repaired.
    """
    quarantine_table = lake[BAD_RECORDS]
    repaired_table = lake[REPAIRED]
    quarantined_df = quarantine_table.read()
    history_df = lake[BRONZE].read().where(F.col("updated_at").isNotNull())
    candidates_df = _get_email_candidates(
        history_df, "history", "updated_at"
    ).unionByName(_get_email_candidates(source_df, "source"), allowMissingColumns=True)
    missing_email_df = quarantined_df.where(F.col("email").isNull()).drop("email")
    if repaired_table.exists():
        # Skip rows repaired by an earlier run, since a silver rebuild quarantines them again.
        missing_email_df = join_null_safe(
            missing_email_df.distinct(),
            repaired_table.read(),
            missing_email_df.columns,
            "left_anti",
        )
    with Steps(lake.spark) as steps:
        ids_df = steps.store(missing_email_df.select(*KEY_COLUMNS).distinct())
        candidates_df = join_dimension(candidates_df, ids_df, KEY_COLUMNS, "left_semi")
        joined_df = as_of_join(
            missing_email_df,
            candidates_df,
            KEY_COLUMNS,
            "updated_at",
            "updated_at",
            ["email"],
            ["email", "repaired_from"],
        )
        repaired_table.append(
            joined_df.dropna(subset="email").select(
                *quarantined_df.columns, "repaired_from"
            )
        )

    pre_repair_df = repaired_table.read().withColumn(
        "email", F.lit(None).cast("string")
    )
    deduplicated_df = quarantined_df.distinct()
    unrepaired_df = join_null_safe(
        deduplicated_df, pre_repair_df, deduplicated_df.columns, "left_anti"
    )
    return deduplicated_df.count() - quarantine_table.replace(unrepaired_df)


def publish_with_quality_gate(
    lake: Lake, feed_df: DataFrame, max_null_ratio: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Publish each day's inserts and updates, or hold the entire day if too many emails are null.

    A day that receives new rows is re-audited in full and moves between tables if its result
    changes, so the outcome does not depend on how it was batched. Returns all audit results.
    """
    published_table = lake[PUBLISHED_LOADS]
    held_table = lake[HELD_LOADS]
    audit_table = lake[LOAD_VERDICTS]
    upserts_df = feed_df.where(~is_deletion()).withColumn(
        "load_date", F.col("arrived_at").cast("date")
    )
    load_dates = published_table.parts_of(upserts_df)
    for table in (published_table, held_table):
        upserts_df = upserts_df.unionByName(
            table.read_parts(load_dates, upserts_df.schema)
        )
    scaled_threshold = F.col("row_count") * max_null_ratio.numerator

    with Steps(lake.spark) as steps:
        loads_df = steps.store(upserts_df.dropDuplicates(["change_id"]))
        audit_df = steps.store(
            loads_df.groupBy("load_date")
            .agg(F.count("*"), F.count_if(F.isnull("email")))
            .toDF("load_date", "row_count", "null_emails")
            .withColumn(
                "passed",
                F.col("null_emails") * max_null_ratio.denominator <= scaled_threshold,
            )
        )
        passing_dates = published_table.parts_of(audit_df.where("passed"))
        passes_gate = published_table.partition.isin(passing_dates)
        # Write each day to its new table before removing it from the old, so a failure loses no rows.
        held_table.overwrite(loads_df.where(~passes_gate), load_dates - passing_dates)
        published_table.overwrite(loads_df.where(passes_gate), load_dates)
        held_table.overwrite(loads_df.limit(0), passing_dates)
        unchanged_audit_df = audit_table.read_or_empty(audit_df.schema).where(
            ~published_table.partition.isin(load_dates)
        )
        audit_table.replace(audit_df.unionByName(unchanged_audit_df))
    return audit_table.read()


def _get_invalid_rows(df: DataFrame, table: Refinement) -> DataFrame:
    """Return the invalid rows as prepared for validation, with the original values in ``_raw``."""
    return table.as_checked(df.withColumn("_raw", F.struct("*"))).where(
        fails_any_rule(table.rules)
    )


def _get_email_candidates(df: DataFrame, origin: str, *extra_cols: str) -> DataFrame:
    with_email_df = df.where(F.col("email").isNotNull())
    return with_email_df.select(
        *KEY_COLUMNS, "email", F.lit(origin).alias("repaired_from"), *extra_cols
    )


def _append_to_log(
    lake: Lake, log_table_name: str, failure_counts: dict, check_name: str | None
) -> dict[str, int]:
    violations = {
        rule_name: count for rule_name, count in failure_counts.items() if count
    }
    if violations:
        violations_df = create_literal_df(
            lake.spark, list(violations.items()), VIOLATION_SCHEMA
        )
        lake[log_table_name].append(violations_df, check_name)
    return violations
