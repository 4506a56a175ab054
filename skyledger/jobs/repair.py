"""Repair a table by quarantining the rows that fail its quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType

from skyledger.operators.quality import TableChecks, quality_summary
from skyledger.schemas import build_schema
from skyledger.scratch import Workspace
from skyledger.sources.redo import RedoLog
from skyledger.sources.tables import Table, by_number


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table, which stores each removed row in full with its failed checks and repair number."""
    schema = build_schema(
        *table.schema,
        offences=ArrayType(StringType()),
        is_surplus=BooleanType(),
        repair=IntegerType(),
    )
    return Table(
        table.spark,
        f"{table.path}.quarantine",
        schema,
        by_number("repair"),
        table.format,
    )


def repair_table(table: Table, checks: TableChecks) -> dict[str, int]:
    """Remove rows that fail a check, then deduplicate by key. Returns counts from before and after the repair.

    Flagged rows are written to a redo log first, so the next run completes an interrupted repair. A table that
    passes is not rewritten. The table's files are replaced, so no stream may be reading from or writing to it.
    """
    quarantine = get_quarantine_table(table)
    is_valid = size("offences") == 0

    def apply_repair(flagged_df: DataFrame) -> None:
        quarantine.replace_partitions(flagged_df.filter(~is_valid))
        table.overwrite(flagged_df.filter(is_valid))

    def count_failed_checks() -> int:
        return quality_summary(checks.report(table.read())).first().failed_checks

    redo_log = RedoLog(table.spark, f"{table.path}.repair", apply_repair)
    redo_log.finish()
    rows_before = table.read().count()
    failed_before = count_failed_checks()
    repair_number = max(quarantine.partitions(), default=0) + 1
    if failed_before:
        with Workspace() as workspace:
            indexed_df = workspace.store(
                table.read().withColumn("row_id", monotonically_increasing_id())
            )
            redo_log.run(
                _flag_rows_to_remove(indexed_df, checks).withColumn(
                    "repair", lit(repair_number)
                )
            )
    removed_counts = dict(
        quarantine.read_partitions([repair_number])
        .groupBy("is_surplus")
        .count()
        .collect()
    )
    return {
        "rows_before": rows_before,
        "invalid_rows": removed_counts.get(False, 0),
        "surplus_rows": removed_counts.get(True, 0),
        "rows_after": table.read().count(),
        "failed_checks_before": failed_before,
        "failed_checks_after": count_failed_checks(),
    }


def _flag_rows_to_remove(df: DataFrame, checks: TableChecks) -> DataFrame:
    """Flag invalid and duplicate rows. Aggregating per key and joining back on ``row_id`` avoids skew from hot keys."""
    violations = array_compact(
        array(
            *(
                when(condition, check_name)
                for check_name, condition in checks.faults.items()
            )
        )
    )
    df = df.withColumns({"offences": violations, "is_surplus": lit(False)})
    is_valid = size("offences") == 0
    for check_name, key_columns in checks.unique.items():
        retained_ids_df = (
            df.filter(is_valid)
            .groupBy(*key_columns)
            .agg(F.min("row_id").alias("keeper"))
            .select("keeper")
        )
        is_duplicate = is_valid & isnull("keeper")
        flag_columns = {
            "offences": when(is_duplicate, lit([check_name])).otherwise(
                col("offences")
            ),
            "is_surplus": col("is_surplus") | is_duplicate,
        }
        df = (
            df.join(retained_ids_df, col("row_id") == col("keeper"), "left")
            .withColumns(flag_columns)
            .drop("keeper")
        )
    return df.drop("row_id")
