"""Data quality checks. Each check selects its violations and passes if there are none."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    when,
)

from slotcast.operators.conform import union_batches
from slotcast.session import create_small_dataframe

PASS, WARN, ERROR = "pass", "warn", "error"

Models = Mapping[str, DataFrame]


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule for one model.

    Provide either ``broken``, a row-level predicate that is true for failing rows, or ``find(df, models)``, which
    returns the failures. All row-level checks on a model share one scan. If ``counted`` is set, failures are counted
    as distinct values of that expression.
    """

    model: str
    check_type: str
    columns: tuple[str, ...]
    broken: Column | None = None
    find: Callable[[DataFrame, Models], DataFrame] | None = None
    counted: Column | None = None
    severity: str = ERROR
    store_failures: bool = False

    def __post_init__(self):
        if (self.broken is None) == (self.find is None):
            raise ValueError("A check needs either a predicate or a function")
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"The severity is {WARN} or {ERROR}, not {self.severity!r}"
            )

    @property
    def name(self) -> str:
        return "_".join((self.model, self.check_type, *self.columns))

    def failures(self, models: Models) -> DataFrame:
        df = models[self.model]
        return df.filter(self.broken) if self.find is None else self.find(df, models)


def not_null(model: str, column: str, **options) -> Check:
    return Check(model, "not_null", (column,), col(column).isNull(), **options)


def accepted_range(
    model: str, column: str, min_value: float, max_value: float, **options
) -> Check:
    """Check that values are within the inclusive bounds. Nulls pass."""
    return Check(
        model,
        "accepted_range",
        (column,),
        ~col(column).between(min_value, max_value),
        **options,
    )


def accepted_values(model: str, column: str, values: Sequence[str], **options) -> Check:
    """Check that values are in the allowed list. Nulls pass, and each distinct invalid value counts as one failure."""
    return Check(
        model,
        "accepted_values",
        (column,),
        ~col(column).isin(*values),
        counted=col(column),
        **options,
    )


def non_negative(model: str, column: str, **options) -> Check:
    return Check(model, "non_negative", (column,), col(column) < 0, **options)


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of ``occurrences``. Nulls are treated as equal."""
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )


def unique(model: str, column: str, **options) -> Check:
    """Check that non-null values are unique."""

    def find_duplicates(df: DataFrame, _: Models) -> DataFrame:
        return find_duplicate_keys(df.filter(col(column).isNotNull()), [column])

    return Check(model, "unique", (column,), find=find_duplicates, **options)


def unique_combination(model: str, columns: Sequence[str], **options) -> Check:
    """Check that a composite key is unique, including keys that contain nulls."""

    def find_duplicates(df: DataFrame, _: Models) -> DataFrame:
        return find_duplicate_keys(df, columns)

    return Check(
        model, "unique_combination", tuple(columns), find=find_duplicates, **options
    )


def relationships(
    model: str, column: str, parent: str, parent_column: str, **options
) -> Check:
    """Check referential integrity: every non-null value must exist in the parent model."""

    def find_orphans(df: DataFrame, models: Models) -> DataFrame:
        parent_keys = models[parent].select(col(parent_column).alias(column))
        return df.filter(col(column).isNotNull()).join(
            parent_keys, [column], "left_anti"
        )

    return Check(model, "relationships", (column,), find=find_orphans, **options)


def fails_any_check(checks: Iterable[Check]) -> Column:
    """Return a non-null predicate that is true if a row fails any of the row-level checks."""
    return greatest(lit(False), *(check.broken for check in checks))


def broken_checks(
    checks: Sequence[Check], describe: Callable[[Check], Column]
) -> Column:
    """Return an array column with ``describe(check)`` for each row-level check that a row fails."""
    return array_compact(
        array(*(when(check.broken, describe(check)) for check in checks))
    )


def explode_violations(
    df: DataFrame, checks: Sequence[Check], describe: Callable[[Check], Column]
) -> DataFrame:
    """Return one row per input row and failed row-level check, adding the fields of the ``describe(check)`` struct."""
    return df.filter(fails_any_check(checks)).select(
        "*", inline(broken_checks(checks, describe))
    )


def _row_failures(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Return one row per row-level violation, with the ``check`` index and the value used for distinct counts."""
    failed_indices = array(
        *(when(check.broken, index) for index, check in checks.items())
    )
    values = [
        when(col("check") == i, c.counted.cast("string"))
        for i, c in checks.items()
        if c.counted is not None
    ]
    return (
        df.filter(fails_any_check(checks.values()))
        .withColumn("check", explode(failed_indices))
        .filter(col("check").isNotNull())
        .select("check", coalesce(*values, lit("")).alias("_value"))
    )


def count_failures(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Count ``failures`` per ``check``, identified by its index in ``checks``. Passing checks are omitted."""
    if missing_models := sorted({check.model for check in checks} - models.keys()):
        raise ValueError(f"Checks name models that weren't given: {missing_models}")

    failure_dfs = [
        check.failures(models).select(
            lit(index).alias("check"), lit("").alias("_value")
        )
        for index, check in enumerate(checks)
        if check.find is not None
    ]
    for model, df in models.items():
        if row_checks := {
            i: check
            for i, check in enumerate(checks)
            if check.model == model and check.find is None
        }:
            failure_dfs.append(_row_failures(df, row_checks))
    use_distinct_count = col("check").isin(
        [index for index, check in enumerate(checks) if check.counted is not None]
    )
    failure_count = when(use_distinct_count, count_distinct("_value")).otherwise(
        count("*")
    )
    return (
        union_batches(failure_dfs).groupBy("check").agg(failure_count.alias("failures"))
    )


def run_checks(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Evaluate all checks in a single query, returning one row per check with its ``failures`` and ``status``."""
    counts_df = count_failures(models, checks)
    checks_df = create_small_dataframe(
        counts_df.sparkSession,
        [
            (index, c.model, c.check_type, ",".join(c.columns), c.severity)
            for index, c in enumerate(checks)
        ],
        "check int, model string, check_type string, column_names string, severity string",
    )
    failure_count = coalesce("failures", lit(0))
    return checks_df.join(counts_df, "check", "left").select(
        *checks_df.columns[1:],
        failure_count.alias("failures"),
        when(failure_count == 0, PASS).otherwise(col("severity")).alias("status"),
    )
