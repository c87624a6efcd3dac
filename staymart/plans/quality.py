"""Declarative data quality checks for the warehouse, and the report that runs them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
    zeroifnull,
)

from staymart.functions.keys import DISTRICT_SNAPSHOT_KEYS, SNAPSHOT_KEYS
from staymart.functions.literals import array_literal, quote_identifier
from staymart.operators import checks
from staymart.operators.frames import union_all
from staymart.settings import DEFAULTS, ROOM_CATEGORIES, ROOM_TYPES, Settings
from staymart.sources.scratch import materialize

TableReader = Callable[[str], DataFrame]
CheckKind = Literal[
    "not_null",
    "unique",
    "accepted_values",
    "relationships",
    "grain",
    "volume_drift",
    "prices",
]
_SINGLE_PASS_KINDS = (
    "not_null",
    "accepted_values",
    "relationships",
    "prices",
    "volume_drift",
)


@dataclass(frozen=True)
class Check:
    """A data quality check on a column.

    Attributes:
        values: The accepted values, unless `parent` supplies them.
        parent: A reference table whose column of the same name holds all accepted values.
        severity: The status to report if the check fails.
    """

    table: str
    column: str
    kind: CheckKind
    values: tuple[str, ...] = ()
    parent: str | None = None
    severity: Literal["warn", "error"] = "error"


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [Check(table, column, "not_null") for column in columns]


def _primary_key_checks(table: str, column: str) -> list[Check]:
    return [Check(table, column, "not_null"), Check(table, column, "unique")]


SOURCE_CHECKS = (
    *_not_null_checks("listings_all", "listing_id", "city", "snapshot_date"),
    Check("listings_all", "city", "accepted_values", parent="cities"),
    *_not_null_checks("load_area_lists", "city", "subdistrict"),
    *_not_null_checks("stage_areas", "city", "subdistrict", "analysis_district"),
    *_not_null_checks("stage_listings", "listing_id", "city", "snapshot_date"),
    Check("stage_listings", "room_type", "accepted_values", values=ROOM_TYPES),
    Check("stage_listings", "listing_id", "grain"),
    Check("stage_listings", "snapshot_date", "volume_drift", severity="warn"),
)

MART_CHECKS = (
    *_primary_key_checks("area_dimension", "district_key"),
    *_not_null_checks("area_dimension", "city", "district"),
    *_primary_key_checks("listing_fact", "listing_snapshot_key"),
    *_not_null_checks("listing_fact", "district_key", "listing_id", "snapshot_date"),
    Check("listing_fact", "district_key", "relationships", parent="area_dimension"),
    Check("listing_fact", "price_eur", "prices"),
    *_not_null_checks(
        "district_kpis", "district_key", "snapshot_date", "listing_count"
    ),
    *_not_null_checks("price_trend", "city", "district", "median_price_eur"),
    *_primary_key_checks("wide_listings", "listing_snapshot_key"),
    *_not_null_checks("wide_listings", "snapshot_year"),
    Check("wide_listings", "room_category", "accepted_values", values=ROOM_CATEGORIES),
    *_primary_key_checks("district_snapshot_dimension", "district_snapshot_id"),
    *_not_null_checks("district_snapshot_dimension", "district_key"),
    Check(
        "district_snapshot_dimension",
        "district_key",
        "relationships",
        parent="area_dimension",
    ),
    *_primary_key_checks("availability_dimension", "district_snapshot_id"),
    *_primary_key_checks("report_fact", "listing_snapshot_id"),
    *_not_null_checks("report_fact", "district_snapshot_id", "snapshot_date"),
    *(
        Check(
            table,
            "district_snapshot_id",
            "relationships",
            parent="district_snapshot_dimension",
        )
        for table in ("availability_dimension", "report_fact")
    ),
)
ALL_CHECKS = SOURCE_CHECKS + MART_CHECKS


def get_table_checks(*tables: str, among: Sequence[Check] = ALL_CHECKS) -> list[Check]:
    """Return the checks declared on the given tables."""
    return [check for check in among if check.table in tables]


def find_violations(
    check: Check, read_table: TableReader, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows that violate a check, or the invalid values with their row counts."""
    df = read_table(check.table)
    match check.kind:
        case "not_null":
            return checks.check_not_null(df, check.column)
        case "unique":
            return checks.check_unique(df, check.column)
        case "accepted_values":
            accepted_values = read_table(check.parent) if check.parent else check.values
            return checks.check_accepted(df, check.column, accepted_values)
        case "relationships":
            return checks.check_references(df, read_table(check.parent), check.column)
        case "grain":
            return checks.check_grain(df, [*SNAPSHOT_KEYS, check.column])
        case "volume_drift":
            return checks.check_volume_drift(df, settings.drift_limit)
        case "prices":
            return checks.check_prices(df)
    raise ValueError(f"Unknown kind of check {check.kind!r}")


def _count_failures_single_pass(
    suite: dict[int, Check], df: DataFrame, read_table: TableReader, settings: Settings
) -> DataFrame:
    """Count failures per check ID in a single scan of the table.

    Rows are pre-aggregated by the low-cardinality columns that the checks use, so only the grouped
    counts are joined to parent tables or summed into snapshot row counts.
    """
    group_keys = {}
    agg_exprs = [count("*").alias("_rows")]
    for check_id, check in suite.items():
        if check.kind == "not_null":
            agg_exprs.append(
                expr(
                    f"count_if({quote_identifier(check.column)} is null) as _{check_id}"
                )
            )
        elif check.kind == "prices":
            group_keys |= dict.fromkeys(DISTRICT_SNAPSHOT_KEYS)
            agg_exprs.append(expr(f"count_if(price_eur < 0) as _{check_id}"))
            agg_exprs.append(
                expr("every(if(has_price, is_price_outlier, null)) as _only_outliers")
            )
        elif check.kind == "volume_drift":
            group_keys |= dict.fromkeys(SNAPSHOT_KEYS)
        else:
            group_keys[check.column] = None

    grouped_df = df.groupBy(*group_keys).agg(*agg_exprs)
    non_drift_checks = {
        check_id: check
        for check_id, check in suite.items()
        if check.kind != "volume_drift"
    }
    if 0 < len(non_drift_checks) < len(suite):
        grouped_df = materialize(grouped_df, "checks")
    failure_dfs = (
        [_sum_failure_counts(non_drift_checks, grouped_df, read_table)]
        if non_drift_checks
        else []
    )
    for check_id in suite.keys() - non_drift_checks.keys():
        drift_df = checks.check_volume_drift(
            grouped_df, settings.drift_limit, weight="_rows"
        )
        failure_dfs.append(
            drift_df.selectExpr(f"{check_id} as number", "1 as failures")
        )
    return union_all(failure_dfs)


def _sum_failure_counts(
    suite: dict[int, Check], grouped_df: DataFrame, read_table: TableReader
) -> DataFrame:
    map_args = []
    for check_id, check in suite.items():
        value = col(check.column)
        if check.parent:
            parent_keys_df = (
                read_table(check.parent).select(value.alias(f"_{check_id}")).distinct()
            )
            grouped_df = grouped_df.join(
                parent_keys_df, value == col(f"_{check_id}"), "left"
            )
        map_args += [lit(check_id), _failure_count_expr(check, col(f"_{check_id}"))]
    totals_df = grouped_df.agg(create_map(map_args).alias("totals"))
    return totals_df.select(explode("totals").alias("number", "failures"))


def _failure_count_expr(check: Check, check_col: Column) -> Column:
    """Build an expression that counts a check's failures in pre-aggregated rows.

    `check_col` holds either the per-group failure count or the matched parent key.
    """
    value = col(check.column)
    is_invalid = value.isNotNull() & (
        check_col.isNull() if check.parent else ~value.isin(*check.values)
    )
    match check.kind:
        case "not_null":
            return zeroifnull(F.sum(check_col))
        case "accepted_values":
            return count_distinct(when(is_invalid, value))
        case "relationships":
            return zeroifnull(F.sum(when(is_invalid, col("_rows"))))
    groups_with_price, groups_with_median = (
        count_distinct(
            when(expr(f"_only_outliers is {state}"), struct(*DISTRICT_SNAPSHOT_KEYS))
        )
        for state in ("not null", "false")
    )
    return zeroifnull(F.sum(check_col)) + groups_with_price - groups_with_median


def build_quality_report(
    suite: Sequence[Check], read_table: TableReader, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per check with its `failures` count and `status`."""
    if not suite:
        raise ValueError("There is no check to run")
    read_table = cache(read_table)
    failure_dfs, single_pass_suites = [], {}
    for check_id, check in enumerate(suite):
        if check.kind in _SINGLE_PASS_KINDS:
            single_pass_suites.setdefault(check.table, {})[check_id] = check
        else:
            violations_df = find_violations(check, read_table, settings)
            failure_dfs.append(
                violations_df.selectExpr(f"{check_id} as number", "1 as failures")
            )
    failure_dfs += [
        _count_failures_single_pass(
            table_suite, read_table(table), read_table, settings
        )
        for table, table_suite in single_pass_suites.items()
    ]
    check_ids_df = failure_dfs[0].sparkSession.range(len(suite), numPartitions=1)
    zero_counts_df = check_ids_df.selectExpr("int(id) as number", "0 as failures")

    def get_check_attribute(attribute: str) -> Column:
        return get(
            array_literal(getattr(check, attribute) for check in suite), "number"
        )

    grouped_by_check = union_all([zero_counts_df, *failure_dfs]).groupBy("number")
    return grouped_by_check.agg(F.sum("failures").alias("failures")).select(
        get_check_attribute("table").alias("table_name"),
        get_check_attribute("column").alias("column_name"),
        get_check_attribute("kind").alias("check_kind"),
        "failures",
        when(col("failures") == 0, "pass")
        .otherwise(get_check_attribute("severity"))
        .alias("status"),
    )
