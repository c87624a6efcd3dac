"""Build staging, fact, history, dimensions, marts and quality reports from the raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staymart.operators import dimensions, districts, report_tables, staging
from staymart.operators.fact import listing_fact
from staymart.operators.frames import union_all
from staymart.operators.increments import snapshot_loads
from staymart.operators.numbering import Lots, file_stretch
from staymart.plans import quality
from staymart.plans.intake import Intake
from staymart.session import submit
from staymart.settings import DEFAULTS, Settings
from staymart.sources.scratch import materialize, scratch_context
from staymart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SOURCE_REPORT = "source_quality_report"
MART_REPORT = "mart_quality_report"

# Each step and its upstream steps, in topological order. Steps prefixed with an underscore are
# intermediate results that are shared or can run early, and are not published.
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "stage_listings": (),
    "stage_areas": (),
    "area_dimension": ("stage_areas", "stage_listings"),
    "_loads": (),
    "listing_fact": ("stage_listings", "_loads"),
    "listing_history": ("stage_listings", "_loads"),
    "_sizes": ("listing_fact",),
    "_lots": ("listing_fact", "_sizes"),
    "_numbered_profile": ("listing_fact", "_sizes"),
    "_numbered_fact": ("listing_fact", "_lots"),
    "snapshot_dimension": ("_sizes",),
    "wide_listings": ("listing_fact", "area_dimension"),
    "district_kpis": ("_numbered_profile",),
    "district_snapshot_dimension": ("_numbered_profile",),
    "availability_dimension": ("_numbered_profile", "district_snapshot_dimension"),
    "price_trend": ("district_kpis",),
    "report_fact": (
        "_numbered_fact",
        "district_snapshot_dimension",
        "area_dimension",
        "_lots",
    ),
}
TABLES = tuple(name for name in DEPENDENCIES if not name.startswith("_"))
# Surrogate keys shift when a snapshot is added, so these tables are always rebuilt together.
SHARED_ID_TABLES = frozenset(
    {"district_snapshot_dimension", "availability_dimension", "report_fact"}
)
# Maps each staging view to the raw table whose checks also apply to it.
_STAGING_SOURCES = {"stage_listings": "listings_all", "stage_areas": "load_area_lists"}


@dataclass(frozen=True)
class RawTables:
    """Build inputs: loaded listings, raw areas, the room type lookup and the cities.

    `loads` optionally holds the listings' `snapshot_loads` from a load log, which avoids a scan.
    """

    listings: DataFrame
    areas: DataFrame
    room_types: DataFrame
    cities: DataFrame
    loads: DataFrame | None = None

    def for_checks(self) -> dict[str, DataFrame]:
        """Return the raw and staged tables, keyed by the names used in the source checks."""
        return {
            "listings_all": self.listings,
            "load_area_lists": self.areas,
            "cities": self.cities,
            "stage_listings": staging.stage_listings(self.listings, self.room_types),
            "stage_areas": staging.stage_areas(self.areas),
        }


@dataclass(frozen=True)
class BuildResult:
    """Tables built, tables skipped after a failed check, and the upsert's null-key row count."""

    built: list[str]
    skipped: list[str]
    keyless_rows: int = 0


def _resolve_steps(
    selection: Iterable[str], warehouse: Warehouse, checks_enabled: bool
) -> list[str]:
    """Return the selected tables, tables sharing their ids, and any missing dependencies."""
    required = set(selection)
    if unknown := required - set(TABLES):
        raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
    if required & SHARED_ID_TABLES:
        required |= SHARED_ID_TABLES
    for name in reversed(DEPENDENCIES):
        if name in required:
            suite = quality.get_table_checks(name) if checks_enabled else []
            parents = {check.parent for check in suite} & set(TABLES)
            inputs = {*DEPENDENCIES[name], *parents} - required
            required |= {step for step in inputs if not warehouse.table(step).exists()}
    return [name for name in DEPENDENCIES if name in required]


class _StepBuilder:
    """Runs individual build steps and provides access to their results."""

    def __init__(
        self,
        raw: RawTables,
        warehouse: Warehouse,
        settings: Settings,
        full_refresh: bool,
    ):
        self._raw = raw
        self._warehouse = warehouse
        self._settings = settings
        self._full = full_refresh
        self._unstored = raw.for_checks()
        self._id = uuid4().hex
        self._stored = cache(lambda name: warehouse.table(name).read())
        self.keyless_rows = 0

    def has(self, name: str) -> bool:
        return name in self._unstored or self._warehouse.has(name)

    def read(self, name: str) -> DataFrame | Lots:
        if name in self._unstored:
            return self._unstored[name]
        return self._stored(name)

    def make(self, name: str) -> None:
        if name in _STAGING_SOURCES:
            self._warehouse.expose(name, self.read(name))
        elif name == "_loads":
            loads = self._raw.loads or snapshot_loads(self._raw.listings)
            self._unstored[name] = materialize(loads, "loads")
        elif name == "listing_fact":
            self.keyless_rows = self._intake().update_fact(
                self._warehouse.table(name), self._fact
            )
        elif name == "listing_history":
            self._intake().update_history(self._warehouse.table(name))
        else:
            result = _STEP_DEFINITIONS[name](*map(self.read, DEPENDENCIES[name]))
            if name in TABLES:
                self._warehouse.table(name).replace(result, origin=self._id)
            else:
                self._unstored[name] = result

    def report(self, suite: Sequence[quality.Check]) -> DataFrame:
        runnable = [
            check for check in suite if not check.parent or self.has(check.parent)
        ]
        return quality.build_quality_report(runnable, self.read, self._settings)

    def _intake(self) -> Intake:
        return Intake(
            self._raw.listings,
            self.read("_loads"),
            self._settings.load_mode,
            self._full,
        )

    def _fact(self, listings: DataFrame) -> DataFrame:
        return listing_fact(listings, self._raw.room_types, self._settings.price_cap)


def _build_report_fact(*inputs: DataFrame) -> DataFrame:
    """Build the report fact, sorted within partitions for better shuffle compression on export."""
    df = report_tables.report_fact(*inputs)
    return df.sortWithinPartitions(
        "district_snapshot_id", "subdistrict", "room_type", "host_id"
    )


# Steps that are fully recomputed. Each function takes the step's `DEPENDENCIES` in order.
_STEP_DEFINITIONS: dict[str, Callable[..., DataFrame | Lots]] = {
    "area_dimension": dimensions.area_dimension,
    "_sizes": lambda fact: materialize(districts.count_district_rows(fact), "sizes"),
    "_lots": lambda fact, sizes: report_tables.listing_lots(
        fact, sizes, file_stretch()
    ),
    "_numbered_profile": districts.build_profile_with_ids,
    "_numbered_fact": lambda fact, buckets: report_tables.listing_snapshot_ids(
        fact, file_stretch(), buckets
    ),
    "snapshot_dimension": dimensions.snapshot_dimension,
    "wide_listings": report_tables.wide_listings,
    "district_kpis": lambda profile: profile.select(*districts.KPI_COLUMNS),
    "district_snapshot_dimension": districts.district_snapshot_dimension,
    "availability_dimension": lambda profile, _ids: districts.availability_dimension(
        profile
    ),
    "price_trend": districts.price_trend,
    "report_fact": _build_report_fact,
}


def _get_step_checks(
    steps: Iterable[str], suite: Sequence[quality.Check]
) -> list[quality.Check]:
    tables = {table for name in steps for table in (name, _STAGING_SOURCES.get(name))}
    return quality.get_table_checks(*tables, among=suite)


def build_warehouse(
    raw: RawTables,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    *,
    select: Iterable[str] = TABLES,
    full_refresh: bool = False,
    run_checks: bool = True,
    skip_after_error: bool = False,
) -> BuildResult:
    """Build the warehouse, starting each table as soon as its dependencies are published.

    Staging tables become views, fact and history are updated incrementally, and all other tables
    are overwritten. An interrupted build leaves no table partially written and is safe to rerun.

    Args:
        raw: The raw input tables.
        warehouse: The target warehouse.
        settings: Price cap, drift limit and load mode.
        select: The tables to build; missing dependencies are built too.
        full_refresh: Rebuild fact and history from scratch. Required after a price cap change.
        run_checks: Run quality checks and replace the built tables' results in `SOURCE_REPORT`
            and `MART_REPORT`.
        skip_after_error: Skip steps downstream of a table that fails a check of severity 'error'.
    """
    steps = _resolve_steps(select, warehouse, run_checks or skip_after_error)
    builder = _StepBuilder(raw, warehouse, settings, full_refresh)
    build_futures: dict[str, Future[bool]] = {}
    validation_futures: dict[str, Future[bool]] = {}

    def run_step(name: str) -> bool:
        if not all(
            validation_futures[step].result()
            for step in DEPENDENCIES[name]
            if step in steps
        ):
            logger.warning("Skipping %s after a failed check upstream", name)
            return False
        builder.make(name)
        return True

    def validate_step(name: str) -> bool:
        suite = _get_step_checks([name], quality.ALL_CHECKS)
        if not (skip_after_error and suite):
            return build_futures[name].result()
        required_steps = {name, *(check.parent for check in suite)} & set(steps)
        if not all(build_futures[step].result() for step in required_steps):
            return False
        return builder.report(suite).filter(col("status") == "error").isEmpty()

    def write_report(report_name: str, suite: Sequence[quality.Check]) -> None:
        steps_to_check = [
            name
            for name in steps
            if _get_step_checks([name], suite) and build_futures[name].result()
        ]
        if not steps_to_check:
            return
        table = warehouse.table(report_name)
        checks = _get_step_checks(steps_to_check, suite)
        results = builder.report(checks)
        if table.exists():
            is_rechecked = col("table_name").isin({check.table for check in checks})
            results = results.unionByName(table.read().filter(~is_rechecked))
        table.replace(results)

    suites = {SOURCE_REPORT: quality.SOURCE_CHECKS, MART_REPORT: quality.MART_CHECKS}
    with scratch_context(), ThreadPoolExecutor(2 * len(steps) + len(suites)) as pool:
        submit_task = partial(submit, pool, warehouse.spark)
        for name in steps:
            build_futures[name] = submit_task(partial(run_step, name))
            validation_futures[name] = submit_task(partial(validate_step, name))
        report_futures = [
            submit_task(partial(write_report, *pair))
            for pair in suites.items()
            if run_checks
        ]
    for future in (*validation_futures.values(), *report_futures):
        future.result()

    tables = [name for name in steps if name in TABLES]
    built = [name for name in tables if build_futures[name].result()]
    return BuildResult(
        built, [name for name in tables if name not in built], builder.keyless_rows
    )


def describe_tables(warehouse: Warehouse, names: Iterable[str] = TABLES) -> DataFrame:
    """Read each table and return its row count, column count and latest snapshot date."""
    placeholder_row = warehouse.spark.range(1, numPartitions=1)

    def build_stats_inputs(name: str) -> Iterator[DataFrame]:
        df = warehouse.read(name)
        table_exprs = (f"'{name}' as table_name", f"{len(df.columns)} as column_count")
        date_expr = "snapshot_date" if "snapshot_date" in df.columns else "date(null)"
        yield df.selectExpr(*table_exprs, "1 as row_count", f"{date_expr} as day")
        yield placeholder_row.selectExpr(
            *table_exprs, "0 as row_count", "date(null) as day"
        )

    unioned = union_all(chain.from_iterable(map(build_stats_inputs, names)))
    return unioned.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"),
        F.max("column_count").alias("column_count"),
        F.max("day").alias("last_snapshot_date"),
    )
