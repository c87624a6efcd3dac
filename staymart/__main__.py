"""Run the warehouse jobs from the command line or with spark-submit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame

from staymart.operators.checks import check_freshness
from staymart.plans import build, catalog, export, load, quality
from staymart.plans.refresh import read_raw_tables, refresh
from staymart.plans.upkeep import tidy_warehouse
from staymart.session import get_session
from staymart.settings import DEFAULTS, LoadMode, Settings
from staymart.sources.feeds import load_lookup
from staymart.sources.inputs import read_input
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import TARGET_FILE_BYTES, Warehouse
from staymart.streaming.landing import load_landed_files


def _read_config_input(
    warehouse: Warehouse, args: argparse.Namespace, name: str
) -> DataFrame:
    if name == "room_types" and args.room_types:
        return load_lookup(warehouse.spark, args.room_types)
    return read_input(warehouse.spark, args.config, name)


def _raw(warehouse: Warehouse, args: argparse.Namespace) -> build.RawTables:
    room_types, cities = (
        _read_config_input(warehouse, args, name) for name in ("room_types", "cities")
    )
    return read_raw_tables(warehouse, room_types, cities)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    """Print up to `--rows` rows, noting any truncation, and write all rows to `--output` if set."""
    if args.output:
        df.write.parquet(args.output)
    preview = df.limit(args.rows + 1).toPandas()
    print(preview[: args.rows].to_string(index=False))
    if len(preview) > args.rows:
        hint = f"all are in {args.output}" if args.output else "see --rows and --output"
        print(f"Only the first {args.rows} rows are shown; {hint}.")


def _report_status(report: DataFrame, args: argparse.Namespace) -> int:
    """Show a report sorted by `status`, errors first, and return exit code 1 if it has errors."""
    report = materialize(report, "report")
    _show(report.orderBy(report.status != "error", report.status != "warn"), args)
    return int(not report.where("status = 'error'").isEmpty())


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the raw tables with the landed summary files, archives and area lists."""
    cities = _read_config_input(warehouse, args, "cities")
    manifest = _read_config_input(warehouse, args, "archive_manifest")
    load_log = load.load_raw_layer(
        args.landing, warehouse, cities, manifest, datetime.now(UTC)
    )
    _show(load_log.orderBy("city", "snapshot_date"), args)


def _load_detail(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the raw detail table with the landed detail files."""
    cities = _read_config_input(warehouse, args, "cities")
    load_log = load.load_detail(args.landing, warehouse, cities, datetime.now(UTC))
    _show(load_log.orderBy("city", "snapshot_date"), args)


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append summary files to the raw listings as they land."""
    cities = _read_config_input(warehouse, args, "cities")
    load_landed_files(args.landing, warehouse, cities, args.every).awaitTermination()


def _build(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Build fact, history, dimensions and marts from the raw tables, and store check results."""
    result = build.build_warehouse(
        _raw(warehouse, args),
        warehouse,
        Settings(args.price_cap, args.drift_limit, args.load_mode),
        select=args.select or build.TABLES,
        full_refresh=args.full_refresh,
        skip_after_error=args.skip_after_error,
    )
    build.describe_tables(warehouse, result.built).show(truncate=False)
    return int(bool(result.skipped))


def _check(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run data quality checks on all or selected tables without building anything."""
    source_tables = _raw(warehouse, args).for_checks()
    suite = (
        quality.get_table_checks(*args.select) if args.select else quality.ALL_CHECKS
    )

    def read_table(name: str) -> DataFrame:
        return source_tables[name] if name in source_tables else warehouse.read(name)

    settings = Settings(drift_limit=args.drift_limit)
    return _report_status(
        quality.build_quality_report(suite, read_table, settings), args
    )


def _freshness(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Report the age of the latest load."""
    return _report_status(
        check_freshness(warehouse.read(load.LOAD_LOG), datetime.now(UTC)), args
    )


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the built tables and the check results."""
    for name in filter(
        warehouse.has, (*build.TABLES, build.SOURCE_REPORT, build.MART_REPORT)
    ):
        warehouse.expose(name, warehouse.read(name))
    _show(warehouse.spark.sql(args.query), args)


def _catalog(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build and store a catalog of all columns in the warehouse tables."""
    _show(catalog.store_catalog(warehouse).orderBy("table_name", "column_no"), args)


def _run_maintenance(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact small files and list superseded directories past the retention period."""
    result = tidy_warehouse(
        warehouse, timedelta(days=args.retention_days), args.file_mb << 20
    )
    _show(result.report, args)
    for folder in result.left:
        print(f"expired: {folder}")


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the report tables, or all marts, as CSV with German locale formatting."""
    tables = export.ALL_MARTS if args.all else export.REPORT_TABLES
    print(export.export_csv(warehouse, args.target, tables, args.cutoff).folder)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load new data, then build, check and export the tables."""
    exported = refresh(
        args.landing,
        warehouse,
        args.target,
        cities=_read_config_input(warehouse, args, "cities"),
        manifest=_read_config_input(warehouse, args, "archive_manifest"),
        room_types=_read_config_input(warehouse, args, "room_types"),
        now=datetime.now(UTC),
        settings=Settings(args.price_cap, args.drift_limit),
    )
    print(exported.folder)


_OPTIONS = {
    "warehouse": {"required": True, "help": "folder of the stored tables"},
    "config": {
        "required": True,
        "help": "folder with cities, archive_manifest and room_types",
    },
    "landing": {"required": True, "help": "folder of the landed files"},
    "target": {"required": True, "help": "folder to export to"},
    "room-types": {"help": "CSV file to take the room type lookup from instead"},
    "price-cap": {
        "type": float,
        "default": DEFAULTS.price_cap,
        "help": "highest valid price",
    },
    "drift-limit": {
        "type": float,
        "default": DEFAULTS.drift_limit,
        "help": "change to warn at",
    },
    "load-mode": {"choices": get_args(LoadMode), "default": DEFAULTS.load_mode},
    "select": {"nargs": "+", "metavar": "TABLE", "help": "only these tables"},
    "full-refresh": {
        "action": "store_true",
        "help": "rebuild fact and history from scratch",
    },
    "skip-after-error": {
        "action": "store_true",
        "help": "do not build on a table with an error",
    },
    "all": {
        "action": "store_true",
        "help": "all eight marts instead of the four report tables",
    },
    "cutoff": {
        "metavar": "yyyy-MM-dd",
        "help": "leave out the snapshots from this day on",
    },
    "query": {"required": True, "help": "the SQL text"},
    "rows": {"type": int, "default": 100, "help": "how many rows to print"},
    "output": {
        "metavar": "FOLDER",
        "help": "a new folder to write all rows to, as Parquet",
    },
    "retention-days": {
        "type": float,
        "default": 7,
        "help": "how long superseded data is needed",
    },
    "file-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "size to merge files to",
    },
    "every": {"metavar": "INTERVAL", "help": "keep running, e.g. every '5 minutes'"},
}
_COMMANDS = {
    "load": (_load, "config landing rows output"),
    "load-detail": (_load_detail, "config landing rows output"),
    "watch": (_watch, "config landing every"),
    "build": (
        _build,
        "config room-types price-cap drift-limit load-mode select full-refresh skip-after-error",
    ),
    "check": (_check, "config room-types drift-limit select rows output"),
    "freshness": (_freshness, "rows output"),
    "sql": (_sql, "query rows output"),
    "catalog": (_catalog, "rows output"),
    "upkeep": (_run_maintenance, "retention-days file-mb rows output"),
    "export": (_export, "target all cutoff"),
    "refresh": (_refresh, "config landing target room-types price-cap drift-limit"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="staymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ["warehouse", *options.split()]:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    return args.run(Warehouse(get_session(), args.warehouse), args) or 0


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)
    sys.exit(main())
