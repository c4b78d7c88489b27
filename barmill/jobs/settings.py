"""Builds a report job from a settings file; ``examples/daily_report.yaml`` shows every key."""

import json
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from barmill.errors import SettingsError
from barmill.jobs.incremental import CSV_ROLES, ReportJob, Target
from barmill.plans.ledger import Ledger
from barmill.report.settings import ChangeRule, ReportNames
from barmill.sinks.partitioned import PartitionedStore
from barmill.sinks.snapshots import SnapshotStore
from barmill.sinks.warehouse import Connector, WarehouseTable
from barmill.sources.buckets import Bucket, FolderBucket, TableBucket
from barmill.sources.csv_batch import CsvDialect
from barmill.sources.tables import read_parquet


def load_settings(path: str) -> dict[str, Any]:
    """Load a local settings file, parsing ``.json`` files as JSON and all others as YAML."""
    parse = json.loads if path.endswith(".json") else _parse_yaml
    try:
        settings = parse(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
    if not isinstance(settings, dict):
        raise SettingsError(f"{path} does not hold a mapping of settings")
    return settings


def job_from_settings(spark: SparkSession, settings: Mapping[str, Any]) -> ReportJob:
    """Build the job without accessing its ledger or target. Raise on missing or unknown keys."""
    options = dict(settings)
    try:
        names = ReportNames(**options.pop("names", {}))
        return ReportJob(
            source=_build_source(spark, **options.pop("source")),
            ledger=Ledger(spark, options.pop("ledger")),
            target=_build_target(spark, names, **options.pop("target")),
            first_date=date.fromisoformat(str(options.pop("first_date"))),
            dialect=CsvDialect(**options.pop("dialect", {})),
            roles=replace(CSV_ROLES, **options.pop("roles", {})),
            names=names,
            change=ChangeRule(**options.pop("change", {})),
            **options,
        )
    except KeyError as error:
        raise SettingsError(f"the settings lack {error}") from error
    except (TypeError, ValueError) as error:
        raise SettingsError(f"unusable settings: {error}") from error


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise SettingsError(
            "YAML settings need PyYAML; install it or use JSON"
        ) from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error


def _build_source(spark: SparkSession, kind: str, path: str) -> Bucket:
    if kind == "folder":
        return FolderBucket(spark, path)
    if kind == "table":
        return TableBucket(read_parquet(spark, path))
    raise SettingsError(f"the source kind is folder or table, not {kind!r}")


def _build_target(
    spark: SparkSession, names: ReportNames, kind: str, **options: Any
) -> Target:
    if kind == "by_day":
        return PartitionedStore(spark, partition_by=(names.date,), **options)
    if kind == "snapshot":
        return SnapshotStore(spark, **options)
    if kind == "table":
        return WarehouseTable(spark, **options)
    if kind == "connector":
        return Connector(**options)
    raise SettingsError(
        f"the target kind is by_day, snapshot, table or connector, not {kind!r}"
    )
