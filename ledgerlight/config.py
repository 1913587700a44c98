"""Configuration for the nightly jobs, loaded from a TOML file."""

import os
import tomllib
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerlight.plans.branch_summary import DETAILS_JOINS
from ledgerlight.schemas import SOURCE_TABLES
from ledgerlight.session import session_scope
from ledgerlight.sources.folder import FolderSource, Source
from ledgerlight.sources.jdbc import JdbcSource, JdbcTable
from ledgerlight.storage.catalog import Target


@dataclass(frozen=True)
class JobConfig:
    """Source, target and options for the nightly jobs.

    ``work_folder`` stores each run's snapshot and progress markers; it defaults to a folder under
    ``spark.checkpoint.dir``. ``details_join`` and ``wide`` select the branch summary variant.
    With ``declared_types``, every run casts the summary to the consumers' declared schema and
    writes rows that fail to a rejects table, as a reload does. ``report_folder`` is the path of a
    plain Parquet branch report whose region and audit date are refreshed in place on every run.
    """

    source: Source
    target: Target
    work_folder: str | None = None
    details_join: str = "left"
    wide: bool = False
    app_name: str = "regulatory-reports"
    hive_support: bool = False
    declared_types: bool = False
    report_folder: str | None = None

    def __post_init__(self):
        if self.details_join not in DETAILS_JOINS:
            raise ValueError(
                f"details_join must be in {DETAILS_JOINS}, not {self.details_join!r}"
            )
        if self.wide and self.declared_types:
            raise ValueError(
                "Only the six-column summary has declared_types, not the wide one"
            )

    def session(
        self, spark: SparkSession | None = None
    ) -> AbstractContextManager[SparkSession]:
        """Reuse the given or active session, or create one that is stopped on context exit."""
        return session_scope(spark, self.app_name, self.hive_support)


def load_config(path: str) -> JobConfig:
    """Read a file laid out like ``examples/reports.toml``. An unknown setting is an error."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    try:
        source = _build_source(settings.pop("source"))
        return JobConfig(source, Target(**settings.pop("target")), **settings)
    except KeyError as exc:
        raise ValueError(f"{path}: the section {exc} is missing") from None
    except TypeError as exc:
        raise ValueError(f"{path}: {exc}") from None


def _build_source(settings: dict) -> Source:
    if "url" not in settings:
        return FolderSource(**settings)

    if env_var := settings.pop("password_variable", None):
        if env_var not in os.environ:
            raise ValueError(
                f"The environment variable {env_var} must hold the password"
            )
        settings["password"] = os.environ[env_var]
    tables = {
        name: JdbcTable(**options)
        for name, options in settings.pop("tables", {}).items()
    }
    if unknown := sorted(tables.keys() - set(SOURCE_TABLES)):
        raise ValueError(
            f"Unknown source tables {unknown}; expected some of {SOURCE_TABLES}"
        )
    return JdbcSource(tables=tables, **settings)
