"""Scans of the CRM tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reading with the
declared schema keeps plans stable and lets Catalyst prune columns and push
filters into the scan; ``verify`` compares the declared schema with the file
footer first and fails on any difference in names or types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from crmpages.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table on disk does not have its declared columns and types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def verify_schema(spark: SparkSession, path: str, name: str) -> None:
    declared = TABLE_SCHEMAS[name]
    found = spark.read.parquet(path).schema
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want != got:
        raise SchemaMismatch(f"{name}: declared {want}, found {got}")


def read_table(spark: SparkSession, base: str, name: str, verify: bool = False) -> DataFrame:
    """Scan one CRM table with its declared schema."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    path = table_path(base, name)
    if verify:
        verify_schema(spark, path, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass
class CrmSources:
    """Lazy handles on the CRM tables of one folder (or given DataFrames).

    ``overrides`` replaces a table by a DataFrame, for example the merged
    activity table when a report is rebuilt from pending changes.
    """

    spark: SparkSession
    base: str | None = None
    verify: bool = False
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    memo: dict = field(default_factory=dict, repr=False, compare=False)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.base is None:
            raise KeyError(f"no folder and no DataFrame given for {name}")
        return read_table(self.spark, self.base, name, verify=self.verify)

    def with_table(self, name: str, df: DataFrame) -> "CrmSources":
        return CrmSources(self.spark, self.base, self.verify, {**self.overrides, name: df})

    @property
    def owners(self) -> DataFrame:
        return self.table("crm_owners")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("crm_campaigns")

    @property
    def accounts(self) -> DataFrame:
        return self.table("crm_accounts")

    @property
    def contacts(self) -> DataFrame:
        return self.table("crm_contacts")

    @property
    def contact_ext(self) -> DataFrame:
        return self.table("crm_contact_ext")

    @property
    def opportunities(self) -> DataFrame:
        return self.table("crm_opportunities")

    @property
    def opportunity_ext(self) -> DataFrame:
        return self.table("crm_opportunity_ext")

    @property
    def activities(self) -> DataFrame:
        return self.table("crm_activities")

    @property
    def activity_changes(self) -> DataFrame:
        return self.table("crm_activity_changes")
