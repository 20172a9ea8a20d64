"""The refinement chain from the raw vessel table to gold, as lazy DataFrames."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import bronze, gold, records, silver, staging
from tidewater.plans.staging import DEFAULT_AS_OF
from tidewater.sources.tables import Lookups, read_table


class Chain:
    """Bronze, staging, silver and gold over one raw table and its lookups.

    Each layer is a lazy DataFrame; reading ``gold`` gives one Catalyst plan
    from the raw scan to the published table.  ``raw`` may be any frame
    with the raw-table schema (a slice, a re-read of a written table).
    """

    def __init__(
        self,
        raw: DataFrame,
        lookups: Lookups,
        as_of: dt.date = DEFAULT_AS_OF,
    ):
        self.raw = raw
        self.lookups = lookups
        self.as_of = as_of

    @classmethod
    def from_tables(
        cls, spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF
    ) -> Chain:
        return cls(read_table(spark, tables_dir, "raw_vessel_records"), Lookups(spark, tables_dir), as_of)

    @cached_property
    def bronze_messages(self) -> DataFrame:
        return bronze.bronze_messages(self.raw)

    @cached_property
    def bronze_positions(self) -> DataFrame:
        return bronze.bronze_positions(self.raw)

    @cached_property
    def bronze_ships(self) -> DataFrame:
        return bronze.bronze_ships(self.raw)

    @cached_property
    def bronze_status(self) -> DataFrame:
        return bronze.bronze_status(self.raw)

    @cached_property
    def bronze_destinations(self) -> DataFrame:
        return bronze.bronze_destinations(self.raw)

    @cached_property
    def bronze_wide(self) -> DataFrame:
        return bronze.bronze_wide(self.raw)

    @cached_property
    def stg_messages(self) -> DataFrame:
        return staging.stg_messages(self.bronze_messages)

    @cached_property
    def stg_positions(self) -> DataFrame:
        return staging.stg_positions(self.bronze_positions)

    @cached_property
    def stg_ships(self) -> DataFrame:
        return staging.stg_ships(self.bronze_ships)

    @cached_property
    def stg_status(self) -> DataFrame:
        return staging.stg_status(self.bronze_status)

    @cached_property
    def stg_destinations(self) -> DataFrame:
        return staging.stg_destinations(self.bronze_destinations, self.as_of)

    @cached_property
    def stg_joins(self) -> DataFrame:
        return records.vessel_records(self.raw, self.as_of)

    @cached_property
    def silver_enriched(self) -> DataFrame:
        return silver.silver_enriched(
            self.stg_joins, self.lookups.ship_types, self.lookups.mid_countries
        )

    @cached_property
    def ports(self) -> DataFrame:
        return silver.build_ports(self.lookups.port_codes)

    @cached_property
    def silver(self) -> DataFrame:
        return silver.silver(
            self.silver_enriched, self.ports, self.lookups.country_codes, self.lookups.nav_statuses
        )

    @cached_property
    def gold(self) -> DataFrame:
        return gold.gold(self.silver)
