"""Stored tables, read lazily with explicit schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from facturo import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of ``data_dir``, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The stored tables of one data folder, each loaded on first use.

    Every attribute is a lazy DataFrame; nothing is read until an action runs,
    and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def _read(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.data_dir, name)

    def replacing(self, **tables: DataFrame) -> "Tables":
        """The same folder with some tables replaced by given DataFrames (for example a stream's batch)."""
        return Tables(self.spark, self.data_dir, {**self.overrides, **tables})

    @cached_property
    def billing_sheet(self) -> DataFrame:
        return self._read("billing_sheet")

    @cached_property
    def patient_sheet(self) -> DataFrame:
        return self._read("patient_sheet")

    @cached_property
    def dispensing_sheet(self) -> DataFrame:
        return self._read("dispensing_sheet")

    @cached_property
    def uploads(self) -> DataFrame:
        return self._read("uploads")

    @cached_property
    def feed_pages(self) -> DataFrame:
        return self._read("feed_pages")

    @cached_property
    def erp_customers(self) -> DataFrame:
        return self._read("erp_customers")

    @cached_property
    def erp_items(self) -> DataFrame:
        return self._read("erp_items")

    @cached_property
    def erp_contracts(self) -> DataFrame:
        return self._read("erp_contracts")

    @cached_property
    def code_lists(self) -> DataFrame:
        return self._read("code_lists")

    @cached_property
    def patient_registry(self) -> DataFrame:
        return self._read("patient_registry")

    @cached_property
    def patient_dimensions(self) -> DataFrame:
        return self._read("patient_dimensions")

    @cached_property
    def invoice_history(self) -> DataFrame:
        return self._read("invoice_history")

    @cached_property
    def invoice_post_replies(self) -> DataFrame:
        return self._read("invoice_post_replies")

    @cached_property
    def invoice_confirm_replies(self) -> DataFrame:
        return self._read("invoice_confirm_replies")

    @cached_property
    def journal_replies(self) -> DataFrame:
        return self._read("journal_replies")
