"""Readers for the chain tables of one data folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``name.parquet``, a file or a folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one chain table with its declared schema (extra columns are ignored)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class Inputs:
    """Lazy handles on the tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def transactions(self) -> DataFrame:
        return self.table("chain_transactions")

    @property
    def traces(self) -> DataFrame:
        return self.table("traces")

    @property
    def logs(self) -> DataFrame:
        return self.table("logs")

    @property
    def transfers(self) -> DataFrame:
        return self.table("token_transfers")

    @property
    def lp_events(self) -> DataFrame:
        return self.table("lp_events")

    @property
    def embeddings(self) -> DataFrame:
        return self.table("contract_embedding")

    @property
    def explanations(self) -> DataFrame:
        return self.table("token_explanations")

    @property
    def protocols(self) -> DataFrame:
        return self.table("protocols")
