"""Extract source rows into staging tables, the first of two tasks in a warehouse-backed run.

Full and daily runs use separate staging tables, and each run overwrites the previously staged rows.
With ``export``, the rows are also written next to the table, to ``<table name>_json``, in the JSON
Lines format consumed by the ``plans.staging`` jobs.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chaintally.defaults import DAILY_RUN_DATE, FULL_RUN_DATE
from chaintally.functions.times import Period
from chaintally.operators.legs import native_legs
from chaintally.plans.assets import FUNGIBLE, NATIVE, NFT, AssetClass
from chaintally.session import run_concurrently
from chaintally.sources.files import replace_table, text_schema, write_json_lines
from chaintally.sources.folders import output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.schemas import TRANSFER_RECORD_FIELDS
from chaintally.sources.scratch import Scratch


class _FetchJob:
    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, export: bool
    ) -> None:
        self._ledger = Ledger(spark, data_dir)
        self._output = output_folder(spark, output_dir)
        self._export = export

    def native(self, period: Period) -> DataFrame:
        return self._stage_all([NATIVE], period)[0].drop("asset_class")

    def tokens(self, period: Period) -> DataFrame:
        return DataFrame.unionByName(*self._stage_all([FUNGIBLE, NFT], period))

    def _stage_all(
        self, assets: Sequence[AssetClass], period: Period
    ) -> list[DataFrame]:
        spark = self._ledger.spark
        with Scratch(spark):
            return run_concurrently(
                spark, [partial(self._stage, asset, period) for asset in assets]
            )

    def _stage(self, asset: AssetClass, period: Period) -> DataFrame:
        df = asset.select(self._ledger, period).rows()
        if asset is NATIVE:
            df = native_legs(df).select("address", col("change").alias("balance"))
        else:
            df = df.select(*TRANSFER_RECORD_FIELDS)
        table_name = (
            f"{asset.name}_staging" if period.start else f"{asset.name}_full_staging"
        )
        staged = replace_table(df, self._output / table_name)
        if self._export:
            write_json_lines(
                staged.to(text_schema(staged.columns)),
                self._output / f"{table_name}_json",
            )
        return staged.select(lit(asset.name).alias("asset_class"), "*")


def native_legs_stage(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    export: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage one signed row per native debit and credit before the run date."""
    period = Period.before(run_date)
    return _FetchJob(spark, data_dir, output_dir, export).native(period)


def native_daily_fetch(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    export: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage one signed row per native debit and credit in the period."""
    period = Period.between(start_date, end_date)
    return _FetchJob(spark, data_dir, output_dir, export).native(period)


def token_full_fetch(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = FULL_RUN_DATE,
    *,
    export: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage all fungible and NFT transfers before the run date, in one table per asset class."""
    period = Period.before(run_date)
    return _FetchJob(spark, data_dir, output_dir, export).tokens(period)


def token_transfers_stage(
    spark: SparkSession,
    data_dir: str,
    start_date: date | str = FULL_RUN_DATE,
    end_date: date | str = DAILY_RUN_DATE,
    *,
    export: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage the period's fungible and NFT transfers, unchanged, in one table per asset class."""
    period = Period.between(start_date, end_date)
    return _FetchJob(spark, data_dir, output_dir, export).tokens(period)
