"""Portfolio jobs that serve the address page."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chaintally.defaults import DAILY_RUN_DATE
from chaintally.functions.addresses import normalize_address
from chaintally.functions.times import Period, as_date
from chaintally.operators.membership import prefilter_by_keys
from chaintally.operators.portfolio import (
    decode_documents,
    build_portfolio_entries,
    format_portfolio,
    unreadable_documents,
)
from chaintally.operators.sizing import is_broadcastable, materialize_if_large
from chaintally.operators.skew import skew_join
from chaintally.plans.assets import ASSET_CLASSES, NFT, AssetClass
from chaintally.plans.runs import SnapshotRuns
from chaintally.session import run_concurrently
from chaintally.sources.files import replace_table
from chaintally.sources.folders import output_folder
from chaintally.sources.ledger import Ledger
from chaintally.sources.scratch import Scratch, leaves_no_scratch
from chaintally.sources.snapshots import SnapshotStore, publish_table


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _build_portfolio(
    ledger: Ledger,
    history: Period,
    of_legs: Callable[[DataFrame], DataFrame] = _identity,
    of_sums: Callable[[DataFrame], DataFrame] = _identity,
) -> DataFrame:
    """Build portfolios from the logs, optionally filtering legs and sums before building lists."""

    def build_snapshot(asset: AssetClass) -> DataFrame:
        selection = asset.select(ledger, history)
        balances = of_sums(asset.settle(of_legs(asset.legs(selection.candidates))))
        return asset.as_text(selection.confirm(balances))

    snapshots = run_concurrently(
        ledger.spark, [partial(build_snapshot, asset) for asset in ASSET_CLASSES]
    )
    transfers = ledger.during(NFT.log_table, history)
    return format_portfolio(
        build_portfolio_entries(*snapshots, ledger.metadata, tokens_like=transfers)
    )


@leaves_no_scratch
def portfolio_all_addresses(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DAILY_RUN_DATE,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every address's native, token and NFT holdings, with names and in display units."""
    history = Period.before(run_date)
    draft = SnapshotStore(output_folder(spark, output_dir) / "portfolio").draft(
        history.end
    )
    return publish_table(
        _build_portfolio(Ledger(spark, data_dir), history), draft, "entries"
    )


def portfolio_lookup(
    spark: SparkSession, data_dir: str, run_date: date | str = DAILY_RUN_DATE
) -> DataFrame:
    """Return the portfolio of every searched address, with its search count in ``lookups``."""
    ledger = Ledger(spark, data_dir)
    searches = materialize_if_large(
        ledger.table("address_lookups")
        .groupBy(normalize_address("search_text").alias("address"))
        .agg(count("*").alias("lookups"))
    )

    def join_searches(rows: DataFrame, how: str) -> DataFrame:
        return skew_join(
            rows if is_broadcastable(searches) else materialize_if_large(rows),
            searches,
            "address",
            how,
        )

    with Scratch(spark) as scratch:
        rows = _build_portfolio(
            ledger,
            Period.before(run_date),
            of_legs=lambda legs: prefilter_by_keys(legs, searches, "address"),
            of_sums=partial(join_searches, how="semi"),
        )
        rows = scratch.hand_over(rows)
    return join_searches(rows, "inner").select(
        "address", "lookups", *rows.drop("address").columns
    )


def address_portfolio(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DAILY_RUN_DATE,
    *,
    address: str,
) -> DataFrame:
    """Return the portfolio of one address, given as raw search text.

    The address filter is applied when the logs are scanned.
    """
    target = normalize_address(lit(address))
    involves_target = (col("from_address") == target) | (col("to_address") == target)
    ledger = Ledger(spark, data_dir).where(involves_target)
    history = Period.before(run_date)
    return _build_portfolio(
        ledger, history, of_legs=lambda legs: legs.where(legs.address == target)
    )


def portfolio_from_snapshots(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DAILY_RUN_DATE,
    *,
    address: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build portfolios for one or all addresses from the snapshots published for a date.

    Once the daily runs have finished, this is the cheaper option because it avoids scanning the
    logs. Missing snapshots are rebuilt first.
    """
    as_of = as_date(run_date)
    ledger = Ledger(spark, data_dir)
    output = output_folder(spark, output_dir)

    def load_snapshot(asset: AssetClass) -> DataFrame:
        runs = SnapshotRuns(asset, ledger, output)
        with Scratch(spark):
            runs.ensure(as_of)
            if address is None:
                return runs.deliver(as_of)
        matches_address = col("address") == normalize_address(lit(address))
        return asset.as_text(runs.state(as_of).where(matches_address))

    snapshots = run_concurrently(
        spark, [partial(load_snapshot, asset) for asset in ASSET_CLASSES]
    )
    return format_portfolio(build_portfolio_entries(*snapshots, ledger.metadata))


def portfolio_from_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON holdings documents into display rows and quarantine malformed documents."""
    documents = Ledger(spark, data_dir).table("portfolio_documents")
    quarantine_folder = output_folder(spark, output_dir) / "unreadable_documents"
    replace_table(unreadable_documents(documents), quarantine_folder)
    return decode_documents(documents)
