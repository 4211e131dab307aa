"""Token and gas prices derived from the logs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    kll_sketch_merge_bigint,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from chaintally.defaults import DAILY_RUN_DATE
from chaintally.functions import amounts
from chaintally.functions.times import Period, utc_week
from chaintally.functions.token_ids import split_ids
from chaintally.operators.deliveries import (
    deduplicate_transactions,
    deduplicate_transfers,
)
from chaintally.operators.registry import (
    FUNGIBLE_FLAG,
    prepare_token_join,
    flagged_tokens,
)
from chaintally.operators.sizing import materialize_if_large
from chaintally.operators.skew import SkewedRows
from chaintally.plans.assets import FUNGIBLE, NATIVE, NFT
from chaintally.sources.ledger import Ledger

GAS_QUANTILES = {"low_price": 0.25, "standard_price": 0.5, "fast_price": 0.9}
# The KLL sketch is exact up to this many prices; beyond that its rank error is about 0.3%.
_SKETCH_SIZE = 1000


def _filter_by_transfer_count(transfers: DataFrame, count: int) -> DataFrame:
    """Return transactions with exactly ``count`` distinct transfers.

    ``first`` and ``last`` hold the first and last transfer when ordered by token address.
    """
    transfer_columns = (
        "token_address",
        "from_address",
        "to_address",
        "value",
        "block_timestamp",
        "log_index",
    )
    transfer = struct(*transfer_columns)
    return (
        deduplicate_transfers(transfers)
        .groupBy("transaction_hash")
        .agg(
            F.count("*").alias("transfers"),
            F.min(transfer).alias("first"),
            F.max(transfer).alias("last"),
        )
        .where(col("transfers") == count)
    )


def _amount_to_double(value: str) -> Column:
    """Cast an amount to double, returning null if it is malformed."""
    return when(amounts.is_amount(value), col(value).cast("double"))


def swaps(transfers: DataFrame) -> DataFrame:
    """Return transactions with exactly two transfers that swap two tokens between two addresses.

    The transfer with the lower token address is the ``base``, and the other is the ``quote``.
    """
    pairs = _filter_by_transfer_count(transfers, 2).withColumnsRenamed(
        {"first": "base", "last": "quote"}
    )
    return pairs.where(
        "base.token_address != quote.token_address AND base.from_address != base.to_address"
        " AND base.from_address = quote.to_address AND base.to_address = quote.from_address"
    ).where(
        (_amount_to_double("base.value") > 0) & (_amount_to_double("quote.value") > 0)
    )


def compute_weekly_candles(token_swaps: DataFrame) -> DataFrame:
    """Compute swap count, OHLC prices and exact base and quote volumes per token pair and week."""
    price = _amount_to_double("quote.value") / _amount_to_double("base.value")
    sort_key = struct("base.block_timestamp", "base.log_index", "transaction_hash")
    volumes = {
        f"{side}_volume": amounts.from_text(f"{side}.value")
        for side in ("base", "quote")
    }
    candles = (
        token_swaps.withColumns(volumes)
        .groupBy(
            col("base.token_address").alias("base_token"),
            col("quote.token_address").alias("quote_token"),
            utc_week("base.block_timestamp").alias("week"),
        )
        .agg(
            F.count("*").alias("swaps"),
            min_by(price, sort_key).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            max_by(price, sort_key).alias("close_price"),
            *(amounts.total(name).alias(name) for name in volumes),
        )
    )
    return amounts.as_text(candles, *volumes)


def token_swap_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly swap price candles, in base units, for registered fungible tokens."""
    ledger = Ledger(spark, data_dir)
    tokens = flagged_tokens(ledger.contracts, FUNGIBLE_FLAG)
    candles = compute_weekly_candles(swaps(ledger.transfers))
    filtered = materialized = materialize_if_large(candles)
    for join_key in ("base_token", "quote_token"):
        filtered = SkewedRows(filtered, [join_key], like=materialized).join(
            tokens.toDF(join_key), "semi"
        )
    return filtered.select(*candles.columns)


def get_latest_prices(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each token's latest unit purchase price, interpreted both as fungible and as an NFT.

    A purchase is a transaction that pays native coin and has a single transfer, sent to the payer.
    """
    payments = deduplicate_transactions(transactions).where("value > 0")
    candidates = payments.join(
        _filter_by_transfer_count(transfers, 1), "transaction_hash"
    )
    sort_key = struct("block_timestamp", "transaction_index", "transaction_hash")
    quantities = {
        "fungible_price": _amount_to_double("first.value"),
        "nft_price": size(split_ids("first.value")),
    }
    price_aggs = (
        max_by(
            try_divide(col("value").cast("double"), quantity),
            when(quantity > 0, sort_key),
        )
        for quantity in quantities.values()
    )
    purchases = candidates.where("first.to_address = from_address")
    return purchases.groupBy("first.token_address").agg(
        *map(Column.alias, price_aggs, quantities)
    )


def portfolio_valuation(
    spark: SparkSession, data_dir: str, run_date: date | str = DAILY_RUN_DATE
) -> DataFrame:
    """Value each address's holdings in native base units, at each token's latest purchase price.

    Only positive balances are included. ``unpriced`` counts held tokens with no purchase price.
    """
    ledger = Ledger(spark, data_dir)
    history = Period.before(run_date)
    transactions, transfers = (
        ledger.during(asset.log_table, history) for asset in (NATIVE, NFT)
    )
    native_balances, token_balances = (
        asset.changes_of(asset.select(ledger, history))
        .where(amounts.is_positive("amount"))
        .withColumn("units", amounts.to_unsigned_text("amount").cast("double"))
        for asset in (NATIVE, FUNGIBLE)
    )
    nft_balances = NFT.from_history(ledger, history.end).where("balance > 0")
    nft_counts = nft_balances.groupBy(*FUNGIBLE.keys).agg(F.count("*").alias("ids"))
    holdings = token_balances.select(*FUNGIBLE.keys, "units").unionByName(
        nft_counts, allowMissingColumns=True
    )
    token_values = prepare_token_join(holdings, transfers).join(
        materialize_if_large(get_latest_prices(transactions, transfers)), "left"
    )
    token_values = token_values.selectExpr(
        "address",
        "units * fungible_price AS fungible_value",
        "ids * nft_price AS nft_value",
        "int(coalesce(fungible_value, nft_value) IS NULL) AS unpriced",
    )
    asset_values = native_balances.selectExpr(
        "address", "units AS native_value"
    ).unionByName(token_values, True)
    sum_aggs = (
        zeroifnull(F.sum(name)).alias(name) for name in asset_values.columns[1:]
    )
    return asset_values.groupBy("address").agg(*sum_aggs)


def compute_rolling_gas_prices(transactions: DataFrame, blocks: int) -> DataFrame:
    """Compute gas price quantiles over a trailing window of ``blocks`` block numbers.

    Returns one row per block that has a transaction with a positive gas price.

    One sketch is built per block. Block numbers are bucketed into spans of the window's length, so
    every window is a prefix of one span plus a suffix of the previous span. Both are cumulative
    merges, so the cost per block doesn't grow with the window size.
    """
    block_number = col("block_number")
    offset = pmod("block_number", lit(blocks))
    sketches = (
        transactions.where("gas_price > 0")
        .groupBy("block_number")
        .agg(kll_sketch_agg_bigint("gas_price", _SKETCH_SIZE).alias("sketch"))
        .withColumn("is_earlier", explode(lit([False, True])))
        .withColumn(
            "span", block_number - offset + col("is_earlier").cast("int") * blocks
        )
    )

    def accumulate_sketches(condition: Column, *sort_keys: Column) -> Column:
        span_window = Window.partitionBy("span").orderBy(*sort_keys)
        return kll_merge_agg_bigint(when(condition, col("sketch")), _SKETCH_SIZE).over(
            span_window
        )

    is_earlier = col("is_earlier")
    prefix_sketch = accumulate_sketches(~is_earlier, offset)
    suffix_sketch = accumulate_sketches(is_earlier, offset.desc(), is_earlier)
    rolling_sketches = sketches.withColumn(
        "window", kll_sketch_merge_bigint(prefix_sketch, suffix_sketch)
    )
    return rolling_sketches.where(~is_earlier).select(
        "block_number",
        kll_sketch_get_n_bigint("window").alias("transactions"),
        *(
            kll_sketch_get_quantile_bigint("window", lit(rank)).alias(name)
            for name, rank in GAS_QUANTILES.items()
        ),
    )


def gas_price_tracker(
    spark: SparkSession, data_dir: str, *, blocks: int = 200
) -> DataFrame:
    """Estimate the low, standard and fast gas price at every block over a trailing window."""
    return compute_rolling_gas_prices(
        deduplicate_transactions(Ledger(spark, data_dir).transactions), blocks
    )
