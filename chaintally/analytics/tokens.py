"""Fungible token reports. Amounts keep full precision regardless of their length."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    grouping_id,
    lag,
    lit,
    nullif,
    struct,
    substring,
    trunc,
    when,
)

from chaintally.defaults import DAILY_RUN_DATE
from chaintally.functions import amounts
from chaintally.functions.addresses import ZERO_ADDRESS, is_zero_address
from chaintally.functions.times import Period, utc_date
from chaintally.operators.balances import compute_balances, holder_balances
from chaintally.operators.legs import (
    CREDIT,
    amount_sides,
    explode_sides,
    explode_non_null_sides,
    with_amount,
)
from chaintally.operators.ordered import (
    GroupSum,
    RunningSum,
    with_window_measures,
    top_per_group,
)
from chaintally.operators.registry import (
    FUNGIBLE_FLAG,
    prepare_token_join,
    flagged_tokens,
    filter_registered,
)
from chaintally.operators.sizing import materialize_if_large
from chaintally.sources.ledger import Ledger


def get_fungible_transfers(
    ledger: Ledger, run_date: date | str | None = None
) -> DataFrame:
    """Return transfers of registered fungible tokens, before ``run_date`` if given."""
    transfers = (
        ledger.transfers
        if run_date is None
        else Period.before(run_date).of(ledger.transfers)
    )
    return filter_registered(transfers, ledger.contracts, FUNGIBLE_FLAG)


def build_journal_entries(transfers: DataFrame) -> DataFrame:
    """Return one row per non-null side of each valid transfer, with the signed amount as text."""
    return explode_non_null_sides(transfers.where(amounts.is_amount("value"))).select(
        "transaction_hash",
        "log_index",
        "block_timestamp",
        "token_address",
        when(col("sign") == CREDIT, "credit").otherwise("debit").alias("side"),
        "address",
        amounts.to_signed_text("value", "sign").alias("amount"),
    )


def fungible_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the double-entry journal of all fungible transfers."""
    return build_journal_entries(get_fungible_transfers(Ledger(spark, data_dir)))


def scale_to_display_units(
    transfers: DataFrame, contracts: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Scale each valid fungible transfer to its token's display unit, as a string and a double."""
    # Merge the registry and metadata first so the transfers are joined only once.
    tokens = (
        flagged_tokens(contracts, FUNGIBLE_FLAG)
        .withColumn("is_fungible", lit(True))
        .unionByName(metadata, allowMissingColumns=True)
        .groupBy("token_address")
        .agg(*(F.max(name).alias(name) for name in ("is_fungible", "code", "decimals")))
        .where("is_fungible")
        .withColumn("fraction_digits", amounts.parse_fraction_digits("decimals"))
        .select("token_address", "code", "fraction_digits")
    )
    enriched = prepare_token_join(transfers.where(amounts.is_amount("value"))).join(
        materialize_if_large(tokens)
    )
    scaled = enriched.select(
        "transaction_hash",
        "log_index",
        "token_address",
        "code",
        "fraction_digits",
        amounts.to_scaled_text("value", "fraction_digits").alias("amount_text"),
    )
    return scaled.withColumn("amount", col("amount_text").cast("double"))


def transfer_amounts_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every fungible transfer to its token's display unit."""
    ledger = Ledger(spark, data_dir)
    return scale_to_display_units(ledger.transfers, ledger.contracts, ledger.metadata)


def get_top_holders(transfers: DataFrame, size: int) -> DataFrame:
    """Return each token's top ``size`` holders and their share of the total holder balance."""
    holders = holder_balances(transfers)
    balance = col("balance").cast("double")
    totals = holders.groupBy("token_address").agg(F.sum(balance).alias("held"))
    sort_order = [desc("digits"), desc("balance"), "address"]
    top_holders = top_per_group(holders, ["token_address"], sort_order, size)
    return top_holders.join(totals, "token_address").select(
        "token_address",
        "position",
        "address",
        "balance",
        (balance / col("held")).alias("share"),
    )


def token_top_holders(
    spark: SparkSession,
    data_dir: str,
    run_date: date | str = DAILY_RUN_DATE,
    *,
    size: int = 10,
) -> DataFrame:
    """List the largest holders of each fungible token before the run date."""
    return get_top_holders(
        get_fungible_transfers(Ledger(spark, data_dir), run_date), size
    )


def compute_holder_concentration(transfers: DataFrame) -> DataFrame:
    """Compute each token's Herfindahl-Hirschman index and minimum holder count for a majority."""
    measures = {"through": RunningSum, "held": GroupSum}
    ranked = with_window_measures(
        holder_balances(transfers),
        ["token_address"],
        ["digits", "balance", "address"],
        **{
            f"{name}_{limb}": measure(f"amount.{limb}")
            for name, measure in measures.items()
            for limb in amounts.LIMBS
        },
    ).withColumns(
        {
            name: struct(*(col(f"{name}_{limb}").alias(limb) for limb in amounts.LIMBS))
            for name in measures
        }
    )
    # A holder counts toward the majority if its ascending running sum is at least half the total.
    margins = ranked.withColumn("margin", amounts.weighted_sum(through=2, held=-1))
    token_stats = compute_balances(
        margins,
        ["token_address"],
        count("*").alias("holders"),
        expr("sum(pow(double(balance), 2))").alias("squares"),
        count_if(~amounts.is_negative("margin")).alias("majority_holders"),
    )
    return token_stats.selectExpr(
        "token_address",
        "holders",
        "balance AS held",
        "squares / pow(double(balance), 2) AS concentration",
        "majority_holders",
    )


def token_concentration(
    spark: SparkSession, data_dir: str, run_date: date | str = DAILY_RUN_DATE
) -> DataFrame:
    """Measure the ownership concentration of each fungible token before the run date."""
    return compute_holder_concentration(
        get_fungible_transfers(Ledger(spark, data_dir), run_date)
    )


def compute_daily_supply(transfers: DataFrame) -> DataFrame:
    """Compute minted, burned and cumulative supply per token for each day with a mint or burn."""
    flagged_transfers = with_amount(transfers).withColumns(
        {
            "is_mint": is_zero_address("from_address"),
            "is_burn": is_zero_address("to_address"),
        }
    )
    token_window = Window.partitionBy("token_address").orderBy("block_date")
    daily_supply = (
        flagged_transfers.where("is_mint OR is_burn")
        .groupBy("token_address", utc_date().alias("block_date"))
        .agg(
            amounts.total("amount", "is_mint").alias("minted"),
            amounts.total("amount", "is_burn").alias("burned"),
        )
        .withColumn("change", amounts.weighted_sum(minted=1, burned=-1))
        .withColumn("supply", amounts.sum_over_window("change", token_window))
    )
    amount_cols = ("minted", "burned", "supply")
    return amounts.as_text(daily_supply, *amount_cols).select(
        "token_address", "block_date", *amount_cols
    )


def token_supply_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily mints, burns and cumulative supply for each fungible token."""
    is_mint_or_burn = is_zero_address("from_address") | is_zero_address("to_address")
    return compute_daily_supply(
        get_fungible_transfers(Ledger(spark, data_dir).where(is_mint_or_burn))
    )


def compute_daily_holder_counts(transfers: DataFrame) -> DataFrame:
    """Count end-of-day, gained and lost holders per token for each day with a transfer."""
    # Keep sides that can't be holders, with a null address, so their dates stay in the output.
    holder = nullif("address", lit(ZERO_ADDRESS)).alias("holder")
    holder_window = Window.partitionBy("token_address", "holder").orderBy("block_date")
    closing_balances = (
        amount_sides(transfers)
        .groupBy("token_address", holder, utc_date().alias("block_date"))
        .agg(amounts.total("amount").alias("change"))
        .withColumn("balance", amounts.sum_over_window("change", holder_window))
    )
    is_holder = col("holds")
    was_holder = col("held")
    daily_changes = (
        closing_balances.withColumn(
            "holds", col("holder").isNotNull() & amounts.is_positive("balance")
        )
        .withColumn("held", lag("holds", default=False).over(holder_window))
        .groupBy("token_address", "block_date")
        .agg(
            count_if(is_holder & ~was_holder).alias("gained"),
            count_if(was_holder & ~is_holder).alias("lost"),
        )
    )
    token_window = Window.partitionBy("token_address").orderBy("block_date")
    holder_count = F.sum(col("gained") - col("lost")).over(token_window)
    return daily_changes.select(
        "token_address", "block_date", holder_count.alias("holders"), "gained", "lost"
    )


def token_holder_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holders of each fungible token at the end of each day."""
    return compute_daily_holder_counts(get_fungible_transfers(Ledger(spark, data_dir)))


def build_activity_rollup(transfers: DataFrame) -> DataFrame:
    """Count transfers and exact distinct senders and receivers by token, month, both and overall."""
    level = get(lit(["token_month", "token", "month", "all"]), col("totalled"))
    sides = explode_sides(transfers).withColumn("month", trunc(utc_date(), "month"))
    grouping_sets = (["token_address", "month"], ["token_address"], ["month"], [])
    address_counts = sides.groupingSets(
        [["address", *columns] for columns in grouping_sets],
        "address",
        "token_address",
        "month",
    ).agg(
        grouping_id().cast("int").alias("totalled"),
        count_if(col("sign") != CREDIT).alias("sent"),
        count_if(col("sign") == CREDIT).alias("received"),
    )
    # Spark's grouping sets emit no grand total for empty input, so add a zero-count placeholder.
    placeholder_row = transfers.sparkSession.sql("SELECT 3 AS totalled, 0L AS sent")
    address_counts = address_counts.unionByName(
        placeholder_row, allowMissingColumns=True
    )
    has_address = col("address").isNotNull()
    return address_counts.groupBy(
        level.alias("level"),
        coalesce("token_address", lit("")).alias("token_address"),
        coalesce(substring(col("month").cast("string"), 1, 7), lit("")).alias("period"),
    ).agg(
        F.sum("sent").alias("transfers"),
        count_if(has_address & (col("sent") > 0)).alias("senders"),
        count_if(has_address & (col("received") > 0)).alias("receivers"),
    )


def token_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly activity per token, registered or not, with subtotals and a grand total."""
    return build_activity_rollup(Ledger(spark, data_dir).transfers)
