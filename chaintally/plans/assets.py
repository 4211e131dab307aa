"""Asset classes, which define how source rows are selected and aggregated into snapshots."""

from abc import ABC, abstractmethod
from copy import copy
from datetime import date, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chaintally.defaults import FUNGIBLE_RUN_TIME, NATIVE_RUN_TIME, NFT_RUN_TIME
from chaintally.functions import amounts
from chaintally.functions.times import Period
from chaintally.functions.token_ids import has_ids
from chaintally.operators.balances import add_to_balances, compute_balances, sum_amounts
from chaintally.operators.holdings import (
    HOLDER_KEYS,
    POSITION_KEYS,
    build_id_lists,
    explode_id_lists,
)
from chaintally.operators.legs import CREDIT, amount_legs, id_legs, native_amount_legs
from chaintally.operators.registry import (
    FUNGIBLE_FLAG,
    NFT_FLAG,
    Selection,
    select_registered,
    filter_contract_transfers,
)
from chaintally.sources.ledger import Ledger


class AssetClass(ABC):
    """Base class for the rules that build one type of snapshot.

    The *state* holds one ``balance`` per key and is the input to the next daily run. If consumers
    need a different format, ``text_columns`` lists the columns of that second table.
    """

    name: str
    keys: tuple[str, ...]
    balance_type: str
    log_table: str
    opening_table: str
    run_time: time
    text_columns: tuple[str, ...] = ()

    @abstractmethod
    def select(self, ledger: Ledger, period: Period) -> Selection:
        """Select the source rows to process for the period."""

    @abstractmethod
    def legs(self, source_df: DataFrame) -> DataFrame:
        """Convert the selected rows to credit and debit legs."""

    @abstractmethod
    def opening_legs(self, opening_df: DataFrame) -> DataFrame:
        """Convert a string-typed opening snapshot to legs."""

    @abstractmethod
    def settle(self, legs: DataFrame) -> DataFrame:
        """Aggregate legs into a state with one balance per key."""

    @abstractmethod
    def net_changes(self, legs: DataFrame) -> DataFrame:
        """Aggregate legs into one net change per key, as input for ``apply``."""

    @abstractmethod
    def apply(self, state: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the state with the net changes applied."""

    def from_history(self, ledger: Ledger, as_of: date) -> DataFrame:
        """Compute the state at the start of ``as_of`` directly from the logs."""
        return self.state_of(self.select(ledger, Period.before(as_of)))

    def state_of(self, selection: Selection) -> DataFrame:
        """Compute the state from the selected rows, pre-aggregating before any shuffle."""
        return selection.confirm(self.settle(self.legs(selection.candidates)))

    def changes_of(self, selection: Selection) -> DataFrame:
        """Compute net changes from the selected rows, pre-aggregating before any shuffle."""
        return selection.confirm(self.net_changes(self.legs(selection.candidates)))

    def as_legs(self, changes: DataFrame) -> DataFrame:
        """Convert net changes to legs so they can be aggregated across periods."""
        return changes

    def per(self, column: str) -> "AssetClass":
        """Return a copy that uses the given source column as an additional grouping key."""
        asset_copy = copy(self)
        asset_copy.keys = (*self.keys, column)
        return asset_copy

    def position_columns(self, as_of: date) -> list[Column]:
        """Return the columns identifying a position across classes and dates; unused keys are ''."""
        keys = (
            col(key) if key in self.keys else lit("").alias(key)
            for key in POSITION_KEYS
        )
        return [lit(as_of).alias("as_of"), lit(self.name).alias("asset_class"), *keys]

    def is_unusable(self) -> Column | None:
        """Return the quarantine predicate for the selected rows, if there is one."""
        return None

    def is_unusable_opening(self) -> Column | None:
        """Return the quarantine predicate for opening snapshot rows, if there is one."""
        return None

    def as_text(self, state: DataFrame) -> DataFrame:
        """Format the state as a string-typed table for downstream consumers."""
        return state


class _AmountAssetClass(AssetClass):
    balance_type = "string"

    def settle(self, legs: DataFrame) -> DataFrame:
        return compute_balances(legs, self.keys)

    def net_changes(self, legs: DataFrame) -> DataFrame:
        return sum_amounts(legs, self.keys)

    def apply(self, state: DataFrame, changes: DataFrame) -> DataFrame:
        return add_to_balances(state, changes, self.keys)


class NativeCoin(_AmountAssetClass):
    """Net transaction value per address, ignoring fees, rewards and transaction status."""

    name = "native"
    keys = ("address",)
    log_table = "native_transactions"
    opening_table = "opening_native"
    run_time = NATIVE_RUN_TIME

    def select(self, ledger: Ledger, period: Period) -> Selection:
        return Selection(ledger.during(self.log_table, period))

    def legs(self, source_df: DataFrame) -> DataFrame:
        return native_amount_legs(source_df).select(*self.keys, "amount")

    def opening_legs(self, opening_df: DataFrame) -> DataFrame:
        """Convert opening balances to legs, keeping null or malformed balances as zero."""
        balance = when(amounts.is_amount("balance"), col("balance"))
        cleaned_df = opening_df.withColumn("balance", balance)
        return cleaned_df.select(
            *self.keys, amounts.from_text("balance").alias("amount")
        )

    def is_unusable_opening(self) -> Column:
        return col("balance").isNotNull() & ~amounts.is_amount("balance")


class FungibleTokens(_AmountAssetClass):
    """Net transfer amount per holder for each token registered as fungible."""

    name = "fungible"
    keys = HOLDER_KEYS
    log_table = "token_transfers"
    opening_table = "opening_fungible"
    run_time = FUNGIBLE_RUN_TIME
    flag = FUNGIBLE_FLAG

    def select(self, ledger: Ledger, period: Period) -> Selection:
        return select_registered(
            ledger.during(self.log_table, period), ledger.contracts, self.flag
        )

    def legs(self, source_df: DataFrame) -> DataFrame:
        return amount_legs(source_df).select(*self.keys, "sign", "amount")

    def opening_legs(self, opening_df: DataFrame) -> DataFrame:
        """Convert opening balances to legs, dropping rows with a null or malformed balance."""
        valid_df = opening_df.where(amounts.is_amount("balance"))
        return valid_df.select(*self.keys, amounts.from_text("balance").alias("amount"))

    def is_unusable(self) -> Column:
        return ~amounts.is_amount("value")

    def is_unusable_opening(self) -> Column:
        return ~amounts.is_amount("balance")


class Nfts(AssetClass):
    """Net transfer count (received minus sent) per holder and token ID in registered collections."""

    name = "nft"
    keys = POSITION_KEYS
    balance_type = "bigint"
    log_table = "token_transfers"
    opening_table = "opening_nft"
    run_time = NFT_RUN_TIME
    text_columns = (*HOLDER_KEYS, "deposit", "debit")
    flag = NFT_FLAG

    def select(self, ledger: Ledger, period: Period) -> Selection:
        return select_registered(
            ledger.during(self.log_table, period), ledger.contracts, self.flag
        )

    def legs(self, source_df: DataFrame) -> DataFrame:
        return id_legs(source_df).select(*self.keys, "sign")

    def opening_legs(self, opening_df: DataFrame) -> DataFrame:
        return explode_id_lists(opening_df)

    def settle(self, legs: DataFrame) -> DataFrame:
        return legs.groupBy(*self.keys).agg(F.sum("sign").alias("balance"))

    def net_changes(self, legs: DataFrame) -> DataFrame:
        return self.settle(legs).withColumnRenamed("balance", "change")

    def as_legs(self, changes: DataFrame) -> DataFrame:
        return changes.withColumnRenamed("change", "sign")

    def apply(self, state: DataFrame, changes: DataFrame) -> DataFrame:
        joined = state.join(changes, list(self.keys), "full")
        return joined.selectExpr(
            *self.keys, "zeroifnull(balance) + zeroifnull(change) AS balance"
        )

    def is_unusable(self) -> Column:
        return ~has_ids("value")

    def as_text(self, state: DataFrame) -> DataFrame:
        return build_id_lists(state, "balance")


class NftCounts(Nfts):
    """NFT snapshots without ID lists, for ledgers where a holder's list is too large for one row."""

    text_columns = ()

    def as_text(self, state: DataFrame) -> DataFrame:
        """Return the positions, excluding placeholder rows for holders with empty opening lists."""
        return state.where("token_id != ''")


class _LegacyRules:
    """Legacy rules that produced the opening token snapshots, kept to validate a migration.

    They look up the *holder* in the contract registry instead of the token, apply the period filter
    only to the sender condition, and record no debits. As a result, every run reprocesses all
    transfers to contracts.
    """

    flag: str

    def select(self, ledger: Ledger, period: Period) -> Selection:
        flagged = filter_contract_transfers(
            ledger.transfers, ledger.contracts, self.flag
        )
        filtered = flagged.where(
            col("to_member") | (col("from_member") & period.contains())
        )
        return Selection(filtered.select(*ledger.transfers.columns))

    def legs(self, source_df: DataFrame) -> DataFrame:
        return super().legs(source_df).where(col("sign") == CREDIT)


class LegacyFungibleTokens(_LegacyRules, FungibleTokens):
    """Total amounts received under the legacy rules. The totals grow with every run."""

    name = "legacy_fungible"


class LegacyNfts(_LegacyRules, Nfts):
    """All token IDs ever received under the legacy rules."""

    name = "legacy_nft"


NATIVE = NativeCoin()
FUNGIBLE = FungibleTokens()
NFT = Nfts()
NFT_COUNTS = NftCounts()
ASSET_CLASSES = (NATIVE, FUNGIBLE, NFT)

LEGACY_FUNGIBLE = LegacyFungibleTokens()
LEGACY_NFT = LegacyNfts()
