"""Double-entry legs: each transfer becomes a credit for its receiver and a debit for its sender."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from chaintally.functions import amounts
from chaintally.functions.token_ids import split_ids

CREDIT = 1
DEBIT = -1


def explode_sides(transfers: DataFrame) -> DataFrame:
    """Emit two rows per transfer in a single scan, adding a nullable ``address`` and a ``sign``."""
    return transfers.selectExpr(
        "*", f"stack(2, to_address, {CREDIT}, from_address, {DEBIT}) AS (address, sign)"
    )


def explode_non_null_sides(transfers: DataFrame) -> DataFrame:
    """Apply ``explode_sides`` and drop rows with a null address."""
    return explode_sides(transfers).where("address IS NOT NULL")


def native_legs(transactions: DataFrame) -> DataFrame:
    """Return the legs of transactions with a non-null value, adding a signed decimal ``change``."""
    sides = explode_non_null_sides(transactions.where("value IS NOT NULL"))
    return sides.withColumn("change", amounts.to_signed_decimal("value", "sign"))


def native_amount_legs(transactions: DataFrame) -> DataFrame:
    """Return native legs with a wide ``amount``, for sums that could overflow a decimal."""
    return native_legs(transactions).withColumn(
        "amount", amounts.from_decimal("change")
    )


def with_amount(transfers: DataFrame) -> DataFrame:
    """Keep transfers whose value is a well-formed integer and parse it into a wide ``amount``."""
    valid_transfers = transfers.where(amounts.is_amount("value"))
    return valid_transfers.withColumn("amount", amounts.from_text("value"))


def amount_sides(transfers: DataFrame) -> DataFrame:
    """Return both sides of each well-formed fungible transfer, with a signed wide ``amount``."""
    return explode_sides(with_amount(transfers)).withColumn(
        "amount", amounts.apply_sign("amount", "sign")
    )


def amount_legs(transfers: DataFrame) -> DataFrame:
    """Apply ``amount_sides`` and drop rows with a null address."""
    return amount_sides(transfers).where("address IS NOT NULL")


def explode_token_ids(transfers: DataFrame) -> DataFrame:
    """Explode each NFT transfer into one row per distinct ``token_id``."""
    return transfers.withColumn("token_id", explode(split_ids("value"))).drop("value")


def id_legs(transfers: DataFrame) -> DataFrame:
    """Return one row per NFT transfer, token id and non-null side; ``sign`` is the count delta."""
    return explode_non_null_sides(explode_token_ids(transfers))


def filter_payments(transactions: DataFrame) -> DataFrame:
    """Keep positive-value transactions between two different addresses, including failed ones."""
    return transactions.where("value > 0 AND from_address != to_address")
