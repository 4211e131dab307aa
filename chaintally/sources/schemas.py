"""Explicit schemas for the input tables. No job uses schema inference."""

TABLE_SCHEMAS = {
    "native_transactions": (
        "transaction_hash string, transaction_index bigint, from_address string,"
        " to_address string, value decimal(38,0), gas_price bigint, receipt_gas_used bigint,"
        " receipt_status int, block_timestamp timestamp, block_number bigint, loaded_at timestamp"
    ),
    "token_transfers": (
        "transaction_hash string, log_index bigint, token_address string, from_address string,"
        " to_address string, value string, block_timestamp timestamp, block_number bigint,"
        " loaded_at timestamp"
    ),
    "contracts": (
        "address string, is_erc20 boolean, is_erc721 boolean, function_sighashes array<string>,"
        " block_timestamp timestamp, loaded_at timestamp"
    ),
    "token_metadata": "token_address string, code string, name string, decimals string",
    "opening_native": "address string, balance string",
    "opening_fungible": "address string, token_address string, balance string",
    "opening_nft": "address string, token_address string, deposit string, debit string",
    "staged_records": "record_id bigint, feed string, record string",
    "portfolio_documents": "document_id bigint, address string, asset_class string, payload string",
    "address_lookups": "lookup_id bigint, requested_at timestamp, search_text string",
    "blocks": (
        "block_hash string, parent_hash string, block_number bigint, block_timestamp timestamp,"
        " transaction_hashes array<string>"
    ),
}

# String fields of the JSON objects used by the staging export and the portfolio page.
NATIVE_RECORD_FIELDS = ("address", "balance")
TRANSFER_RECORD_FIELDS = ("from_address", "to_address", "token_address", "value")
PORTFOLIO_ENTRY_FIELDS = ("code", "name", "balance_or_id", "decimal")
