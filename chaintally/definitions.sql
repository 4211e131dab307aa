-- Terms shared by the DuckDB statements in each package's sql folder. BIGNUM has no size limit.
WITH
transactions AS (
    SELECT *, (block_timestamp AT TIME ZONE 'UTC')::DATE AS block_date FROM native_transactions
),
transfers AS (
    SELECT
        *,
        (block_timestamp AT TIME ZONE 'UTC')::DATE AS block_date,
        (CASE WHEN regexp_full_match(value, '[+-]?[0-9]{1,78}') THEN value END)::BIGNUM AS amount,
        list_distinct(regexp_extract_all(value, '[^ ]+')) AS ids
    FROM token_transfers
),
distinct_transactions AS (
    SELECT * FROM transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY loaded_at) = 1
),
distinct_transfers AS (
    SELECT * FROM transfers
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY loaded_at) = 1
),
zero AS (SELECT '0x' || repeat('0', 40) AS address),
fungible_tokens AS (SELECT address FROM contracts WHERE is_erc20),
nft_collections AS (SELECT address FROM contracts WHERE is_erc721),
payments AS (SELECT * FROM transactions WHERE value > 0 AND from_address <> to_address),
native_legs AS (
    SELECT *, to_address AS address, value AS change FROM transactions
    WHERE value IS NOT NULL AND to_address IS NOT NULL
    UNION ALL
    SELECT *, from_address, -value FROM transactions
    WHERE value IS NOT NULL AND from_address IS NOT NULL
),
fungible_transfers AS (
    SELECT * FROM transfers WHERE amount IS NOT NULL AND token_address IN (FROM fungible_tokens)
),
fungible_legs AS (
    SELECT *, 'credit' AS side, to_address AS address, amount AS change FROM fungible_transfers
    WHERE to_address IS NOT NULL
    UNION ALL
    SELECT *, 'debit', from_address, -amount FROM fungible_transfers WHERE from_address IS NOT NULL
),
nft_transfers AS (
    SELECT *, unnest(ids) AS token_id FROM transfers WHERE token_address IN (FROM nft_collections)
),
nft_legs AS (
    SELECT *, to_address AS address, 1 AS change FROM nft_transfers WHERE to_address IS NOT NULL
    UNION ALL
    SELECT *, from_address, -1 FROM nft_transfers WHERE from_address IS NOT NULL
),
movements AS (
    SELECT
        'native' AS asset_class, address, '' AS token_address, '' AS token_id,
        change::VARCHAR::BIGNUM AS change, transaction_hash, block_date, loaded_at
    FROM native_legs
    UNION ALL
    SELECT 'fungible', address, token_address, '', change, transaction_hash, block_date, loaded_at
    FROM fungible_legs
    UNION ALL
    SELECT
        'nft', address, token_address, token_id, change::BIGNUM, transaction_hash, block_date, loaded_at
    FROM nft_legs
),
run_times (asset_class, run_time) AS (
    VALUES ('native', TIME '05:30'), ('fungible', TIME '04:30'), ('nft', TIME '05:00')
),
nft_moves AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY token_address, token_id ORDER BY block_timestamp, log_index, transaction_hash
        ) AS move
    FROM (
        SELECT * EXCLUDE (value, ids), unnest(ids) AS token_id FROM distinct_transfers
        WHERE token_address IN (FROM nft_collections)
    )
),
sightings AS (
    SELECT * FROM (
        SELECT block_date, unnest([from_address, to_address]) AS address FROM transactions
        UNION ALL
        SELECT block_date, unnest([from_address, to_address]) FROM transfers
    )
    WHERE address IS NOT NULL
),
searches AS (
    SELECT
        *,
        translate(
            trim(search_text, ' ' || chr(9) || chr(10) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS address
    FROM address_lookups
),
records AS (
    SELECT
        record_id,
        feed,
        coalesce(json_type(body) = 'OBJECT', false) AS readable,
        body ->> (CASE WHEN feed = 'native' THEN '$.address' ELSE '$.token_address' END) AS subject,
        body ->> (CASE WHEN feed = 'native' THEN '$.balance' ELSE '$.value' END) AS value,
        body ->> '$.from_address' AS from_address,
        body ->> '$.to_address' AS to_address
    FROM (SELECT *, CASE WHEN json_valid(record) THEN record END AS body FROM staged_records)
),
holdings AS (
    SELECT address, 'native' AS asset_class, '' AS token_address, sum(change)::VARCHAR AS holding
    FROM native_legs WHERE block_date < DATE '2019-04-15' GROUP BY ALL
    UNION ALL
    SELECT address, 'fungible', token_address, sum(change)::VARCHAR
    FROM fungible_legs WHERE block_date < DATE '2019-04-15' GROUP BY ALL
    UNION ALL
    SELECT
        address, 'nft', token_address,
        coalesce(string_agg(token_id, ' ' ORDER BY token_id) FILTER (net > 0), '')
    FROM (
        SELECT address, token_address, token_id, sum(change) AS net
        FROM nft_legs WHERE block_date < DATE '2019-04-15' GROUP BY ALL
    )
    GROUP BY ALL
),
portfolios AS (
    SELECT
        address, asset_class, token_address, code, name,
        CASE
            WHEN asset_class = 'nft' OR places = 0 THEN holding
            ELSE if(holding LIKE '-%', '-', '') || left(padded, -places) || '.' || right(padded, places)
        END AS balance_or_id
    FROM (
        SELECT
            holdings.*,
            if(asset_class = 'native', 'COIN', code) AS code,
            if(asset_class = 'native', 'Native coin', name) AS name,
            CASE
                WHEN asset_class = 'native' THEN 18
                WHEN regexp_full_match(decimals, '[0-9]{1,3}') THEN decimals::INTEGER
                ELSE 0
            END AS places,
            repeat('0', places + 1 - length(ltrim(holding, '-'))) || ltrim(holding, '-') AS padded
        FROM holdings LEFT JOIN token_metadata USING (token_address)
    )
)
