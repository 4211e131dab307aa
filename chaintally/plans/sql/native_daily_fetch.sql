-- One signed row per native debit and credit of one day.
SELECT address, change AS balance FROM native_legs WHERE block_date = DATE '2019-04-14'
