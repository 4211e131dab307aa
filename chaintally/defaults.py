"""Default dates, times and sizes for job parameters."""

from datetime import date, time

# The legacy snapshots contain holdings as of the start of this day.
OPENING_DATE = date(2019, 2, 11)
FIRST_BATCH_DATE = date(2019, 2, 12)

# A one-time full run covers all history before FULL_RUN_DATE; daily runs continue from there.
FULL_RUN_DATE = date(2019, 4, 14)
DAILY_RUN_DATE = date(2019, 4, 15)
CATCH_UP_DATE = date(2019, 4, 17)

REPORT_MONTH = date(2019, 3, 1)

# UTC times of day at which the daily runs read their sources.
NATIVE_RUN_TIME = time(5, 30)
FUNGIBLE_RUN_TIME = time(4, 30)
NFT_RUN_TIME = time(5, 0)

# Input split size evaluated by the partition report.
SPLIT_BYTES = 10_000_000
