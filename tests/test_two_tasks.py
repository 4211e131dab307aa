"""Tests that a fetch, export and daily batch together are equivalent to a daily update."""

import pytest

from chaintally.plans import fetching, snapshots, staging
from chaintally.sources.snapshots import MissingSnapshotError
from tests.comparing import list_files_with_mtimes, sorted_rows, read_stored_rows
from tests.ledgers import transaction

DAY = ("2019-04-14", "2019-04-15")


@pytest.mark.parametrize("asset", ["native", "fungible", "nft"])
def test_fetch_export_and_batch_match_daily_update(spark, odd_data, output, asset):
    fetch = (
        fetching.native_daily_fetch
        if asset == "native"
        else fetching.token_transfers_stage
    )
    getattr(snapshots, f"{asset}_full_rebuild")(
        spark, odd_data, DAY[0], output_dir=output
    )
    fetch(spark, odd_data, *DAY, export=True, output_dir=output)

    def run_batch(*dates: str) -> list[tuple]:
        job = getattr(staging, f"{asset}_daily_batch")
        records_dir = output / f"{asset}_staging_json"
        return sorted_rows(
            job(
                spark, odd_data, *dates, records_dir=records_dir, output_dir=output
            ).fillna("")
        )

    expected = sorted_rows(
        getattr(snapshots, f"{asset}_daily_update")(spark, odd_data, *DAY)
    )
    assert run_batch(*DAY) == expected
    files_before_rerun = list_files_with_mtimes(output)
    assert run_batch(*DAY) == expected
    with pytest.raises(MissingSnapshotError):
        run_batch("2019-04-20", "2019-04-21")
    assert list_files_with_mtimes(output) == files_before_rerun


def test_first_batch_starts_from_opening_snapshot(spark, make_data, output):
    # The second record's JSON is intentionally truncated.
    records = [
        (1, "native", '{"address": "", "balance": -4}'),
        (2, "native", '{"address"'),
    ]
    data = make_data(
        staged_records=records, opening_native=[("", "1"), ("", "+2"), ("b", "x")]
    )
    balances_df = staging.native_daily_batch(spark, data, *DAY, output_dir=output)
    assert sorted_rows(balances_df) == [("", "-1"), ("b", "0")]
    snapshot_dir = output / f"native/as_of={DAY[1]}/version=1"
    assert read_stored_rows(snapshot_dir / "quarantine", "record_id", "status") == [
        (2, "unreadable")
    ]
    assert read_stored_rows(snapshot_dir / "opening_quarantine") == [("b", "x")]


def test_full_and_daily_fetches_write_adjacent_ranges_to_separate_tables(
    spark, make_data, output
):
    timestamps = ["2019-04-13 23:59:59", "2019-04-14", "2019-04-15"]
    data = make_data(
        native_transactions=[
            transaction("a", None, n, ts) for n, ts in enumerate(timestamps)
        ]
    )
    fetching.native_legs_stage(spark, data, DAY[0], output_dir=output)
    fetching.native_daily_fetch(spark, data, *DAY, output_dir=output)
    assert read_stored_rows(output / "native_full_staging") == [("a", 0)]
    assert read_stored_rows(output / "native_staging") == [("a", -1)]
