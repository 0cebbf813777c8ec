from datetime import datetime

from playtally.plans.quality import broker_silences
from tests.made_up import timestamp_at, make_log_rows, write_test_tables


def collect_broker_silences(spark, data_dir, arrival_seconds) -> list[tuple]:
    rows = [
        make_log_rows(["{}"], timestamp_at(second), second)[0]
        for second in arrival_seconds
    ]
    gaps_df = broker_silences(spark, write_test_tables(data_dir, raw_log=rows)).orderBy(
        "silent_from"
    )
    return [
        (row.silent_from, row.silent_seconds, row.is_stall) for row in gaps_df.collect()
    ]


def test_arrival_gap_is_a_stall_only_during_high_traffic(spark, tmp_path):
    peak_arrivals = [second for second in range(0, 3600, 10) if not 600 < second < 1020]
    off_peak_arrivals = [
        second for second in range(3600, 18000, 105) if not 10950 < second < 11370
    ]
    gaps = collect_broker_silences(spark, tmp_path, peak_arrivals + off_peak_arrivals)
    assert gaps == [(timestamp_at(600), 420, True), (timestamp_at(10950), 420, False)]


def test_long_outages_are_not_misclassified_as_low_traffic(spark, tmp_path):
    outage_durations = [420, 58 * 60, 5 * 3600, 3 * 86400]
    arrival_seconds = [0]
    for duration in [10, *outage_durations]:
        arrival_seconds += range(
            arrival_seconds[-1] + duration, arrival_seconds[-1] + duration + 3600, 10
        )
    gaps = collect_broker_silences(spark, tmp_path, arrival_seconds)
    assert [row[1:] for row in gaps] == [
        (duration, True) for duration in outage_durations
    ]


def test_flags_stall_but_not_low_overnight_traffic_in_sample_data(spark, samples):
    def is_stalled_at(scale_factor: str, timestamp: datetime) -> bool:
        stalls = (
            broker_silences(spark, f"{samples}/{scale_factor}")
            .filter("is_stall")
            .collect()
        )
        return any(row.silent_from < timestamp < row.resumed_at for row in stalls)

    assert is_stalled_at("sf0.1", datetime(2025, 3, 19, 12))
    assert not is_stalled_at("sf0.01", datetime(2025, 3, 20, 5, 5))
