"""Check queries with no exact SQL equivalent using brute force, round trips or held-out data."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from statistics import mean

import pytest

from tests.compare import query_duckdb_records, records, rows
from tests.odd_tables import append_rows
from tests.samples import at, envelope, make_topic_rows
from wakeline.plans.clicks.queries import learn_watermark_delay
from wakeline.plans.inputs import read_product_changes, open_product_index
from wakeline.plans.integrity.queries import flag_abnormal_changes
from wakeline.plans.records.queries import (
    build_index_documents,
    decode_change_log,
    table_snapshot,
)
from wakeline.plans.servers.queries import transaction_replay_groups
from wakeline.plans.topics import queries as topics
from wakeline.sinks.stored import StoredTable
from wakeline.sources.tables import PRODUCT_ROWS, PRODUCT_TOPIC

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def group_rows(input_rows: list[dict], key) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in input_rows:
        groups[key(row)].append(row)
    return groups


def test_snapshot_records_round_trip_to_source_rows(spark, data_dir):
    source_rows = query_duckdb_records(
        "SELECT * EXCLUDE ts, epoch_us(ts) FROM product_rows", data_dir
    )
    snapshot_rows = records(table_snapshot(spark, str(data_dir)))
    fields = ("id", "description", "value", "timestamp_us")
    decoded_rows = [repr([row[name] for name in fields]) for row in snapshot_rows]
    assert sorted(decoded_rows) == sorted(
        repr(list(row.values())) for row in source_rows
    )
    for row, decoded_row in zip(snapshot_rows, decoded_rows):
        payload = json.loads(row["record_value"])["payload"]
        assert json.loads(row["record_key"]) == {"payload": {"id": row["id"]}}
        assert (payload["op"], row["op"], payload["before"]) == ("r", "r", None)
        assert (payload["source"]["schema"], payload["source"]["table"]) == (
            "public",
            "products",
        )
        product_id, description, value, micros = payload["after"].values()
        assert (
            repr([product_id, description, value and float(value), micros])
            == decoded_row
        )


def test_replay_groups_match_pairwise_comparison(spark, data_dir):
    entries = query_duckdb_records(
        "SELECT DISTINCT * FROM server_log ORDER BY log_pos", data_dir
    )
    last_pos = {
        (entry["server_name"], entry["tx_id"]): entry["log_pos"] for entry in entries
    }
    groups = {transaction: {transaction} for transaction in last_pos}
    table_columns = ("server_name", "source_db", "source_schema", "source_table")
    for table_entries in group_rows(
        entries, lambda entry: tuple(map(entry.get, table_columns))
    ).values():
        for left, right in combinations(table_entries, 2):
            same_row = (
                left["row_key"] is not None and left["row_key"] == right["row_key"]
            )
            if same_row or "t" in (left["op"], right["op"]):
                left_group = groups[left["server_name"], left["tx_id"]]
                right_group = groups[right["server_name"], right["tx_id"]]
                left_group |= right_group
                groups |= dict.fromkeys(right_group, left_group)
    expected = [
        (
            *member,
            min(group)[1],
            len(group),
            sorted(group, key=last_pos.get).index(member) + 1,
        )
        for member, group in groups.items()
    ]
    assert rows(transaction_replay_groups(spark, str(data_dir))) == sorted(expected)


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    changes_df = (
        read_product_changes(spark, str(data_dir))
        .filter("commit_ms IS NOT NULL")
        .distinct()
    )
    changes_by_hour = group_rows(
        records(changes_df), lambda change: change["commit_ms"] // 3_600_000
    )
    estimates = records(topics.capture_latency_percentiles(spark, str(data_dir)))
    assert len(estimates) == len(changes_by_hour)
    for row in estimates:
        hour_changes = changes_by_hour[
            (row["window_start"] - EPOCH) // timedelta(hours=1)
        ]
        latencies = sorted(
            (c["broker_ts"] - EPOCH) // MILLISECOND - c["commit_ms"]
            for c in hour_changes
        )
        assert (row["change_count"], row["max_ms"]) == (len(latencies), latencies[-1])
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            ranks = [
                rank
                for rank, latency in enumerate(latencies, 1)
                if latency == row[column]
            ]
            rank_error = min(abs(rank - quantile * len(latencies)) for rank in ranks)
            assert rank_error <= 0.005 * len(latencies) + 1


def read_keyed_rows(data_dir) -> list[dict]:
    return query_duckdb_records(
        "FROM product_topic WHERE record_key IS NOT NULL", data_dir
    )


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    topic_rows = read_keyed_rows(data_dir)
    rows_by_period = group_rows(
        topic_rows, lambda row: row["broker_ts"].date().isoformat()
    ) | {"all": topic_rows}
    estimates = rows(topics.approx_changed_keys(spark, str(data_dir)))
    assert [row[:2] for row in estimates] == sorted(
        (p, len(rows_by_period[p])) for p in rows_by_period
    )
    for period, _, estimate in estimates:
        exact_count = len({row["record_key"] for row in rows_by_period[period]})
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def check_hot_keys(spark, data_dir):
    counts = Counter(row["record_key"] for row in read_keyed_rows(data_dir))
    total = counts.total()
    hot_keys = rows(topics.approx_hot_keys(spark, str(data_dir)))
    assert {key for key, _, _ in hot_keys} >= {
        k for k, n in counts.items() if n >= 0.005 * total
    }
    for key, estimate, total_rows in hot_keys:
        assert counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total
        assert total_rows == total


def test_hot_keys(spark, data_dir):
    check_hot_keys(spark, data_dir)


def test_hot_keys_when_cardinality_far_exceeds_counter_capacity(spark, tmp_path):
    keys = [
        f"near{count}"
        for count in (399, 400, 450, 499, 500, 30_000)
        for _ in range(count)
    ]
    keys += [f"rare{i}" for i in range(100_000 - len(keys))]
    random.Random(4).shuffle(keys)
    for part in range(3):
        append_rows(
            tmp_path,
            PRODUCT_TOPIC,
            [(0, 0, "t", key, None, at(0)) for key in keys[part::3]],
        )
    check_hot_keys(spark, tmp_path)


def test_learned_watermark_delays_cover_95_percent_of_training_events(spark, data_dir):
    clicks = query_duckdb_records("FROM click_log WHERE event_ts IS NOT NULL", data_dir)
    last_date = max((click["arrival_ts"].date() for click in clicks), default=None)
    train_lags = defaultdict(list)
    test_lags = defaultdict(list)
    for click in clicks:
        split = test_lags if click["arrival_ts"].date() == last_date else train_lags
        lag_ms = (click["arrival_ts"] - click["event_ts"]) // MILLISECOND
        split[click["channel"]].append(max(0, lag_ms))
    learned_delays = rows(learn_watermark_delay(spark, str(data_dir)))
    assert Counter(row[0] for row in learned_delays) == Counter(list(train_lags))
    for channel, train_rows, test_rows, delay_ms, covered_rows in learned_delays:
        assert (train_rows, test_rows) == (
            len(train_lags[channel]),
            len(test_lags[channel]),
        )
        assert mean(lag_ms <= delay_ms for lag_ms in train_lags[channel]) >= 0.94
        assert mean(lag_ms < delay_ms for lag_ms in train_lags[channel]) <= 0.96
        assert covered_rows == sum(lag_ms <= delay_ms for lag_ms in test_lags[channel])


def hourly_counts(data_dir) -> Counter:
    topic_rows = query_duckdb_records("SELECT DISTINCT * FROM product_topic", data_dir)
    start_of_hour = {"minute": 0, "second": 0, "microsecond": 0}
    return Counter(
        (row["partition_id"], row["broker_ts"].replace(**start_of_hour))
        for row in topic_rows
    )


def test_forecast_covers_every_partition_and_hour(spark, data_dir):
    counts = hourly_counts(data_dir)
    forecast = rows(topics.forecast_change_volume(spark, str(data_dir)))
    assert len({row[:2] for row in forecast}) == 24 * len(
        {partition for partition, _ in counts}
    )
    for partition, hour, actual, predicted in forecast:
        assert hour.date() == max(ts for _, ts in counts).date()
        assert actual == counts[partition, hour]
        assert 0 <= predicted < math.inf


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_hourly_mean_baseline(spark, data_root, scale):
    forecast = rows(topics.forecast_change_volume(spark, str(data_root / scale)))
    counts = hourly_counts(data_root / scale)
    forecast_start = forecast[0][1]
    training_hours = (
        24 * (forecast_start.date() - min(ts for _, ts in counts).date()).days
    )
    baseline = Counter()
    for (partition, ts), count in counts.items():
        baseline[partition] += count / training_hours * (ts < forecast_start)

    def compute_mae(predictions) -> tuple[float, float]:
        errors = [
            (row[1], predicted - row[2])
            for row, predicted in zip(forecast, predictions)
        ]
        errors_by_hour = group_rows(errors, lambda error: error[0]).values()
        hourly_totals = [
            sum(error for _, error in hour_errors) for hour_errors in errors_by_hour
        ]
        return mean(abs(error) for _, error in errors), mean(map(abs, hourly_totals))

    model_mae = compute_mae(row[3] for row in forecast)
    baseline_mae = compute_mae(baseline[row[0]] for row in forecast)
    assert model_mae[0] < baseline_mae[0]
    assert model_mae[1] <= 0.5 * baseline_mae[1]


def test_held_out_day_does_not_leak_into_forecast(spark, odd_rows, tmp_path):
    max_ts = max(row[-1] for row in odd_rows[PRODUCT_TOPIC])
    predictions = []
    for batch_rows in (
        odd_rows[PRODUCT_TOPIC],
        [(0, n, "t", None, None, max_ts) for n in range(500)],
    ):
        append_rows(tmp_path, PRODUCT_TOPIC, batch_rows)
        forecast = rows(topics.forecast_change_volume(spark, str(tmp_path)))
        predictions.append([row[3] for row in forecast])
    assert predictions[0] == pytest.approx(predictions[1])


def test_injected_anomalies_are_flagged_and_not_indexed(spark, tmp_path):
    rng, values, log, anomalies = (
        random.Random(6),
        dict.fromkeys(range(60), 50.0),
        [],
        {},
    )

    def append_update(
        product: int,
        factor: float,
        reason: str | None = None,
        commit: int | None = None,
    ):
        values[product] *= factor
        if reason:
            anomalies[len(log)] = reason
        commit = commit or 40 * len(log)
        log.append(
            envelope(
                "u", str(product), value=values[product], lsn=len(log), commit=commit
            )
        )

    for _ in range(4000):
        append_update(
            rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            rng.uniform(0.9, 1.11),
        )
    append_update(1, 100, "decimal_slip")
    append_update(1, 0.0103)
    last_valid_value = values[2]
    append_update(2, 0.1, "decimal_slip")
    other_quarantined = {len(log): "repeats_suspect", len(log) + 1: "no_log_position"}
    log += [
        envelope("u", "2", "renamed", values[2], lsn=len(log)),
        envelope("u", "8", value=1e9),
    ]
    append_update(3, 0, "zeroed")
    append_update(4, -1, "turned_negative")
    append_update(5, 1.7, "unusual_jump")
    for product in range(10, 60):
        append_update(product, 2, "mass_update", commit=200_000)
    log += [
        log[0],
        envelope("u", "6", value=None, lsn=10**6),
        envelope("d", "7", lsn=10**6),
        None,
    ]
    append_rows(
        tmp_path, PRODUCT_ROWS, [(str(product), None, 50.0, None) for product in values]
    )
    append_rows(tmp_path, PRODUCT_TOPIC, make_topic_rows(log))

    work_dir = str(tmp_path / "work")
    for _ in range(2):
        flagged_df = flag_abnormal_changes(spark, str(tmp_path), work_dir)
        assert dict(rows(flagged_df, "record_offset", "reason")) == anomalies
    quarantined_df = StoredTable(
        spark, f"{work_dir}/held", "record_offset bigint, reason string"
    ).read()
    assert rows(quarantined_df) == sorted((anomalies | other_quarantined).items())
    indexed = dict(rows(open_product_index(spark, work_dir).documents(), "id", "value"))
    assert (indexed["1"], indexed["2"], indexed["6"]) == (
        values[1],
        last_valid_value,
        None,
    )
    assert "7" not in indexed


def test_only_distinct_value_changes_are_flagged(spark, data_dir):
    flagged_rows = records(flag_abnormal_changes(spark, str(data_dir)))
    assert len({(row["id"], row["log_pos"]) for row in flagged_rows}) == len(
        flagged_rows
    )
    assert all(
        row["reason"] and row["old_value"] != row["new_value"] for row in flagged_rows
    )
