"""Run streaming jobs over several input batches, restarting after each, and compare with Python or SQL references."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from parcelbook.catalog import FACT, MARKING, OZON, WB
from parcelbook.jobs.loads import initialise, load_dimensions, load_fact
from parcelbook.periods import FULL_LOAD, HISTORY_START
from parcelbook.sources.feeds import MARKINGS
from parcelbook.sources.landing import build_capture_spec
from parcelbook.sql import load_sql
from parcelbook.storage.files import Folder
from parcelbook.streaming.daily_totals import stream_daily_totals
from parcelbook.streaming.fact import stream_fact
from parcelbook.streaming.returns import PENDING_EVENTS, stream_return_matches
from parcelbook.streaming.run import StreamRun
from parcelbook.streaming.staging import stream_feed, stream_headers, stream_marketplace
from parcelbook.streaming.stuck_orders import stream_stuck_alerts
from tests.awkward import generate_edge_case_records
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.records import ts, claim, header, line, marking, make_response, values

RECORDS = generate_edge_case_records(seed=2)
WEEK = timedelta(hours=168)
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(landing, tmp_path):
    return StreamRun(landing, str(tmp_path / "job"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that runs a job and injects a failure just before the given table commits."""

    def run_with_commit_failure(table_name: str, job, run) -> None:
        original_publish = Folder.publish

        def failing_publish(folder, name, text):
            if f"/{table_name}/" in folder.path:
                raise OSError("stopped by the test")
            original_publish(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Folder, "publish", failing_publish)
            job(run)

    return run_with_commit_failure


def make_unordered_batches(*sources, parts=3):
    return [
        {name: RECORDS[name][offset::parts] for name in sources}
        for offset in range(parts)
    ]


def make_capture_ordered_batches(*sources):
    """Split records into three batches in capture order, with each boundary between rows sharing a timestamp."""
    rows = sorted(
        ((name, row) for name in sources for row in RECORDS[name]),
        key=lambda pair: pair[1]["captured_at"],
    )
    tie_indices = [
        i
        for i in range(1, len(rows))
        if rows[i][1]["captured_at"] == rows[i - 1][1]["captured_at"]
    ]
    first_split, second_split = sorted(random.Random(1).sample(tie_indices, 2))
    batches = rows[:first_split], rows[first_split:second_split], rows[second_split:]
    return [
        {source: [row for name, row in batch if name == source] for source in sources}
        for batch in batches
    ]


def latest(rows):
    return {
        row["id"]: row for row in sorted(rows, key=lambda row: row["captured_at"])
    }.values()


def test_header_stream_keeps_latest_valid_record(land, run):
    for batch in make_unordered_batches("wb_order"):
        land(**batch)
        table = stream_headers(run)

    required_columns = ("order_number", "from_d", "total_price", "posting_number")
    in_scope_rows = [
        row
        for row in RECORDS["wb_order"]
        if row["from_d"] is None or row["from_d"] >= HISTORY_START
    ]
    valid_rows = [
        row
        for row in in_scope_rows
        if all(row[name] is not None for name in required_columns)
    ]
    expected = [
        (row["id"], row["wb_status"], row["captured_at"]) for row in latest(valid_rows)
    ]
    assert_same_rows(values(table.read(), "id", "wb_status", "update_date"), expected)
    rejected_keys = {
        (row["id"], row["captured_at"])
        for row in in_scope_rows
        if row not in valid_rows
    }
    assert table.quarantined().count() == len(rejected_keys) > 0


def test_marking_stream_matches_batch_load_with_one_file_per_micro_batch(
    land, landing, tmp_path
):
    for batch in make_unordered_batches("erp_marking_feed"):
        land(**batch)
    table = stream_feed(StreamRun(landing, str(tmp_path / "job"), bytes_per_batch="1"))
    expected_sql = (
        f"SELECT * EXCLUDE (update_date) FROM ({load_sql('stage_erp_marking')})"
    )
    assert_matches_sql(
        table.read().drop("update_date", "response_id"),
        connect_duckdb(land.location),
        expected_sql,
    )
    assert table.quarantined().count() == 8
    assert table.manifests.latest()[0] == 3


def test_fact_stream_joins_late_headers_and_deletes_stale_rows(land, run):
    def run_fact_stream():
        return values(stream_fact(run).read(), "order_number", "type_id", "position_id")

    lines = [line(1, 1), line(2, 2), line(3, 3), line(4, 4), line(5, 5)]
    land(ozon_order=[header(id) for id in (2, 3, 4, 5)])
    land(ozon_order_position=lines, ozon_order_return=[claim(1, 1, "1")])
    assert run_fact_stream() == [
        ("N2", 15, 100),
        ("N3", 15, 100),
        ("N4", 15, 100),
        ("N5", 15, 100),
    ]
    land(
        ozon_order=[
            header(1),
            header(2, ozon_status="cancelled", captured_at="2021-04-01"),
        ],
        ozon_order_position=[
            line(3, 3, 101, captured_at="2021-04-01"),
            line(4, None, captured_at="2021-04-01"),
        ],
    )
    assert run_fact_stream() == [
        ("N1", 15, 100),
        ("N1", 16, 100),
        ("N3", 15, 101),
        ("N5", 15, 100),
    ]


def test_single_order_batch_prunes_unrelated_partitions_and_files(land, run, settings):
    order_dates = {id: f"2021-0{1 + id // 20}-05" for id in range(80)}
    land(
        wb_order=[header(id, from_d=day) for id, day in order_dates.items()],
        wb_order_position=[line(id, id) for id in order_dates],
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        fact_table = stream_fact(run)

    # Corrupt the data pages of unrelated Parquet files but keep their footers, so reading their rows fails.
    tables = [run.table(build_capture_spec(spec)) for spec in WB.tables]
    unrelated_dfs = [
        table.read_with_location().groupBy("file").max("id").where("`max(id)` < 79")
        for table in tables
    ]
    unrelated_dfs.append(
        fact_table.read_with_location().where("order_date < '2021-04-01'")
    )
    unrelated_paths = {
        Path(urlparse(file).path)
        for df in unrelated_dfs
        for (file,) in values(df, "file")
    }
    for path in unrelated_paths:
        content = path.read_bytes()
        footer_offset = -pq.read_metadata(path).serialized_size - 8
        path.write_bytes(
            content[:4] + bytes(len(content[4:footer_offset])) + content[footer_offset:]
        )
        path.with_name(f".{path.name}.crc").unlink()

    land(wb_order_position=[line(79, 79, 101, captured_at="2021-05-01")])
    april_df = (
        stream_fact(run).read(with_month=True).where("order_month = '2021-04-01'")
    )
    assert len(unrelated_paths) == 7 + 7 + 3 and values(
        april_df.groupBy("position_id").count()
    ) == [(100, 19), (101, 1)]


def test_fact_and_dimension_loads_read_streamed_staging_tables(
    land, landing, warehouse, tmp_path
):
    def run_staging_streams():
        stream_marketplace(StreamRun(landing, f"{tmp_path}/ozon"), OZON, warehouse)
        stream_feed(StreamRun(landing, f"{tmp_path}/markings"), MARKINGS, warehouse)

    land(
        ozon_order_position=[line(1, 1)],
        erp_marking_feed=[make_response(2, [marking(100, color="sent last")])],
    )
    run_staging_streams()
    land(
        ozon_order=[header(1)],
        ozon_order_return=[claim(1, 1, "1")],
        erp_marking_feed=[make_response(1, [marking(100)])],
    )
    run_staging_streams()

    initialise(warehouse)
    load_dimensions(warehouse, FULL_LOAD, [MARKING])
    load_fact(warehouse, FULL_LOAD, [OZON])
    assert values(warehouse.read(MARKING), "id", "color") == [(100, "sent last")]
    assert values(warehouse.read(FACT), "type_id") == [(15,), (16,)]


def test_daily_totals_apply_corrections_after_failed_commit(
    land, run, stop_before_commit
):
    first_batch, second_batch = make_unordered_batches(
        "wb_order", "ozon_order", parts=2
    )
    only_order_of_day = header(7777, from_d="2015-01-01")
    land(**first_batch)
    land(wb_order=[only_order_of_day])
    stream_daily_totals(run)
    land(**second_batch)
    land(wb_order=[only_order_of_day | {"from_d": None, "captured_at": "2021-04-01"}])
    stop_before_commit("counted_orders", stream_daily_totals, run)

    daily_orders = defaultdict(list)
    for marketplace, status_column, cancelled_status in (
        ("WB", "wb_status", "cancel"),
        ("OZON", "ozon_status", "cancelled"),
    ):
        for row in latest(RECORDS[f"{marketplace.lower()}_order"]):
            if row["from_d"]:
                daily_orders[marketplace, row["from_d"].date()].append(
                    (
                        1,
                        row[status_column] == cancelled_status,
                        row["total_price"] or 0.0,
                    )
                )
    expected = [(*key, *map(sum, zip(*orders))) for key, orders in daily_orders.items()]
    assert_same_rows(values(stream_daily_totals(run).read()), expected)


@pytest.mark.parametrize(
    "deliveries",
    [
        make_capture_ordered_batches("wb_order", "ozon_order"),
        [{name: RECORDS[name]} for name in ("wb_order", "ozon_order")],
        [{name: RECORDS[name]} for name in ("ozon_order", "wb_order")],
    ],
    ids=["together", "WB first", "Ozon first"],
)
def test_stuck_alerts_match_brute_force_reference(
    land, run, stop_before_commit, deliveries
):
    for batch in deliveries[:-1]:
        land(**batch)
        stream_stuck_alerts(run)
    land(**deliveries[-1])
    stop_before_commit("waiting_states", stream_stuck_alerts, run)
    alerts_df = stream_stuck_alerts(run, final=True).read()

    states = {
        (marketplace, row["id"], row["captured_at"], row[status_column], row["to_d"])
        for marketplace, status_column in (
            ("WB", "wb_customer_status"),
            ("OZON", "ozon_status"),
        )
        for row in RECORDS[f"{marketplace.lower()}_order"]
    }
    max_captured_at = max(state[2] for state in states)
    expected = [
        (marketplace, id, captured_at, captured_at + WEEK, status)
        for marketplace, id, captured_at, status, closed_at in states
        if closed_at is None
        and captured_at + WEEK < max_captured_at
        and not any(
            other[:2] == (marketplace, id)
            and captured_at < other[2] <= captured_at + WEEK
            for other in states
        )
    ]
    assert_same_rows(values(alerts_df), expected)


def test_stuck_alert_fires_one_microsecond_after_deadline(land, run):
    start = ts("2021-03-22 00:00:00.000500")
    land(wb_order=[header(id, to_d=None, captured_at=start) for id in (1, 2)])
    land(ozon_order=[header(1, captured_at=start + WEEK)])
    assert values(stream_stuck_alerts(run).read()) == []
    land(
        wb_order=[
            header(2, captured_at=start + WEEK),
            header(1, captured_at=start + WEEK + TICK),
        ]
    )
    assert values(stream_stuck_alerts(run).read()) == [
        ("WB", 1, start, start + WEEK, "sold")
    ]


def test_far_future_timestamp_does_not_make_other_marketplace_events_late(land, run):
    start = ts("2021-03-22")
    land(
        ozon_order=[header(1, captured_at="2300-01-01")],
        wb_order=[header(1, to_d=None, captured_at=start)],
    )
    assert values(stream_stuck_alerts(run).read()) == []
    land(
        wb_order=[
            header(1, captured_at=start + TICK),
            header(2, to_d=None, captured_at=start + TICK),
        ]
    )
    assert values(
        stream_stuck_alerts(run, final=True).read(), "marketplace", "order_id"
    ) == [("WB", 2)]


def test_return_matches_equal_brute_force_reference(land, run, stop_before_commit):
    for batch_index, batch in enumerate(
        make_capture_ordered_batches("ozon_order", "ozon_order_return")
    ):
        land(**batch)
        if batch_index == 1:
            stop_before_commit("waiting", stream_return_matches, run)
        table = stream_return_matches(run, final=batch_index == 2)

    expected = set()
    for row in RECORDS["ozon_order_return"]:
        deliveries = {
            (state["captured_at"], state["customer_id"])
            for state in RECORDS["ozon_order"]
            if (state["id"], state["ozon_status"]) == (row["order_id"], "delivered")
            and timedelta(0)
            <= row["captured_at"] - state["captured_at"]
            <= timedelta(hours=720)
        }
        match = min(deliveries, default=(None, None))
        expected.add(
            (
                row["id"],
                row["captured_at"],
                row["order_id"],
                row["good_id"],
                bool(deliveries),
                *match,
            )
        )
    assert_same_rows(values(table.read()), list(expected))
    assert run.table(PENDING_EVENTS).read().count() < len(RECORDS["ozon_order"]) / 10


def test_return_is_buffered_to_match_delivery_with_same_timestamp(land, run):
    land(
        ozon_order=[header(2)],
        ozon_order_return=[claim(1, 1, "1"), claim(2, None, "2")],
    )
    assert values(stream_return_matches(run).read()) == []
    land(
        ozon_order=[header(1), header(3, captured_at="2021-03-22")],
        ozon_order_return=[claim(1, 1, "1")],
    )
    assert values(stream_return_matches(run).read(), "id", "matched") == [
        (1, True),
        (2, False),
    ]
