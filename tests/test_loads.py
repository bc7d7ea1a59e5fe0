"""Test the load jobs on handcrafted orders against manually computed results."""

import json
from datetime import date
from pathlib import Path

import pytest

from parcelbook.catalog import (
    CORE_TABLES,
    ERP_MARKING,
    ERP_POSITION,
    FACT,
    ORDER_TYPE,
    OZON,
    STAGING_TABLES,
    WB,
)
from parcelbook.jobs import loads
from parcelbook.jobs.loads import (
    initialise,
    load_dimensions,
    load_fact,
    run_loads,
    stage_feeds,
    stage_marketplace,
)
from parcelbook.periods import Load
from parcelbook.quality.drift import quarantine_summary
from parcelbook.storage.table import RejectedRows, Table
from parcelbook.storage.warehouse import NotStaged, Warehouse
from tests.records import (
    ts,
    claim,
    get_data_file_mtimes,
    edit,
    header,
    line,
    marking,
    position,
    make_response,
    values,
)

APRIL_LOAD = Load(cursor=ts("2021-03-01"), load_time=ts("2021-04-01"))
MAY_LOAD = Load(cursor=ts("2021-03-01"), load_time=ts("2021-05-01"))
STRICT_LOAD = Load(APRIL_LOAD.cursor, APRIL_LOAD.load_time, strict=True)
FACT_COLUMNS = "order_number type_id customer_id position_id price sale_price market_price quantity".split()


def test_initialise_completes_partial_warehouse_and_is_idempotent(
    spark, tmp_path, land, landing
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "raw", "mart")
    warehouse.table(WB.orders).create()
    edits = [
        edit(2, 18, "packing", None, "OZON"),
        edit(1, 18, "first try", "", ""),
        edit(3, 40, "x", "y", None),
    ]
    land(type_order_edit=edits)
    initialise(warehouse, landing)
    files_before = sorted(Path(warehouse.location).rglob("*"))
    initialise(warehouse, landing)
    initialise(warehouse)

    assert sorted(Path(warehouse.location).rglob("*")) == files_before
    assert values(warehouse.read(ORDER_TYPE).where("id = 18")) == [
        (18, "packing", None, "OZON")
    ]
    assert set(values(warehouse.describe())) == {
        (
            layer,
            spec.name,
            ordinal,
            column,
            column == "id",
            column == "update_date",
            20 if spec is ORDER_TYPE else 0,
        )
        for layer, specs in (("raw", STAGING_TABLES), ("mart", CORE_TABLES))
        for spec in specs
        for ordinal, column in enumerate(spec.columns, start=1)
    }


def test_wb_load_writes_valid_facts_and_quarantines_invalid_rows(
    spark, land, landing, warehouse
):
    land(
        wb_order=[
            header(1, from_d=APRIL_LOAD.cursor, customer_id=None),
            header(2, wb_status="cancel", wb_customer_status="canceled"),
            header(3, wb_status="new", wb_customer_status="waiting"),
            header(4, from_d="2021-02-28 23:59:59.999999"),
            header(5, wb_status="delivered", wb_customer_status="delivered"),
            header(6),
            header(6, posting_number=None, captured_at="2021-03-22"),
        ],
        wb_order_position=[
            line(1, 1, sale_price=None),
            line(2, 1, good_id=101, total_price=0.0),
            line(3, 1, good_id=102, quantity=None),
            *[line(10 + i, order_id) for i, order_id in enumerate([2, 2, 3, 4, 5, 6])],
            line(20, 5, total_price=40.0, quantity=2),
        ],
    )
    run_loads(landing, warehouse, APRIL_LOAD, marketplaces=[WB], feeds=())

    assert values(warehouse.read(FACT), *FACT_COLUMNS) == [
        ("N1", 2, -1, 100, 10, 10, 11, 1),
        ("N2", 4, 7, 100, 10, 9, 11, 1),
        ("N5", 15, 7, 100, 40, 9, 11, 2),
    ]
    assert values(quarantine_summary(spark, land.location, warehouse)) == [
        ("order", "null: quantity", 1),
        ("wb_order", "null: posting_number", 1),
    ]
    assert (6,) in values(warehouse.read(WB.lines), "order_id")


def test_ozon_incremental_load_upserts_facts(land, landing, warehouse):
    land(
        ozon_order=[
            header(1),
            header(2, ozon_status="cancelled"),
            header(3, ozon_status="disputed"),
        ],
        ozon_order_position=[
            line(1, 1, quantity=5),
            line(2, 2),
            line(3, 2),
            line(4, 3),
        ],
        ozon_order_return=[
            claim(1, 1, "9", quantity=2),
            claim(2, 1, "10", quantity=3),
            claim(3, 2, "7"),
            claim(4, 3, None),
        ],
    )
    run_loads(landing, warehouse, APRIL_LOAD, marketplaces=[OZON], feeds=())
    columns = ("order_number", "type_id", "quantity")
    assert values(warehouse.read(FACT), *columns) == [
        ("N1", 15, 5),
        ("N1", 16, 2),
        ("N2", 16, 2),
        ("N3", 0, 1),
    ]
    assert values(warehouse.table(FACT).quarantined(), "reason") == [("null: id",)]

    land(ozon_order=[header(3, ozon_status="cancelled", captured_at="2021-04-09")])
    land(ozon_order_return=[claim(5, 1, "95")])
    run_loads(landing, warehouse, MAY_LOAD, marketplaces=[OZON], feeds=())
    assert values(warehouse.read(FACT), *columns, "update_date") == [
        ("N1", 15, 5, MAY_LOAD.load_time),
        ("N1", 16, 2, APRIL_LOAD.load_time),
        ("N1", 16, 3, MAY_LOAD.load_time),
        ("N2", 16, 2, MAY_LOAD.load_time),
        ("N3", 0, 1, APRIL_LOAD.load_time),
    ]


def test_key_conflict_keeps_greater_row_regardless_of_marketplace_load_order(
    land, landing, warehouse
):
    lines = [line(1, 1), line(2, 2)]
    land(wb_order=[header(1, from_d="2021-03-09"), header(2)], wb_order_position=lines)
    land(
        ozon_order=[header(1), header(2, from_d="2021-03-09")],
        ozon_order_position=lines,
    )
    for marketplace in (WB, OZON):
        run_loads(landing, warehouse, APRIL_LOAD, marketplaces=[marketplace], feeds=())
    assert values(warehouse.read(FACT), "order_number", "type_id") == [
        ("N1", 2),
        ("N2", 15),
    ]


def test_staging_writes_nothing_when_load_window_has_no_headers(
    land, landing, warehouse
):
    land(ozon_order=[header(1, from_d="2020-05-01")])
    land(ozon_order_position=[line(1, 1)], ozon_order_return=[claim(1, 1, "1")])
    stage_marketplace(landing, warehouse, OZON, APRIL_LOAD)
    assert not get_data_file_mtimes(warehouse.location)


def test_failed_strict_load_writes_nothing_and_blocks_fact_load(
    land, landing, warehouse
):
    land(wb_order=[header(1), header(2, from_d=None)], wb_order_position=[line(1, 1)])
    with pytest.raises(RejectedRows):
        stage_marketplace(landing, warehouse, WB, STRICT_LOAD)
    assert not get_data_file_mtimes(warehouse.location)
    with pytest.raises(NotStaged, match="WB"):
        load_fact(warehouse, APRIL_LOAD, [WB])


def test_failed_feed_blocks_dimension_load_but_not_other_feed(land, landing, warehouse):
    invalid_response = make_response(2, [position(2), position(3, count="many")])
    land(
        erp_position_feed=[
            make_response(1, [position(1)]),
            invalid_response,
            make_response(3, []),
        ]
    )
    land(erp_marking_feed=[make_response(1, [marking(9)])])
    with pytest.raises(RejectedRows, match="bad_element"):
        stage_feeds(landing, warehouse, STRICT_LOAD)
    assert (
        values(warehouse.read(ERP_POSITION)),
        values(warehouse.read(ERP_MARKING), "id"),
    ) == ([], [(9,)])
    with pytest.raises(NotStaged, match="positions"):
        load_dimensions(warehouse, APRIL_LOAD)

    stage_feeds(landing, warehouse, APRIL_LOAD)
    assert values(warehouse.read(ERP_POSITION), "id") == [(1,)]
    [(reason, record)] = values(warehouse.table(ERP_POSITION).quarantined())
    assert (reason, json.loads(record)["body"]) == (
        "bad_element",
        invalid_response["body"],
    )


def test_rejected_groups_and_lines_are_quarantined_with_source_lineage(
    spark, land, landing, warehouse
):
    """Headers 2 and 3 share a posting, so the return ID on one claim fills in the null return ID on the other."""
    shared_posting = {"order_number": "N2", "posting_number": "P2"}
    ozon_lines = [
        line(10 * order_id + n, order_id, total_price=10.0 * n)
        for order_id in (1, 2, 3)
        for n in (1, 2, 3)
    ]
    land(
        wb_order=[header(1)],
        wb_order_position=[line(id, 1, quantity=None) for id in (5, 6)],
        ozon_order=[header(1), header(2), header(3, **shared_posting)],
        ozon_order_position=ozon_lines,
        ozon_order_return=[claim(7, 1, None), claim(8, 2, None), claim(9, 3, "1")],
    )
    for _ in range(2):
        run_loads(landing, warehouse, APRIL_LOAD, feeds=())

    summary = values(quarantine_summary(spark, land.location, warehouse))
    assert summary == [("order", "null: id", 3), ("order", "null: quantity", 2)]
    origins = [
        json.loads(record)["origin"]
        for _, record in values(warehouse.table(FACT).quarantined())
    ]
    expected = [("OZON", 1, id, 7) for id in (11, 12, 13)] + [
        ("WB", 1, id, None) for id in (5, 6)
    ]
    assert origins == [
        dict(zip(("marketplace", "order_id", "line_id", "return_record_id"), ids))
        for ids in expected
    ]
    assert values(
        warehouse.read(FACT).where("type_id = 16"), "order_number", "price", "quantity"
    ) == [("N2", 30, 2)]


@pytest.mark.parametrize("filled", [False, True])
def test_old_header_with_null_date_is_quarantined_for_empty_or_populated_table(
    land, landing, warehouse, filled
):
    land(wb_order=[header(1)])
    if filled:
        stage_marketplace(landing, warehouse, WB, APRIL_LOAD)
    null_date_headers = [
        header(id, from_d=None, captured_at="2020-05-01") for id in (2, 3)
    ]
    land(
        wb_order=[
            *null_date_headers,
            header(3, from_d="2020-05-01", captured_at="2020-05-02"),
        ]
    )
    stage_marketplace(landing, warehouse, WB, MAY_LOAD)
    assert [
        json.loads(record)["id"]
        for _, record in values(warehouse.table(WB.orders).quarantined())
    ] == [2]
