"""Test reports and audits on a small synthetic dataset against hand-calculated results."""

from datetime import date
from itertools import count

import pytest

from parcelbook.cli import REPORTS
from parcelbook.reports.baskets import (
    frequent_good_sets,
    good_families,
    goods_bought_together,
)
from parcelbook.reports.estimates import audit_sample
from parcelbook.reports.goods import top_goods_per_month
from tests.compare import assert_same_rows
from tests.records import (
    LandingBuilder,
    ts,
    claim,
    compute_fact_id,
    header,
    line,
    marking,
    position,
    make_response,
    values,
)

MARCH, APRIL, MAY = (date(2021, month, 1) for month in (3, 4, 5))
MARCH_5 = ts("2021-03-05")
APRIL_10 = ts("2021-04-10")
SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write the sample dataset to a landing zone and return its path.

    The resulting fact rows are listed by order, product, units and amount:

    WB sold       March: N1 100 x2 80 (deduplication drops a cheaper line), N1 101 x1 15;  April: N2 100 x1 40
    WB cancelled  March: N3 100 x1 9
    Ozon sold     March: N5 100 x1 60, N6 100 x1 20, N6 102 x1 5
    Ozon returned March: N5 100, two records, 60
    """
    land = LandingBuilder(tmp_path_factory.mktemp("shop"))
    open_order_fields = {
        "wb_status": "new",
        "wb_customer_status": "waiting",
        "to_d": None,
    }
    land(
        wb_order=[
            header(1, captured_at="2021-03-06", **open_order_fields),
            *[header(1, total_price=125.0)] * 2,
            header(1, total_price=125.0, captured_at="2021-05-02"),
            header(
                2,
                from_d=APRIL_10,
                to_d="2021-04-12",
                total_price=50.0,
                captured_at="2021-04-13",
            ),
            header(
                3,
                wb_status="cancel",
                wb_customer_status="canceled",
                to_d="2021-03-06",
                total_price=10.0,
            ),
            header(4, total_price=11.0, **open_order_fields),
        ],
        wb_order_position=[
            line(1, 1, total_price=100.0, sale_price=80.0, quantity=2),
            line(2, 1, quantity=3),
            line(3, 1, 101, total_price=15.0, sale_price=None),
            line(4, 2, total_price=50.0, sale_price=40.0),
            *[
                line(id, order_id)
                for id, order_id in ((5, 3), (6, 4), (7, 5), (8, None))
            ],
        ],
        ozon_order=[
            header(5, customer_id=8, total_price=60.0),
            header(6, customer_id=None, to_d="2021-03-08", total_price=45.0),
        ],
        ozon_order_position=[
            line(1, 5, total_price=60.0, sale_price=60.0),
            line(2, 6, total_price=40.0, sale_price=20.0),
            line(3, 6, 102, total_price=5.0, sale_price=5.0),
        ],
        ozon_order_return=[
            claim(1, 5, "1"),
            claim(2, 5, "2", quantity=2),
            claim(3, 6, None, 103),
        ],
        erp_marking_feed=[
            make_response(
                1,
                [
                    marking(100, color="белый", updatedDate="2021-01-01 00:00:00"),
                    marking(101, season="зима"),
                ],
            ),
            make_response(
                2,
                [
                    marking(100, updatedDate=f"2021-0{month}-01 00:00:00")
                    for month in (2, 3)
                ],
            ),
        ],
        erp_position_feed=[
            make_response(
                1,
                [
                    position(
                        1, count=10, totalPrice=100.0, lastDate="2021-03-05 00:00:00"
                    )
                ],
            ),
            make_response(
                2,
                [position(2, count=4, totalPrice=60.0, lastDate="2021-04-01 00:00:00")],
            ),
        ],
    )
    return land.location


# Report name -> (query selecting the rows and columns to compare, expected rows).
EXPECTED = {
    "monthly_net_sales": (
        "SELECT * FROM {report}",
        [
            (MARCH, "WB", 1, 3, 95.0, 0, 0.0, 95.0),
            (APRIL, "WB", 1, 1, 40.0, 0, 0.0, 40.0),
        ]
        + [(MARCH, "OZON", 2, 3, 85.0, 2, 60.0, 25.0)],
    ),
    "sales_cube": (
        "SELECT season, sold_rows, units, amount, customers FROM {report} WHERE type_name IS NULL AND country IS NULL",
        [
            (None, 6, 7, 220.0, 2),
            ("лето", 4, 5, 200.0, 2),
            ("зима", 1, 1, 15.0, 1),
            ("-1", 1, 1, 5.0, 0),
        ],
    ),
    "order_status_mix": (
        "SELECT month(order_month), type_id, postings, posting_share FROM {report}",
        [
            (3, 2, 1, 0.25),
            (3, 4, 1, 0.25),
            (3, 15, 2, 0.5),
            (3, 16, 1, 0.25),
            (4, 2, 1, 1.0),
        ],
    ),
    "delivery_time_percentiles": (
        "SELECT * FROM {report} WHERE marketplace = 'OZON'",
        [
            (
                "OZON",
                MARCH,
                2,
                9.0 * SECONDS_PER_DAY,
                3 * SECONDS_PER_DAY,
                15 * SECONDS_PER_DAY,
                15 * SECONDS_PER_DAY,
            )
        ],
    ),
    "daily_sales_trend": (
        "SELECT day(order_day), units, units_7d, units_28d, units_ytd FROM {report} WHERE type_code = '007'"
        " AND order_day IN ('2021-03-04', '2021-03-11', '2021-03-12', '2021-04-01', '2021-04-02', '2021-04-10')",
        [
            (4, 0, 0, 0, 0),
            (11, 0, 5, 5, 5),
            (12, 0, 0, 5, 5),
            (1, 0, 0, 5, 5),
            (2, 0, 0, 0, 5),
            (10, 1, 1, 1, 6),
        ],
    ),
    "abc_goods": (
        "SELECT * FROM {report}",
        [
            (100, 200, 1, 200 / 220, "A"),
            (101, 15, 2, 215 / 220, "B"),
            (102, 5, 3, 1.0, "C"),
        ],
    ),
    "good_return_rates": (
        "SELECT * FROM {report}",
        [(100, 2, 1, 0.5, 60.0), (102, 1, 0, 0.0, 0.0)],
    ),
    "marketplace_price_gap": (
        "SELECT * FROM {report}",
        [(100, MARCH, 40.0, 40.0, 0.8, 0.8, 1.0)],
    ),
    "customer_cohorts": (
        "SELECT * FROM {report}",
        [(MARCH, 0, 2, 155.0, 1.0), (MARCH, 1, 1, 40.0, 0.5)],
    ),
    "customer_value_scores": (
        "SELECT * FROM {report}",
        [(7, 266, 2, 135, 3, 3, 3), (8, 302, 1, 60, 1, 1, 1)],
    ),
    "order_status_history": (
        "SELECT period_no, customer_status, valid_from, valid_to FROM {report} WHERE order_id = 1",
        [
            (1, "waiting", ts("2021-03-06"), ts("2021-03-21")),
            (2, "sold", ts("2021-03-21"), None),
        ],
    ),
    "open_order_backlog": (
        "SELECT day(backlog_day), opened, closed, still_open FROM {report}"
        " WHERE marketplace = 'WB' AND opened + closed > 0",
        [(5, 3, 0, 3), (6, 0, 1, 2), (20, 0, 1, 1), (10, 1, 0, 2), (12, 0, 1, 1)],
    ),
    "marking_history": (
        "SELECT color, valid_from, valid_to FROM {report} WHERE id = 100",
        [
            ("белый", ts("2021-01-01"), ts("2021-02-01")),
            ("синий", ts("2021-02-01"), None),
        ],
    ),
    "month_end_stock": (
        "SELECT * FROM {report} WHERE stock_month < '2021-06-01'",
        [
            (MARCH, 100, 1, 10, 100.0),
            (APRIL, 100, 2, 14, 160.0),
            (MAY, 100, 2, 14, 160.0),
        ],
    ),
    "sales_cost_as_of": (
        "SELECT int(sale_price), unit_cost, line_cost FROM {report}",
        [
            (80, 10.0, 20.0),
            (60, 10.0, 10.0),
            (20, 10.0, 10.0),
            (40, 15.0, 15.0),
            (15, None, None),
            (5, None, None),
        ],
    ),
    "line_fate_reconciliation": (
        "SELECT * FROM {report}",
        [
            ("WB", "accepted", 5, 185.0),
            ("WB", "status", 1, 10.0),
            ("WB", "orphan", 2, 20.0),
        ]
        + [("OZON", "accepted", 3, 105.0)],
    ),
    "unknown_statuses": (
        "SELECT * FROM {report}",
        [("WB", "new", "waiting", 1, 11.0, MARCH_5, MARCH_5)],
    ),
    "fact_key_collisions": (
        "SELECT * FROM {report}",
        [(compute_fact_id("N1", "P1", 100), 2, 1, 1, 5, 2, 3)],
    ),
    "return_quantity_audit": (
        "SELECT * FROM {report}",
        [(5, 100, 2, 3, 1, 1, 2, True, True), (6, 103, 1, 1, 0, 0, 0, True, True)],
    ),
    "orphan_children": (
        "SELECT table_name, id, problem FROM {report}",
        [("wb_order_position", 7, "no_header"), ("wb_order_position", 8, "no_order_id")]
        + [("ozon_order_return", 3, "no_line")],
    ),
    "order_total_mismatches": ("SELECT * FROM {report}", [("WB", 4, 11.0, 1, 10.0)]),
    "goods_missing_from_dimensions": (
        "SELECT * FROM {report}",
        [
            (101, True, False, 1, MARCH_5, MARCH_5),
            (102, False, False, 1, MARCH_5, MARCH_5),
        ],
    ),
    "late_change_report": (
        "SELECT * FROM {report} WHERE table_name LIKE 'wb%'",
        [("wb_order", 0, 5, 4, 5 / 6), ("wb_order", 2, 1, 0, 1.0)]
        + [("wb_order_position", -1, 1, 1, 1 / 6), ("wb_order_position", 0, 5, 5, 1.0)],
    ),
    "load_change_counts": (
        "SELECT * EXCEPT (table_name) FROM {report} WHERE table_name = 'wb_order'",
        [(MARCH, 5, 3, 1, 0, 1), (APRIL, 1, 1, 0, 0, 0), (MAY, 1, 0, 0, 1, 0)],
    ),
    "required_column_violations": (
        "SELECT table_name, id, missing FROM {report}",
        [("wb_order_position", 8, "order_id"), ("ozon_order_return", 3, "return_id")],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, shop, name):
    query, expected = EXPECTED[name]
    assert_same_rows(
        spark.sql(query, report=REPORTS[name](spark, shop)).collect(), expected
    )


def land_baskets(land, baskets):
    line_ids = count()
    land(wb_order=[header(order_id) for order_id in range(len(baskets))])
    land(
        wb_order_position=[
            line(next(line_ids), order_id, good_id)
            for order_id, basket in enumerate(baskets)
            for good_id in basket
        ]
    )


def test_audit_sample_selects_twenty_smallest_ids_in_numeric_order(spark, land):
    land_baskets(land, [range(50)])
    land(ozon_order=[header(1)], ozon_order_position=[line(1, 1)])
    ids = [compute_fact_id("N0", "P0", good_id) for good_id in range(50)]
    smallest_ids = sorted(ids, key=int)[:20]
    assert set(smallest_ids) != set(sorted(ids)[:20])
    sample = values(audit_sample(spark, land.location), "id", "sample_weight")
    assert_same_rows(
        sample,
        [*[(id, 2.5) for id in smallest_ids], (compute_fact_id("N1", "P1", 100), 1.0)],
    )


def test_top_goods_breaks_ties_at_rank_ten_and_keeps_previous_ranks_beyond_ten(
    spark, land
):
    """In March, product n sells 20 - n units, except that 11 ties with 10. May has no sales."""
    march_lines = [
        line(good_id, 1, good_id, quantity=10 if good_id == 11 else 20 - good_id)
        for good_id in range(1, 14)
    ]
    april_lines = [
        line(20 + good_id, 2, good_id, quantity=good_id) for good_id in (1, 11, 13, 14)
    ]
    land(
        wb_order=[header(1), header(2, from_d=APRIL_10), header(3, from_d="2021-06-01")]
    )
    land(wb_order_position=[*march_lines, *april_lines, line(99, 3, 1)])

    top_goods_df = top_goods_per_month(spark, land.location)
    assert values(
        top_goods_df.selectExpr(
            "month(order_month)", "place", "position_id", "previous_place"
        )
    ) == [
        *[(3, good_id, good_id, None) for good_id in range(1, 11)],
        *[(4, 1, 14, None), (4, 2, 13, 13), (4, 3, 11, 11), (4, 4, 1, 1)],
        (6, 1, 1, None),
    ]


def test_good_families_are_transitive_and_threshold_is_inclusive(spark, land):
    """Pairs (4, 5) and (6, 7) each occur in three baskets; 4 occurs in 60 and 6 in 61. Pair (8, 9) occurs in two."""
    pairs = [(1, 2), (2, 3), (4, 5), (6, 7)] * 3 + [(8, 9)] * 2
    land_baskets(land, pairs + [[4]] * 57 + [[6]] * 58 + [[10]])
    families = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2)]
    assert values(good_families(spark, land.location)) == families + [
        (good_id, good_id, 1) for good_id in range(6, 11)
    ]


def test_min_support_is_three_for_pairs_and_five_for_itemsets(spark, land):
    land_baskets(
        land, [(1, 2, 10)] * 5 + [(1, 2), (1, 3), (1, 3), (1, 3), (2, 3), (2, 3), (4,)]
    )
    expected_pairs = [
        (1, 2, 6, 9, 8, 1.0),
        (1, 3, 3, 9, 5, 0.8),
        (1, 10, 5, 9, 5, 4 / 3),
        (2, 10, 5, 8, 5, 1.5),
    ]
    assert_same_rows(
        goods_bought_together(spark, land.location).collect(), expected_pairs
    )
    expected_itemsets = [
        ("1,10", 2, 5),
        ("1,2", 2, 6),
        ("1,2,10", 3, 5),
        ("2,10", 2, 5),
    ]
    assert values(frequent_good_sets(spark, land.location)) == expected_itemsets
