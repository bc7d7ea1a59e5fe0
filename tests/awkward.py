"""Synthetic source records drawn from small value pools so that ties, key collisions and nulls are common."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.records import ts, edit, header, line, marking, position, make_response

_TICK = timedelta(microseconds=1)

# Cursors, load times and other boundaries; the last falls in the DST gap of the test session's time zone.
_BOUNDARY_DATES = [
    "2020-01-01",
    "2021-01-01",
    "2021-02-01",
    "2021-06-01",
    "2021-07-01",
    "2021-10-03",
    "2022-01-01",
]
_BOUNDARY_DATES += ["2021-03-28 02:30:00"]

_STATUS_PAIRS = [("complete", "sold")] * 9 + [
    ("complete", "delivered"),
    ("cancel", "canceled"),
    ("new", "waiting"),
]
_STATUS_PAIRS += [
    ("delivered", "delivered"),
    ("cancelled", "cancelled"),
    ("complete", None),
    (None, None),
]
_STATUS_PAIRS += [("Complete", "sold "), ("complete", "defect")]
_OZON_STATUSES = ["delivered"] * 9 + [
    "cancelled",
    "on_hold",
    "Delivered",
    "sold",
    "",
    None,
]
_GOODS = [100] * 4 + [101, 101, 102, 102, 103, 104, 105, 9, -1, 2**62]

# The last two strings sort differently by code point and by UTF-16 code unit.
_CLAIM_NUMBERS = [None, "9", "10", "95", "", "Я", "📦", "￮"]

_STATUS_EDITS = [
    edit(4, 30, "on_hold", None, "OZON"),
    edit(1, 30, "new", "waiting", "WB"),
    edit(2, 29, "on_hold", "on_hold", "OZON"),
    edit(3, 31, "complete", "defect", None),
    edit(5, 17, "complete", None, "WB"),
    edit(-6, 4, "cancel", "canceled", "ozon"),
]


class _RecordGenerator:
    """Seeded generator of edge-case values and source records."""

    def __init__(self, seed: int, num_orders: int):
        self.rng = random.Random(seed)
        self.pick = self.rng.choice
        self.order_ids = [-(2**63), 2**63 - 1, *range(num_orders)]

        # Each posting is shared by several order headers from either marketplace.
        self.postings = [self.posting() for _ in range(num_orders // 2)]

    def or_null(self, value, null_rate=0.04):
        return None if self.rng.random() < null_rate else value

    def time(self) -> datetime:
        if self.rng.random() < 0.3:
            return ts(self.pick(_BOUNDARY_DATES)) + self.pick([-1, 0, 0, 1]) * _TICK
        return ts("2019-11-01") + timedelta(seconds=self.rng.uniform(0, 830 * 86400))

    def later(self, start: datetime) -> datetime:
        return (
            start
            + timedelta(days=self.pick([0, 0, 1, 7, 7, 30, 30, 70]))
            + self.pick([0, 0, 1]) * _TICK
        )

    def price(self) -> float | None:
        return self.or_null(
            self.pick(
                [10.1, 10.1, 20.2, 20.2, 30.3, 499978.59, 7.0, 0.0, -0.0, -5.5, 1e-60]
            )
        )

    def posting(self) -> dict:
        placed_at = self.time()
        return {
            "order_number": self.pick(["", "007", "7 ", "Я📦'\"", *"ABCDEFGHIJKLMNOP"]),
            "posting_number": self.pick(["", "1", "2"]),
            "from_d": placed_at,
            "to_d": self.or_null(
                self.pick([self.later(placed_at)] * 9 + [ts("1969-12-31 23:59:59.5")]),
                0.3,
            ),
            "customer_id": self.or_null(self.pick([-1, *range(1, 25)]), 0.1),
        }

    def header(self, id: int, posting: dict) -> dict:
        source_posting = self.pick([posting] * 9 + [self.pick(self.postings)])
        statuses = dict(
            zip(["wb_status", "wb_customer_status"], self.pick(_STATUS_PAIRS))
        )
        values = {
            name: self.or_null(value, 0.02) for name, value in source_posting.items()
        }
        return header(
            id,
            total_price=self.price(),
            ozon_status=self.pick(_OZON_STATUSES),
            **statuses,
            **values,
        )

    def line(self, id: int, order_id: int) -> dict:
        parent_id = self.or_null(
            self.pick([order_id] * 12 + [self.pick(self.order_ids), 999_999])
        )
        prices = {
            name: self.price() for name in ("total_price", "sale_price", "market_price")
        }
        quantity = self.or_null(self.pick([1, 1, 2, 5, 0, -1]))
        return line(
            id, parent_id, self.or_null(self.pick(_GOODS)), quantity=quantity, **prices
        )

    def claim(self, id: int, order_id: int) -> dict:
        values = {
            "return_id": self.pick(_CLAIM_NUMBERS),
            "market_price": self.or_null(self.pick([1.5, 2.5])),
        }
        return self.line(id, order_id) | values

    def captures(self, start: datetime, make_record, *args) -> list[dict]:
        """Generate snapshots of one record, including unchanged snapshots and exact duplicates."""
        rows, current = [], make_record(*args)
        for captured_at in sorted(
            {self.later(start) for _ in range(self.pick([1, 1, 2, 3, 4]))}
        ):
            current = self.pick([current, make_record(*args)])
            rows += [current | {"captured_at": captured_at}] * self.pick([1, 1, 1, 2])
        return rows

    def marketplace(self) -> tuple[list[dict], list[dict], list[dict]]:
        headers, lines, returns = [], [], []
        for id in self.order_ids:
            posting = self.pick(self.postings)
            headers += self.captures(posting["from_d"], self.header, id, posting)
            for _ in range(self.pick([0, 1, 3, 6, 9])):
                first_seen = posting["from_d"] - timedelta(
                    days=self.pick([0, 0, 0, 40])
                )
                lines += self.captures(first_seen, self.line, len(lines), id)
            for _ in range(self.pick([0, 1, 5])):
                returns += self.captures(
                    posting["from_d"], self.claim, len(returns), id
                )
        return headers, lines, returns

    def feed_time(self) -> str:
        time = self.time()
        return self.pick(
            [f"{time:%Y-%m-%d %H:%M:%S}", "{}-{}-{} {}:{}:{}".format(*time.timetuple())]
        )

    def position(self) -> dict:
        values = {
            "goodId": self.or_null(self.pick(_GOODS[:-3])),
            "count": self.pick([3, 7, 0, -2]),
        }
        return position(
            self.rng.randrange(30),
            totalPrice=self.price(),
            lastDate=self.feed_time(),
            **values,
        )

    def marking(self) -> dict:
        attrs = {
            self.pick(["country", "season", "color"]): self.pick(
                ["а", "а", "А ", "", "-1", None]
            )
        }
        code = self.pick(["007", "7", "-1"])
        return marking(
            self.pick(_GOODS[:-4]), typeCode=code, updatedDate=self.feed_time(), **attrs
        )

    def feed(self, make_element) -> list[dict]:
        bodies = [
            [make_element() for _ in range(self.rng.randrange(6))] for _ in range(60)
        ]
        bodies += [None, "", "null", "<html>", '{"rows": []}', '[{"id": 1']
        bodies += [[make_element(), None], [5, make_element(), {"id": 1}]]
        ids = self.rng.sample(range(1000), len(bodies))
        return [
            make_response(response_id, body, self.time(), self.time())
            for response_id, body in zip(ids, bodies)
        ]


def generate_edge_case_records(
    seed: int, num_orders: int = 150
) -> dict[str, list[dict]]:
    """Return randomly ordered rows for every source table, keyed by table name."""
    generator = _RecordGenerator(seed, num_orders)
    records = {"type_order_edit": list(_STATUS_EDITS)}
    records["wb_order"], records["wb_order_position"], _ = generator.marketplace()
    (
        records["ozon_order"],
        records["ozon_order_position"],
        records["ozon_order_return"],
    ) = generator.marketplace()
    records["erp_position_feed"], records["erp_marking_feed"] = generator.feed(
        generator.position
    ), generator.feed(generator.marking)
    for rows in records.values():
        generator.rng.shuffle(rows)
    return records
