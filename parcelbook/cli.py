"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from parcelbook.catalog import CORE_TABLES, MARKETPLACES, OZON, STAGING_TABLES, WB
from parcelbook.history import goods as good_history
from parcelbook.history import orders as order_history
from parcelbook.jobs import catch_up, loads, maintenance, monthly, transfers
from parcelbook.learning import demand, recommendations, risk, seasons, segments
from parcelbook.operators.combine import inline_rows
from parcelbook.periods import HISTORY_START, Load
from parcelbook.quality import drift
from parcelbook.quality import loads as load_audits
from parcelbook.quality import sources as source_audits
from parcelbook.reports import baskets, customers, estimates, goods, sales, star
from parcelbook.session import build_session
from parcelbook.sources.columnar import CLICKHOUSE, ColumnarDatabase, clickhouse_client
from parcelbook.sources.database import Database
from parcelbook.sources.feeds import FEEDS, MARKINGS, POSITIONS
from parcelbook.sources.landing import Landing
from parcelbook.storage.table import RejectedRows
from parcelbook.storage.warehouse import NotStaged, Warehouse
from parcelbook.streaming.daily_totals import stream_daily_totals
from parcelbook.streaming.fact import stream_fact
from parcelbook.streaming.returns import stream_return_matches
from parcelbook.streaming.run import StreamRun
from parcelbook.streaming.staging import stream_feed, stream_headers, stream_marketplace
from parcelbook.streaming.stuck_orders import stream_stuck_alerts

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        source_audits.required_column_violations,
        source_audits.erp_feed_audit,
        source_audits.stale_erp_rows,
        source_audits.orphan_children,
        source_audits.order_total_mismatches,
        source_audits.source_column_profile,
        source_audits.late_change_report,
        source_audits.load_change_counts,
        load_audits.line_fate_reconciliation,
        load_audits.unknown_statuses,
        load_audits.sale_keys,
        load_audits.return_keys,
        load_audits.fact_key_collisions,
        load_audits.return_quantity_audit,
        load_audits.goods_missing_from_dimensions,
        load_audits.price_outliers,
        drift.quarantine_summary,
        drift.staging_gaps,
        drift.fact_rebuild_diff,
        order_history.order_status_history,
        order_history.status_transitions,
        order_history.open_order_backlog,
        good_history.position_changes,
        good_history.marking_changes,
        good_history.marking_history,
        good_history.month_end_stock,
        good_history.sales_cost_as_of,
        good_history.gross_margin,
        star.order_star_table,
        sales.monthly_net_sales,
        sales.sales_cube,
        sales.order_status_mix,
        sales.delivery_time_percentiles,
        sales.daily_sales_trend,
        goods.top_goods_per_month,
        goods.good_return_rates,
        goods.abc_goods,
        goods.stock_cover,
        goods.marketplace_price_gap,
        customers.customer_cohorts,
        customers.customer_value_scores,
        baskets.goods_bought_together,
        baskets.frequent_good_sets,
        baskets.good_families,
        estimates.approx_distinct_customers,
        estimates.approx_price_quantiles,
        estimates.approx_hot_keys,
        estimates.audit_sample,
        risk.return_risk,
        risk.cancellation_risk,
        demand.demand_forecast,
        demand.price_elasticity,
        seasons.season_imputation,
        segments.customer_segments,
        recommendations.good_recommendations,
    )
}

STREAMS: dict[str, Callable[[StreamRun, Commands], object]] = {
    "wb": lambda run, cli: stream_marketplace(run, WB, cli.warehouse),
    "ozon": lambda run, cli: stream_marketplace(run, OZON, cli.warehouse),
    "wb-headers": lambda run, _: stream_headers(run, WB),
    "ozon-headers": lambda run, _: stream_headers(run, OZON),
    "positions": lambda run, cli: stream_feed(
        run, POSITIONS, cli.args.warehouse and cli.warehouse
    ),
    "markings": lambda run, cli: stream_feed(
        run, MARKINGS, cli.args.warehouse and cli.warehouse
    ),
    "fact": lambda run, _: stream_fact(run),
    "daily-totals": lambda run, _: stream_daily_totals(run),
    "stuck-orders": lambda run, cli: stream_stuck_alerts(run, final=cli.args.final),
    "return-matches": lambda run, cli: stream_return_matches(run, final=cli.args.final),
}

_MARKETPLACES = {marketplace.name.lower(): marketplace for marketplace in MARKETPLACES}
_TABLES = {spec.name: spec for spec in (*STAGING_TABLES, *CORE_TABLES)}


def _month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m")


_OPTIONS: dict[str, dict] = {
    "marketplace": {"choices": _MARKETPLACES},
    "loads": {
        "choices": ["all", "erp", *_MARKETPLACES],
        "help": "all six, feeds and dimensions, or one staging",
    },
    "table": {"choices": _TABLES},
    "stream": {"choices": STREAMS},
    "report": {"choices": REPORTS},
    "first_month": {"type": _month, "help": "such as 2021-02"},
    "last_month": {
        "type": _month,
        "nargs": "?",
        "help": "inclusive; without it, up to now",
    },
    "endpoints": {"nargs": "+", "help": "the base URL of each ERP installation"},
    "--only": {"choices": _MARKETPLACES, "help": "load one marketplace"},
    "--cursor": {
        "type": datetime.fromisoformat,
        "help": "default: the monthly run's stored cursor",
    },
    "--load-time": {"type": datetime.fromisoformat, "help": "default: now, in UTC"},
    "--loaded-since": {
        "type": datetime.fromisoformat,
        "help": "only rows that loads have written since then",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail and write nothing instead of quarantining",
    },
    "--url": {
        "required": True,
        "help": "JDBC URL; PARCELBOOK_DB_USER and PARCELBOOK_DB_PASSWORD give the login",
    },
    "--namespace": {
        "nargs": "*",
        "default": (),
        "help": "the database or schema names before a table's",
    },
    "--connections": {"type": int, "default": 8},
    "--location": {
        "required": True,
        "help": "the stream's own folder, for its tables and progress",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--bytes-per-batch": {"help": "such as 500g"},
    "--final": {
        "action": "store_true",
        "help": "nothing more will land: settle the rows that still wait",
    },
    "--server": {
        "required": True,
        "help": "the URL of ClickHouse's HTTP interface; the login is as for --url",
    },
    "--exchange": {
        "required": True,
        "help": "a folder that the executors and the database both reach",
    },
    "--set": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("PARAMETER", "VALUE"),
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, the first rows are shown"
    },
}


def _subcommand(*options: str) -> Callable[[Callable], Callable]:
    """Register a ``Commands`` method as a subcommand that accepts the given arguments."""

    def decorator(method: Callable) -> Callable:
        method.options = options
        return method

    return decorator


class Commands:
    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.load_time = getattr(args, "load_time", None) or datetime.now(UTC).replace(
            tzinfo=None, microsecond=0
        )

    @property
    def landing(self) -> Landing:
        if not self.args.landing:
            raise SystemExit("this command needs --landing")
        return Landing(self.spark, self.args.landing)

    @property
    def warehouse(self) -> Warehouse:
        if not self.args.warehouse:
            raise SystemExit("this command needs --warehouse")
        return Warehouse(
            self.spark,
            self.args.warehouse,
            self.args.staging_layer,
            self.args.core_layer,
        )

    @property
    def load(self) -> Load:
        cursor = self.args.cursor or monthly.stored_cursor(self.warehouse)
        return Load(cursor, self.load_time, getattr(self.args, "strict", False))

    @property
    def login(self) -> dict[str, str]:
        env_vars = {"user": "PARCELBOOK_DB_USER", "password": "PARCELBOOK_DB_PASSWORD"}
        return {
            key: os.environ[name]
            for key, name in env_vars.items()
            if name in os.environ
        }

    @property
    def database(self) -> Database:
        return Database(
            self.spark,
            self.args.url,
            self.login,
            self.args.namespace,
            self.args.connections,
        )

    @_subcommand()
    def init(self) -> None:
        """create the missing tables and fill the status dictionary"""
        loads.initialise(self.warehouse, self.landing if self.args.landing else None)

    @_subcommand(
        "marketplace",
        "--url",
        "--namespace",
        "--connections",
        "--cursor",
        "--load-time",
    )
    def extract(self) -> None:
        """land a marketplace's orders since the cursor from its database"""
        marketplace = _MARKETPLACES[self.args.marketplace]
        transfers.extract_marketplace(
            self.database, self.landing, marketplace, self.load.cursor, self.load_time
        )

    @_subcommand("endpoints", "--load-time")
    def fetch(self) -> None:
        """land the ERP feeds' changes since the stored cursor"""
        urls = inline_rows(
            self.spark,
            {"name": "string", "base_url": "string"},
            [(u, u) for u in self.args.endpoints],
        )
        endpoints = dict.fromkeys(FEEDS, urls)
        if failures := transfers.fetch_feeds(
            endpoints, self.landing, self.warehouse, self.load_time
        ):
            raise SystemExit(
                f"{failures} requests failed; see failed_requests in the landing folder"
            )

    @_subcommand("--load-time", "--strict")
    def monthly(self) -> None:
        """run all six loads from the stored cursor, then advance it"""
        monthly.run_month(
            self.landing, self.warehouse, self.load_time, strict=self.args.strict
        )

    @_subcommand("marketplace", "--cursor", "--load-time", "--strict")
    def stage(self) -> None:
        """stage one marketplace"""
        loads.stage_marketplace(
            self.landing,
            self.warehouse,
            _MARKETPLACES[self.args.marketplace],
            self.load,
        )

    @_subcommand("--cursor", "--load-time", "--strict")
    def stage_erp(self) -> None:
        """stage the ERP responses fetched since the cursor"""
        loads.stage_feeds(
            self.landing, self.warehouse, self.load, fetched_since=self.load.cursor
        )

    @_subcommand("--cursor", "--load-time", "--strict")
    def dimensions(self) -> None:
        """load the product and stock dimensions from staging"""
        loads.load_dimensions(self.warehouse, self.load)

    @_subcommand("--only", "--cursor", "--load-time", "--strict")
    def fact(self) -> None:
        """load the fact from staging"""
        loads.load_fact(
            self.warehouse,
            self.load,
            [_MARKETPLACES[self.args.only]] if self.args.only else MARKETPLACES,
        )

    @_subcommand("loads", "first_month", "last_month")
    def catch_up(self) -> None:
        """make up for the monthly runs that were due in a range of months"""
        months = self.args.first_month, self.args.last_month or self.load_time
        if marketplace := _MARKETPLACES.get(self.args.loads):
            catch_up.catch_up_staging(
                self.landing, self.warehouse, marketplace, *months
            )
        else:
            job = (
                catch_up.catch_up_erp
                if self.args.loads == "erp"
                else catch_up.catch_up_warehouse
            )
            job(self.landing, self.warehouse, *months)

    @_subcommand("--load-time")
    def apply_status_edits(self) -> None:
        """write the landed status edits into the dictionary and retype the staged orders, however old"""
        maintenance.apply_status_edits(
            self.warehouse, self.landing.status_edits(), self.load_time
        )

    @_subcommand("marketplace", "first_month", "last_month", "--load-time")
    def backfill(self) -> None:
        """stage the orders of past months again"""
        marketplace = _MARKETPLACES[self.args.marketplace]
        months = (self.args.first_month, self.args.last_month)
        monthly.backfill(
            self.landing, self.warehouse, marketplace, self.load_time, *months
        )

    @_subcommand("--load-time")
    def repair_fact(self) -> None:
        """upsert the rows in which the fact differs from a full rebuild"""
        maintenance.repair_fact(
            self.landing, self.warehouse, Load(HISTORY_START, self.load_time)
        )

    @_subcommand("table")
    def compact(self) -> None:
        """rewrite a table in key order"""
        self.warehouse.table(_TABLES[self.args.table]).compact()

    @_subcommand("table")
    def superseded(self) -> None:
        """list the files and folders that a table no longer uses"""
        for path in self.warehouse.table(_TABLES[self.args.table]).superseded_paths():
            print(path)

    @_subcommand("table", "--output")
    def quarantine(self) -> None:
        """list the records that a table has rejected"""
        self._deliver(self.warehouse.table(_TABLES[self.args.table]).quarantined())

    @_subcommand("--url", "--namespace", "--connections", "--loaded-since")
    def publish(self) -> None:
        """upsert the fact and the dimensions into the reporting database"""
        transfers.publish_core(self.warehouse, self.database, self.args.loaded_since)

    @_subcommand("--server", "--exchange", "--namespace", "--loaded-since")
    def publish_dashboards(self) -> None:
        """upsert the fact and the dimensions into the dashboards' ClickHouse database"""
        client = clickhouse_client(self.args.server, self.login)
        database = ColumnarDatabase(
            CLICKHOUSE, client, self.args.exchange, self.args.namespace
        )
        transfers.publish_to_dashboards(
            self.warehouse, database, self.args.loaded_since
        )

    @_subcommand("stream", "--location", "--every", "--bytes-per-batch", "--final")
    def stream(self) -> None:
        """run a streaming job over the landing folder"""
        run = StreamRun(
            self.landing, self.args.location, self.args.every, self.args.bytes_per_batch
        )
        STREAMS[self.args.stream](run, self)

    @_subcommand("report", "--set", "--output")
    def report(self) -> None:
        """run an audit, report or model, on the warehouse if one is given and else on the landing folder"""
        report = REPORTS[self.args.report]
        parameters = inspect.signature(report).parameters
        type_hints = get_type_hints(report)
        if unknown := [name for name, _ in self.args.set if name not in parameters]:
            raise SystemExit(
                f"{self.args.report} has no parameter {unknown[0]}; it has {list(parameters)[2:]}"
            )
        parsers = {int: int, float: float, datetime: datetime.fromisoformat}
        kwargs = {
            name: parsers.get(type_hints[name], str)(text)
            for name, text in self.args.set
        }
        if "warehouse" in parameters and self.args.warehouse:
            kwargs["warehouse"] = self.warehouse
        source = (
            self.warehouse
            if "source" in parameters and self.args.warehouse
            else self.landing.location
        )
        self._deliver(report(self.spark, source, **kwargs))

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(truncate=60)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="parcelbook", description="An order warehouse for WB and Ozon sellers."
    )
    parser.add_argument("--landing", help="the folder of raw records")
    parser.add_argument("--warehouse", help="the folder of the warehouse")
    parser.add_argument("--staging-layer", default=Warehouse.staging_layer)
    parser.add_argument("--core-layer", default=Warehouse.core_layer)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subcommand = subcommands.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subcommand.set_defaults(command=method)
            for option in method.options:
                subcommand.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    try:
        args.command(Commands(build_session(), args))
    except (NotStaged, RejectedRows) as exc:
        raise SystemExit(str(exc)) from exc
