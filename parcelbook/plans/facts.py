"""Build candidate rows for the order fact table from staged orders, lines and returns.

Candidates may have duplicate ids or missing required values. The fact table rejects incomplete rows and
keeps the highest-precedence row per id; ``deduplicate_facts`` does the same without writing. Each candidate
lists its source records in ``origin``, so rejected rows can be traced and fixed.

Staged rows may have a ``run`` column holding the load time of one of several runs, each with its own
staging snapshot. Rows are then joined only within a run, and its load time becomes their ``update_date``.
For sales they may instead have ``RUN_RANGE_COLUMNS``: the first and last monthly runs in which they were staged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelbook.catalog import (
    BLANK_KEY,
    FACT,
    FACT_VALUE_COLUMNS,
    MARKETPLACES,
    ORDER_TYPE,
    OZON,
    Marketplace,
    TableSpec,
)
from parcelbook.functions.keys import return_key, sale_key
from parcelbook.functions.time import timestamp_ntz_lit
from parcelbook.operators.combine import lookup, union_all
from parcelbook.operators.conform import (
    ORIGIN_COLUMN,
    filter_valid_rows,
    null_column_names,
)
from parcelbook.operators.latest import deduplicate_by_key, get_latest_by_key
from parcelbook.periods import Load
from parcelbook.plans.dimensions import RETURN_TYPE, UNLISTED_OZON_TYPE
from parcelbook.plans.staging import placed_since

RUN_COLUMN = "run"
RUN_RANGE_COLUMNS = ("first_run", "last_run")

_SALE_KEY = FACT.key_parts


def with_listed_type(
    headers: DataFrame, order_types: DataFrame, marketplace: Marketplace
) -> DataFrame:
    """Add ``listed_type``: the highest order type id that exactly matches the header's status, or null.

    WB status pairs match entries from any source; Ozon statuses match only Ozon entries. The lookup
    table is first reduced to one id per status, so the join cannot duplicate headers.
    """
    if marketplace is OZON:
        order_types = order_types.where(F.col("src") == OZON.name)
    status_columns = [
        F.col(lookup_col).alias(header_col)
        for lookup_col, header_col in marketplace.statuses.items()
    ]
    type_by_status = order_types.groupBy(*status_columns).agg(
        F.max("id").alias("listed_type")
    )
    return lookup(headers, type_by_status, list(marketplace.statuses.values()), "left")


def sale_type(marketplace: Marketplace) -> Column:
    """Return the type id for a header's sales, or null if its status excludes them from the fact table.

    WB keeps cancelled orders and drops unlisted statuses; Ozon does the opposite.
    """
    if marketplace is OZON:
        return F.when(
            F.col(OZON.seller_status) != OZON.cancelled,
            F.coalesce("listed_type", F.lit(UNLISTED_OZON_TYPE)),
        )
    return F.col("listed_type")


def build_sale_candidates(
    headers: DataFrame,
    lines: DataFrame,
    order_types: DataFrame,
    marketplace: Marketplace,
    load: Load,
    compute_keys: bool = True,
) -> DataFrame:
    """Build one candidate per priced line of each order in the load window with an eligible status.

    If ``compute_keys`` is false, ids are left blank for the fact table upsert to derive.
    """
    typed_headers = with_listed_type(headers, order_types, marketplace).withColumn(
        "type_id", sale_type(marketplace)
    )
    run_range = [
        name
        for name in RUN_RANGE_COLUMNS
        if name in lines.columns and RUN_COLUMN not in lines.columns
    ]
    header_run_range = [F.col(name).alias(f"header_{name}") for name in run_range]
    postings = _select_postings(
        typed_headers.where(F.col("type_id").isNotNull()),
        load,
        "type_id",
        *header_run_range,
    )
    sales = lookup(
        _select_priced_lines(lines, *run_range), postings, _order(lines)
    ).select("*", "posting.*")
    origin = _origin_struct(
        marketplace, F.col("order_id"), F.col("line_id"), F.lit(None)
    )
    key = sale_key(*_SALE_KEY) if compute_keys else F.lit(BLANK_KEY)
    return _to_fact_candidates(
        _assign_overlapping_runs(sales) if run_range else sales, key, origin
    )


def explode_monthly_runs(first_run: Column, last_run: Column) -> Column:
    """Generate one row with the load time of each monthly run from ``first_run`` to ``last_run``, inclusive."""
    return F.explode(
        F.sequence(first_run, last_run, F.expr("INTERVAL 1 MONTH")).cast(
            "array<timestamp_ntz>"
        )
    )


def _assign_overlapping_runs(sales: DataFrame) -> DataFrame:
    """Set ``update_date`` on each pair of header and line states from the runs that contain both.

    Each run overwrites the previous run's row, so a complete pair only needs the last run. An incomplete
    pair gets one row per run, because every run rejects it again.
    """
    first_run = F.greatest("first_run", "header_first_run")
    last_run = F.least("last_run", "header_last_run")
    is_complete = null_column_names([*_SALE_KEY, *FACT.required]).isNull()
    return sales.where(first_run <= last_run).withColumn(
        "update_date",
        explode_monthly_runs(
            F.when(is_complete, last_run).otherwise(first_run), last_run
        ),
    )


def build_return_candidates(
    headers: DataFrame, lines: DataFrame, returns: DataFrame, load: Load
) -> DataFrame:
    """Build return candidates grouped by posting, returned product, return market price and line price.

    A group's quantity counts (return record, line) pairs, not returned units. Its key includes its highest
    claim number, and its origin is its first pair. Both sides are pre-aggregated before the join, so the
    pairs are counted by multiplication and never materialized.

    Every group that the fact table would reject is included. Among valid groups that differ only in line
    price and must share an id, only the highest-priced is returned, as the fact table would keep that one.
    """
    postings = _select_postings(headers, load)
    order_product_keys = [*_order(lines), "position_id"]
    returns = returns.withColumnRenamed("good_id", "position_id")
    claims = returns.groupBy(*order_product_keys, "market_price").agg(
        F.count("*").alias("records"),
        F.max("return_id").alias("return_id"),
        F.min("id").alias("record_id"),
    )
    returned_products = lookup(
        returns.select(order_product_keys).distinct(), postings, _order(lines)
    )

    # Both uses of ``prices`` share one shuffle, provided they need the same rows and columns. No key is
    # null after the join; fillna marks them non-nullable so Spark does not add null filters to just one use.
    prices = (
        lookup(_select_priced_lines(lines), returned_products, order_product_keys)
        .fillna(0, order_product_keys)
        .withColumn("sale", F.struct("posting.*", "position_id", "price", "sale_price"))
        .groupBy(*_order(lines), "sale")
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("line_id"))
    )
    claims = _replicate_ambiguous_claims(lookup(claims, postings, _order(lines)))
    return_groups = (
        claims.join(
            _flag_highest_price(prices).select("*", "sale.position_id"),
            [*order_product_keys, "highest"],
        )
        .groupBy("sale", "market_price")
        .agg(
            F.expr("try_cast(sum(records * lines) AS int) AS quantity"),
            F.max("return_id").alias("return_id"),
            F.min(F.struct("order_id", "line_id", "record_id")).alias("pair"),
        )
        .select("*", "sale.*", F.lit(RETURN_TYPE).alias("type_id"))
    )
    origin = _origin_struct(
        OZON, F.col("pair.order_id"), F.col("pair.line_id"), F.col("pair.record_id")
    )
    return _to_fact_candidates(
        return_groups, return_key(*_SALE_KEY, "return_id"), origin
    )


def _replicate_ambiguous_claims(claims: DataFrame) -> DataFrame:
    """Tag every claim to join to the ``highest`` prices, and replicate ambiguous claims for the other prices.

    A claim is ambiguous if any group with its posting, product and market price could be rejected. These are
    matched by hash; a collision only adds valid groups that deduplication later removes.
    """
    claims = claims.withColumn(
        "claimed", F.xxhash64("posting", "position_id", "market_price")
    )
    ambiguous_keys = (
        claims.where("market_price IS NULL OR return_id IS NULL")
        .select("claimed")
        .distinct()
    )
    flagged_claims = lookup(
        claims,
        ambiguous_keys.withColumn("meets", F.lit([True, False])),
        ["claimed"],
        "left",
    )
    return flagged_claims.withColumn(
        "highest", F.explode(F.coalesce("meets", F.lit([True])))
    )


def _flag_highest_price(prices: DataFrame) -> DataFrame:
    """Add a ``highest`` flag marking the highest price in each equivalence class.

    A class contains a product's prices that occur on the same set of headers, of any size. They join to the
    same claims, so their groups get the same ids. The set is identified by its id bounds and a 128-bit hash.
    """
    hashes = [f"bit_xor(xxhash64({seed}, order_id))" for seed in (1, 2)]
    header_fingerprint = f"count_if(lines > 0 AND line_id IS NOT NULL), min(order_id), max(order_id), {', '.join(hashes)}"
    price_classes = prices.groupBy("sale").agg(
        F.expr(
            f"struct(sale.update_date, sale.position_id, {header_fingerprint}) AS class"
        )
    )
    highest_prices = deduplicate_by_key(price_classes, ["class"], ["sale"]).select(
        "sale", F.lit(True).alias("highest")
    )
    return lookup(prices, highest_prices, ["sale"], "left").fillna(False, ["highest"])


def build_fact_candidates(
    read_table: Callable[[TableSpec], DataFrame],
    load: Load,
    marketplaces: Sequence[Marketplace] = MARKETPLACES,
    *,
    sales: bool = True,
    returns: bool = True,
    keyed_sales: bool = True,
) -> DataFrame:
    """Build the marketplaces' fact candidates from the staging and lookup tables provided by ``read_table``."""
    order_types = read_table(ORDER_TYPE) if sales else None
    candidate_dfs = []
    for marketplace in marketplaces:
        headers = read_table(marketplace.orders)
        lines = read_table(marketplace.lines)
        if sales:
            candidate_dfs.append(
                build_sale_candidates(
                    headers, lines, order_types, marketplace, load, keyed_sales
                )
            )
        if returns and marketplace.returns:
            candidate_dfs.append(
                build_return_candidates(
                    headers, lines, read_table(marketplace.returns), load
                )
            )
    return union_all(candidate_dfs)


def build_fact_scope(
    read_table: Callable[[TableSpec], DataFrame],
    marketplaces: Sequence[Marketplace] = MARKETPLACES,
) -> DataFrame:
    """Return the postings and order dates that candidates can have, reading only the headers."""
    columns = "order_number", "posting_number", "from_d AS order_date"
    return union_all(
        read_table(marketplace.orders).selectExpr(*columns)
        for marketplace in marketplaces
    )


def deduplicate_facts(candidates: DataFrame) -> DataFrame:
    """Keep the highest-precedence valid candidate per id. Quantities are never summed."""
    return get_latest_by_key(
        filter_valid_rows(candidates, FACT), FACT.key, FACT.precedence
    )


def deduplicate_sales(candidates: DataFrame) -> DataFrame:
    """Like ``deduplicate_facts`` for sales only, but group by the natural key columns instead of their MD5.

    Reports that do not select ids then never compute them. A cheap leading hash keeps the sort fast.
    """
    valid_df = candidates.dropna(subset=[*_SALE_KEY, *FACT.required]).withColumn(
        "_hash", F.xxhash64(*_SALE_KEY)
    )
    return deduplicate_by_key(
        valid_df, ["_hash", *_SALE_KEY], list(FACT_VALUE_COLUMNS)
    ).drop("_hash", ORIGIN_COLUMN)


def _order(df: DataFrame) -> list[str]:
    """Return the keys that join a line or return to its order header."""
    return ["order_id", RUN_COLUMN] if RUN_COLUMN in df.columns else ["order_id"]


def _select_postings(
    headers: DataFrame, load: Load, *extra_columns: Column | str
) -> DataFrame:
    """Select the headers in the load window, packing their fact columns into a ``posting`` struct."""
    date_columns = F.col("from_d").alias("order_date"), F.col("to_d").alias("end_date")
    update_date = (
        F.col(RUN_COLUMN)
        if RUN_COLUMN in headers.columns
        else timestamp_ntz_lit(load.load_time)
    )
    posting = F.struct(
        "order_number",
        "posting_number",
        *date_columns,
        "customer_id",
        update_date.alias("update_date"),
    )
    headers_in_window = headers.where(placed_since(load.cursor)).withColumnRenamed(
        "id", "order_id"
    )
    return headers_in_window.select(
        *_order(headers), posting.alias("posting"), *extra_columns
    )


def _select_priced_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    renamed_columns = "id AS line_id", "good_id AS position_id", "total_price AS price"
    passthrough_columns = "sale_price", "market_price", "quantity", *extra_columns
    return lines.where("total_price > 0").selectExpr(
        *_order(lines), *renamed_columns, *passthrough_columns
    )


def _origin_struct(
    marketplace: Marketplace, order_id: Column, line_id: Column, record_id: Column
) -> Column:
    ids = (
        order_id.alias("order_id"),
        line_id.alias("line_id"),
        record_id.cast("bigint").alias("return_record_id"),
    )
    return F.struct(F.lit(marketplace.name).alias("marketplace"), *ids)


def _to_fact_candidates(df: DataFrame, key: Column, origin: Column) -> DataFrame:
    return df.withColumns({"id": key, ORIGIN_COLUMN: origin}).selectExpr(
        *FACT.columns, ORIGIN_COLUMN
    )
