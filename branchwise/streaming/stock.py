"""Streaming updates to the offer list from incoming stock rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise.operators.joins import join_skewed
from branchwise.operators.key_ranges import build_key_range_predicate
from branchwise.plans.stock.costs import build_cost_basis, filter_on_hand
from branchwise.plans.stock.offers import is_eligible, price_stock
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.schemas import SCHEMAS
from branchwise.sources.stored_tables import StoredTable
from branchwise.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    cached,
    run_stream,
    prepare_stream_folder,
)


def offer_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of :func:`stream_stock_offers`."""
    schema = (
        "item_id string, location_id bigint, supplier_part_no string, location_name string, "
        "qty_available decimal(20,4), highest_cost decimal(18,4), offer_price double"
    )
    return StoredTable(spark, f"{output_dir}/offers", schema, ["item_id"])


def stream_stock_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain priced offers for all stock ingested so far.

    A new row can raise its item's highest cost, so each micro-batch replaces all offers for the
    affected items and leaves the rest unchanged.
    """
    pricing_settings = (
        settings.excluded_items,
        settings.withheld_sites,
        settings.default_cost_share,
    )
    folder = prepare_stream_folder(spark, output_dir, "stock offers", *pricing_settings)
    extracts = Extracts(spark, data_dir)
    item_suppliers, addresses, rules = extracts.read(
        "item_suppliers", "address_book", "price_rules"
    )
    schema = SCHEMAS["item_locations"]
    stock_keys = sorted(schema.names, key=lambda column: column != "item_id")
    seen_stock = StoredTable(spark, f"{folder}/stock", schema, stock_keys)
    offers = offer_table(spark, folder)

    def reprice_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            changed_items = (
                seen_stock.append_new(batch_id, batch_df).select("item_id").distinct()
            )
        stock = join_skewed(
            seen_stock.read(near=changed_items), changed_items, ["item_id"], "left_semi"
        )
        with cached(stock):
            pruned_suppliers = item_suppliers.filter(
                build_key_range_predicate(stock, "inv_mast_uid")
            )
            cost_basis = build_cost_basis(stock, pruned_suppliers, addresses, settings)
            priced_stock = price_stock(cost_basis, addresses, rules, settings)
            offers.replace(
                batch_id, priced_stock.filter(is_eligible()), cleared=changed_items
            )

    stock_stream = filter_on_hand(
        extracts.stream("item_locations", pace.files_per_batch)
    )
    run_stream(stock_stream.writeStream.foreachBatch(reprice_batch), folder, pace)
    return offers.read()
