"""Required schemas for the source system extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = StringType()
TIME = TimestampNTZType()
# Precision 18 lets the product of two amounts fit in a decimal without rounding.
AMOUNT = DecimalType(18, 4)


class SchemaError(ValueError):
    """Raised when a required extract column is missing or has the wrong type."""


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "quote_lines": _table(
        location_id=ID,
        sales_location=TEXT,
        source_loc_id=ID,
        source_location=TEXT,
        order_date=TIME,
        date_booked=TIME,
        requested_date=TIME,
        customer_id=ID,
        customer_name=TEXT,
        order_no=ID,
        po_no=TEXT,
        job_name=TEXT,
        will_call=FLAG,
        front_counter=FLAG,
        carrier_name=TEXT,
        ship_to_id=ID,
        ship_to_name=TEXT,
        ship2_add1=TEXT,
        ship2_city=TEXT,
        ship2_state=TEXT,
        ship2_zip=TEXT,
        ship2_country=TEXT,
        created_by=TEXT,
        line_no=INT,
        item_id=TEXT,
        part_number=TEXT,
        item_desc=TEXT,
        extended_desc=TEXT,
        unit_cost=AMOUNT,
        unit_price=AMOUNT,
        extended_price=AMOUNT,
        unit_quantity=AMOUNT,
        qty_ordered=AMOUNT,
        approved=FLAG,
        cancel_flag=FLAG,
        completed=FLAG,
        projected_order=FLAG,
        disposition=TEXT,
        qty_allocated=AMOUNT,
        supplier_id=ID,
        supplier_name=TEXT,
        salesrep_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        validation_status=TEXT,
        rma_flag=FLAG,
        order_type=TEXT,
        order_source=TEXT,
        lot_bill=FLAG,
        line_count=LongType(),
        total_price=AMOUNT,
        open_value=AMOUNT,
        total_estimated_cost=AMOUNT,
    ),
    "open_order_lines": _table(
        order_no=ID,
        line_no=INT,
        location_id=ID,
        sales_location=TEXT,
        source_loc_id=ID,
        order_date=TEXT,
        customer_id=ID,
        customer_name=TEXT,
        created_by=TEXT,
        salesrep=TEXT,
        po_no=TEXT,
        job_name=TEXT,
        item_id=TEXT,
        qty_open=AMOUNT,
        unit_price=AMOUNT,
        open_value=AMOUNT,
        date_last_modified=TIME,
    ),
    "transfers": _table(
        transfer_no=ID,
        from_location_id=ID,
        to_location_id=ID,
        carrier_id=ID,
        transfer_date=TIME,
        shipping_date=TIME,
        received_date=TIME,
        date_created=TIME,
        created_by=TEXT,
        shipped_flag=FLAG,
        approved=FLAG,
        complete_flag=FLAG,
        delete_flag=FLAG,
        transfer_tracking_no=TEXT,
    ),
    "order_po_links": _table(
        po_no=ID,
        order_number=ID,
        line_number=INT,
    ),
    "rma_lines": _table(
        order_no=ID,
        line_no=INT,
        item_id=TEXT,
        item_desc=TEXT,
        order_date=TIME,
        source_location_id=ID,
        location_id=ID,
        taker=TEXT,
        order_salesrep_last_name=TEXT,
        customer_id=ID,
        customer_name=TEXT,
        unit_size=AMOUNT,
        unit_of_measure=TEXT,
        qty_ordered=AMOUNT,
        qty_canceled=AMOUNT,
        unit_price=AMOUNT,
        open_line_value=AMOUNT,
        approved=FLAG,
        job_id=TEXT,
        qty_open=AMOUNT,
        location_name=TEXT,
        confirmed_receipt_type=TEXT,
    ),
    "return_headers": _table(
        inventory_return_hdr_uid=ID,
        return_number=ID,
        rma_number=TEXT,
        buyer_id=ID,
        date_created=TIME,
        location_id=ID,
        ship2_name=TEXT,
        supplier_id=ID,
        row_status_flag=INT,
    ),
    "return_lines": _table(
        inventory_return_hdr_uid=ID,
        line_number=INT,
        inv_mast_uid=ID,
        item_id=TEXT,
        supplier_part_number=TEXT,
        extended_price=AMOUNT,
        unit_price=AMOUNT,
        unit_quantity=AMOUNT,
        qty_picked=AMOUNT,
        qty_returned=AMOUNT,
        qty_to_return=AMOUNT,
        qty_vouched=AMOUNT,
        row_status_flag=INT,
    ),
    "unvouched_lines": _table(
        unvouched_document_no=TEXT,
        line_number=INT,
        extended_cost_home=AMOUNT,
    ),
    "item_locations": _table(
        inv_mast_uid=ID,
        item_id=TEXT,
        item_desc=TEXT,
        location_id=ID,
        primary_supplier_id=ID,
        qty_on_hand=AMOUNT,
        qty_allocated=AMOUNT,
        qty_backordered=AMOUNT,
        standard_cost=AMOUNT,
        moving_average_cost=AMOUNT,
        stockable=FLAG,
    ),
    "item_suppliers": _table(
        inv_mast_uid=ID,
        supplier_id=ID,
        supplier_part_no=TEXT,
    ),
    "address_book": _table(
        address_id=ID,
        address_kind=TEXT,
        address_name=TEXT,
        branch_code=TEXT,
        site_name=TEXT,
        sellable=BooleanType(),
        stock_excluded=BooleanType(),
    ),
    "price_rules": _table(
        rule_no=ID,
        supplier_part_no=TEXT,
        supplier_id=ID,
        formula=TEXT,
        amount=AMOUNT,
    ),
}

# Depending on how they were exported, these columns arrive as timestamps or as strings.
_TIMESTAMP_OR_STRING_COLUMNS = {
    ("quote_lines", "order_date"),
    ("open_order_lines", "order_date"),
}


def project_schema(table: str, columns: Sequence[str]) -> StructType:
    """Return the table's schema projected to the given columns."""
    return StructType([SCHEMAS[table][name] for name in columns])


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise a single :class:`SchemaError` listing any mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        allowed_types = (
            (TIME, TEXT)
            if (table, field.name) in _TIMESTAMP_OR_STRING_COLUMNS
            else (field.dataType,)
        )
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in allowed_types:
            expected = " or ".join(dtype.simpleString() for dtype in allowed_types)
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
