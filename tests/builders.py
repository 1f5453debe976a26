"""Builders for small test extracts. All names and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from branchwise.settings import DEFAULT_SETTINGS
from branchwise.sources.schemas import SCHEMAS

AS_OF = DEFAULT_SETTINGS.as_of
NORTH = 1
SOUTH = 2
DEPOT = 3
CLOSED_DEPOT = 4
WITHHELD_DEPOT = 5
CARRIER = 10
SUPPLIER = 20
OTHER_SUPPLIER = 21
EXCLUDED_SUPPLIER = 22
UNKNOWN = 99

ADDRESS_BOOK = [
    dict(zip(SCHEMAS["address_book"].names, row))
    for row in [
        (NORTH, "location", "North", "BRL", "NORTH", True, False),
        (SOUTH, "location", "South", "QWK", "SOUTH", False, False),
        (DEPOT, "location", "Depot", None, None, False, False),
        (CLOSED_DEPOT, "location", None, None, None, False, True),
        (WITHHELD_DEPOT, "location", "Depot", None, "NURROWEN", True, False),
        (CARRIER, "carrier", "Fast Freight", None, None, False, False),
        (SUPPLIER, "supplier", "Valves Ltd", None, None, False, False),
        (OTHER_SUPPLIER, "supplier", None, None, None, False, False),
        (EXCLUDED_SUPPLIER, "supplier", "Samples", None, None, False, True),
    ]
]

# Default column values, chosen to pass every report filter. Tests override them as needed.
_ROW_DEFAULTS = {
    "quote_lines": {
        "order_no": 1,
        "line_no": 1,
        "location_id": NORTH,
        "sales_location": "North",
        "order_date": datetime(2025, 6, 15),
        "customer_id": 1,
        "customer_name": "Acme",
        "created_by": "pat",
        "last_name": "Lee",
        "po_no": "PO-1",
        "job_name": "Roof",
        "item_id": "A",
        "open_value": 1,
    },
    "open_order_lines": {
        "order_no": 1,
        "line_no": 1,
        "location_id": NORTH,
        "sales_location": "North",
        "source_loc_id": NORTH,
        "order_date": "2025-06-15",
        "customer_id": 1,
        "customer_name": "Acme",
        "created_by": "pat",
        "salesrep": "Lee",
        "po_no": "PO-1",
        "job_name": "Roof",
        "item_id": "A",
        "qty_open": 1,
        "open_value": 1,
    },
    "transfers": {
        "transfer_no": 1,
        "from_location_id": NORTH,
        "to_location_id": SOUTH,
        "carrier_id": CARRIER,
        "transfer_date": datetime(2025, 6, 1),
        "shipped_flag": "Y",
        "complete_flag": "N",
        "delete_flag": "N",
    },
    "rma_lines": {
        "order_no": 1,
        "line_no": 1,
        "order_date": datetime(2025, 6, 15),
        "location_name": "North",
        "qty_open": 1,
    },
    "return_headers": {
        "inventory_return_hdr_uid": 1,
        "return_number": 7,
        "date_created": datetime(2025, 6, 15),
        "location_id": NORTH,
        "supplier_id": SUPPLIER,
        "row_status_flag": 702,
    },
    "return_lines": {
        "inventory_return_hdr_uid": 1,
        "line_number": 1,
        "inv_mast_uid": 1,
        "row_status_flag": 702,
    },
    "item_locations": {
        "inv_mast_uid": 1,
        "item_id": "A",
        "location_id": NORTH,
        "primary_supplier_id": SUPPLIER,
        "qty_on_hand": 1,
        "qty_allocated": 0,
        "qty_backordered": 0,
        "stockable": "N",
    },
    "item_suppliers": {
        "inv_mast_uid": 1,
        "supplier_id": SUPPLIER,
        "supplier_part_no": "P-1",
    },
}


def days_ago(days: float) -> datetime:
    return AS_OF - timedelta(days=days)


def build_extract(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an extract from partial rows, using defaults for unspecified columns."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    rows_with_defaults = [{**_ROW_DEFAULTS.get(table_name, {}), **row} for row in rows]
    for row in rows_with_defaults:
        for name, value in row.items():
            if pa.types.is_decimal(schema.field(name).type) and value is not None:
                row[name] = Decimal(str(value))
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_extracts(data_dir: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write all extracts. Unspecified tables are empty, except for the address book."""
    tables = {"address_book": ADDRESS_BOOK, **tables}
    for table_name in SCHEMAS:
        append_extract_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def append_extract_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> Path:
    """Atomically add a file to an extract, so a running stream never reads a partial write."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        rows if isinstance(rows, pa.Table) else build_extract(table_name, rows),
        temp_path,
    )
    return temp_path.rename(path)
