"""Synthetic extracts with nulls, ties, duplicates, boundary dates and deliberately malformed text.

Values come from small pools, so keys collide and repeat far more often than in real data. Only the
source system's constraints are enforced: a few non-null columns and a few unique keys.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql.types import StructField

from branchwise.sources.schemas import AMOUNT, SCHEMAS, TEXT, TIME
from tests.builders import ADDRESS_BOOK, days_ago

_TICK = timedelta(microseconds=1)
_TIMES = [
    *(
        days_ago(days) + offset * _TICK
        for days in (0, 1, 7, 31, 61, 91, 181)
        for offset in (0, 1)
    ),
    *(days_ago(days) for days in (-3, 0.25, 6.6, 8, 14, 121, 400, 2000)),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 27),
    datetime(2025, 6, 18),
]
_DATE_TEXTS = [
    *(f"{timestamp:%Y-%m-%d %H:%M:%S}" for timestamp in _TIMES),
    *(
        "2025-06-24",
        "2024-02-29",
        "2025-02-29",
        "2025-06-01 24:00:00",
        "2025-06-01 10:00:60",
    ),
    *(
        "",
        "TBD",
        "2025",
        " 2025-06-01",
        "2025-06-01\n",
        "2025-6-1",
        "2025-06-01T10:00:00",
    ),
    *("2025-06-01 10:00:00.5", "0000-01-01"),
]
_TEXTS = ["a", "A", "a ", "", " ", "NULL", "007", 'x,"y"\\', "two\r\nlines"]
_TEXTS += ["é", "e\N{COMBINING ACUTE ACCENT}", "🔧=1"]
_NAMES = [
    "Acme, Inc.",
    "ACME\N{NO-BREAK SPACE}inc",
    "acme in",
    "Äcme Ink",
    "x",
    "xyz",
    ". ,",
    "",
]
_AMOUNTS = [
    0,
    0,
    1,
    1,
    2,
    3,
    10,
    "0.5",
    "1.5",
    "2.5",
    "-0.5",
    "-4",
    "0.125",
    "0.0001",
    "1234567.5",
]
_FLAGS = ["Y", "Y", "N", "N", "N", "y", ""]
_LOCATIONS = [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 99]
_SUPPLIERS = [20, 20, 21, 22, 99]
_PARTS = [
    "P-1",
    "p-1 ",
    "P-2",
    "007",
    "7",
    "",
    " ",
    "é",
    "É",
    *(f"Q-{n}" for n in range(40)),
]

_VALUE_POOLS = {
    "order_no": range(1, 25),
    "order_number": range(1, 60),
    "line_no": range(1, 4),
    "line_number": range(1, 4),
    "line_count": range(10, 25),
    "customer_id": range(1, 9),
    "customer_name": _NAMES,
    "ship2_zip": ["1", "01", "1 ", ""],
    "item_id": ["A", "A", "a", "B", "C", "D", "", "🔧", "～"],
    "inv_mast_uid": range(1, 25),
    "inventory_return_hdr_uid": range(1, 40),
    "return_number": range(1, 20),
    "unvouched_document_no": [*map(str, range(1, 20)), "007", " 7", "7.0", "PO-7"],
    "row_status_flag": [702, 702, 702, 977, 974, 975, 976, 978],
    "transfer_no": range(1, 900),
    "carrier_id": [10, 10, 99],
    "supplier_part_no": _PARTS,
    "stockable": _FLAGS,
    "completed": _FLAGS,
    "rule_no": range(1, 30),
    "formula": ["mac_times", "flat", "cost_over", "other"],
    ("open_order_lines", "order_date"): _DATE_TEXTS,
    ("order_po_links", "po_no"): range(1, 200),
    ("item_locations", "item_id"): [
        "A",
        "a",
        "B",
        "",
        "🔧",
        "～",
        "E",
        "F",
        "QXA-W7730",
    ],
}

# Per table: number of rows to generate, non-null columns, and the unique key if any.
_TABLE_SPECS = {
    "quote_lines": (400, {"order_no", "line_no"}, ()),
    "open_order_lines": (400, {"order_no", "line_no"}, ()),
    "transfers": (900, {"transfer_no"}, ("transfer_no",)),
    "order_po_links": (120, {"order_number"}, ()),
    "rma_lines": (150, {"order_no", "line_no"}, ()),
    "return_headers": (
        60,
        {"inventory_return_hdr_uid", "return_number"},
        ("inventory_return_hdr_uid",),
    ),
    "return_lines": (300, {"inventory_return_hdr_uid", "line_number"}, ()),
    "unvouched_lines": (80, set(), ()),
    "item_locations": (
        300,
        {"inv_mast_uid", "item_id", "location_id"},
        ("inv_mast_uid", "location_id"),
    ),
    "item_suppliers": (70, {"inv_mast_uid", "supplier_id"}, ()),
    "price_rules": (14, {"rule_no", "formula", "amount"}, ("rule_no",)),
}

# A second location for an existing branch, two edge-case codes and a branch with no rows.
_EXTRA_BRANCHES = {6: "BRL", 7: "007", 8: "a/b =%", 9: "EMPTY"}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all extracts, skewed so that a third of the transfers share one lane."""
    rng = random.Random(seed)
    tables = {table: _rows(table, rng) for table in _TABLE_SPECS}
    for rule in tables["price_rules"][2:]:
        rule["supplier_id"] = None
    for hours, transfer in enumerate(tables["transfers"][::3]):
        transfer.update(from_location_id=1, to_location_id=2, carrier_id=10)
        if transfer["shipping_date"] and transfer["received_date"]:
            transfer["received_date"] = transfer["shipping_date"] + timedelta(
                hours=hours
            )
    extra_addresses = [
        {**ADDRESS_BOOK[0], "address_id": location, "branch_code": code}
        for location, code in _EXTRA_BRANCHES.items()
    ]
    return {**tables, "address_book": ADDRESS_BOOK + extra_addresses}


def _rows(table: str, rng: random.Random) -> list[dict]:
    num_rows, required_columns, unique_key = _TABLE_SPECS[table]

    def sample_value(field: StructField) -> object:
        is_null = field.name not in required_columns and rng.random() < 0.1
        return None if is_null else rng.choice(_get_value_pool(table, field))

    rows = [
        {field.name: sample_value(field) for field in SCHEMAS[table]}
        for _ in range(num_rows)
    ]
    if unique_key:
        return list(
            {tuple(row[name] for name in unique_key): row for row in rows}.values()
        )
    return rows + rng.choices(rows, k=num_rows // 5)


def _get_value_pool(table: str, field: StructField) -> list | range:
    name = field.name
    if pool := _VALUE_POOLS.get((table, name)) or _VALUE_POOLS.get(name):
        return pool
    if name.endswith(("location_id", "loc_id")):
        return _LOCATIONS
    if name.endswith("supplier_id"):
        return _SUPPLIERS
    if name.endswith("_flag"):
        return _FLAGS
    return {TEXT: _TEXTS, TIME: _TIMES, AMOUNT: _AMOUNTS}.get(
        field.dataType, [-120, 0, 5]
    )
