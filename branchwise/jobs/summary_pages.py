"""The summary tables as their readers see them: in the weekly messages, and on sheets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import format_amount
from branchwise.functions.dates import run_label
from branchwise.jobs import logistics, sales
from branchwise.operators.stacking import union_tables
from branchwise.operators.widths import compute_column_widths
from branchwise.operators.windows import with_global_window_measures, row_number
from branchwise.parallel import run_concurrently
from branchwise.plans.addresses import get_branch_codes
from branchwise.plans.aging import aging_sort_order
from branchwise.plans.orders.report import (
    order_aging,
    orders_by_customer,
    orders_by_taker,
)
from branchwise.plans.quotes.report import quote_aging, quote_summary
from branchwise.plans.returns.customer import rmas_by_year
from branchwise.plans.returns.supplier import returns_by_year
from branchwise.plans.transfers.report import transfers_in_transit, transfers_partial
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import BRANCH_COLUMN, Table, publish_report

TITLE = "Summary_pages"

_LOGISTICS_SUMMARIES = (
    transfers_in_transit,
    transfers_partial,
    rmas_by_year,
    returns_by_year,
)
_BRANCH_SUMMARIES = (quote_summary, orders_by_taker, orders_by_customer)
# How the names of the columns that hold money begin.
_AMOUNT_COLUMNS = ("open_value", "open_line_value_", "l_unit_price_")
_CELL_ORDER = ("section_no", "row_no", "column_no")


@dataclass(frozen=True)
class _Section:
    table_name: str
    rows: DataFrame
    order_by: list[Column | str]

    def cells(self) -> DataFrame:
        """One row per cell, numbered by row and column, with the text that is printed in it."""

        def cell(number: int, name: str) -> Column:
            text = (
                format_amount(name)
                if name.startswith(_AMOUNT_COLUMNS)
                else F.col(name).cast("string")
            )
            place = F.lit(number).alias("column_no"), F.lit(name).alias("column_name")
            return F.struct(*place, text.alias("cell_text"))

        row = F.array(
            *(cell(*column) for column in enumerate(self.rows.columns, start=1))
        )
        numbered = with_global_window_measures(
            self.rows, self.order_by, row_no=row_number()
        )
        return numbered.select("row_no", F.inline(row))


def weekly_summary_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the pages ``logistics`` and ``sales`` cell by cell, in reading order; return both.

    A mailer has only to lay the cells out: they are ordered, formatted and dated here.
    """
    movements = []
    for summary in _LOGISTICS_SUMMARIES:
        # Every partial transfer counts 1, which is not worth a column of the message.
        rows = summary(spark, data_dir, settings).drop("received_count")
        movements.append(_Section(summary.__name__, rows, rows.columns[:1]))
    agings = [
        _Section(
            aging.__name__, aging(spark, data_dir, settings), aging_sort_order(settings)
        )
        for aging in (order_aging, quote_aging)
    ]
    pages = {
        "logistics": _build_page(
            spark, movements, run_label(logistics.TITLE, settings.as_of)
        ),
        "sales": _build_page(spark, agings, run_label(sales.TITLE, settings.as_of)),
    }
    label = run_label(TITLE, settings.as_of)
    with publish_report(
        spark, output_dir, label, settings.file_format, job=TITLE
    ) as report:
        report.write(
            *(Table(name, cells, _CELL_ORDER) for name, cells in pages.items())
        )
    return union_tables({name: report.read(name) for name in pages}, "page")


def summary_column_widths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """The width that each column needs on every summary sheet, including sheets without rows.

    A logistics table is one sheet, under a null branch. A sales table is a sheet per branch.
    """
    one_sheet = spark.range(1).select(F.lit(None).cast("string").alias(BRANCH_COLUMN))
    per_branch = get_branch_codes(Extracts(spark, data_dir)["address_book"])

    def widths(rows: DataFrame, sheets: DataFrame) -> DataFrame:
        # A blank row takes no room, and gives even an empty sheet its headings.
        return compute_column_widths(
            rows.unionByName(sheets, allowMissingColumns=True), BRANCH_COLUMN
        )

    tables = {}
    for summary in _LOGISTICS_SUMMARIES:
        tables[summary.__name__] = widths(summary(spark, data_dir, settings), one_sheet)
    for summary in _BRANCH_SUMMARIES:
        tables[summary.__name__] = widths(summary(spark, data_dir), per_branch)
    return union_tables(tables, "table_name")


def _build_page(spark: SparkSession, sections: list[_Section], label: str) -> DataFrame:
    names = [section.table_name for section in sections]
    cells = union_tables(
        dict(zip(names, run_concurrently(spark, _Section.cells, sections))),
        "table_name",
    )
    section_no = F.array_position(F.lit(names), F.col("table_name")).cast("int")
    return cells.select(
        section_no.alias("section_no"), "*", F.lit(label).alias("run_label")
    )
