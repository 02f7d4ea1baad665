"""Release lookups read from saved web pages (build lists and support calendar).

The pages are a fixed-size lookup, independent of fleet size, so their
derived tables are safe to broadcast.  HTML is parsed with the standard
library parser inside `mapInPandas`, one page per call.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.functions.reuse import per_input

# Ship this module's parser to Python workers by value, so executors need
# only the standard library and pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_SCHEMA = "page_id bigint, table_idx int, row_idx int, cells array<string>"


class _TableRows(HTMLParser):
    """Collects the text of every table row's th/td cells, in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[int, int, list[str]]] = []
        self._table = -1
        self._depth = 0
        self._row: list[str] | None = None
        self._row_idx = -1
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._depth += 1
            if self._depth == 1:
                self._table += 1
                self._row_idx = -1
        elif tag == "tr" and self._depth >= 1:
            self._close_row()
            self._row = []
        elif tag in ("td", "th") and self._row is not None:
            self._close_cell()
            self._cell = []

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table" and self._depth:
            self._close_row()
            self._depth -= 1

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self._row_idx += 1
            self.rows.append((self._table, self._row_idx, self._row))
        self._row = None

    def close(self):
        super().close()
        self._close_row()


def _page_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            if html is None:
                continue
            parser = _TableRows()
            parser.feed(html)
            parser.close()
            out.extend((page_id, t, r, cells) for t, r, cells in parser.rows)
        yield pd.DataFrame(out, columns=["page_id", "table_idx", "row_idx", "cells"])


def html_table_cells(release_pages: DataFrame) -> DataFrame:
    """One row per page, table and row with the row's cell texts (0-based indexes)."""
    return release_pages.select("page_id", "html").mapInPandas(_page_rows, CELLS_SCHEMA)


def _page(release_pages: DataFrame, suffix: str) -> DataFrame:
    return release_pages.filter(F.col("url").endswith(suffix))


@per_input
def latest_builds(release_pages: DataFrame) -> DataFrame:
    """Latest build of each major version: first data row of every build table."""
    cells = html_table_cells(_page(release_pages, "/builds"))
    first = (cells.filter((F.col("table_idx") > 0) & (F.col("row_idx") == 1))
             .select("table_idx", F.trim(F.try_element_at("cells", F.lit(1))).alias("v")))
    dots = F.length("v") - F.length(F.replace("v", F.lit("."), F.lit("")))
    version = F.when(dots < 3, F.concat("v", F.lit(".0"))).otherwise(F.col("v"))
    return (first.filter(F.col("v").isNotNull())
            .select("table_idx", version.alias("version"))
            .withColumn("major", F.substring_index("version", ".", 1))
            .groupBy("major").agg(F.max_by("version", "table_idx").alias("version")))


@per_input
def lifecycle_calendar(release_pages: DataFrame) -> DataFrame:
    """Release and support-end years per product version (third table of the page)."""
    cells = html_table_cells(_page(release_pages, "/products"))
    rows = cells.filter((F.col("table_idx") == 2) & (F.col("row_idx") >= 1))

    def cell(i: int):
        return F.trim(F.try_element_at("cells", F.lit(i + 1)))

    def year(i: int):
        return F.expr(f"try_cast(trim(try_element_at(cells, {i + 1})) as int)")

    return rows.select(cell(0).alias("version"), year(1).alias("release_year"),
                       year(2).alias("mainstream_end_year"), year(3).alias("extended_end_year"))
