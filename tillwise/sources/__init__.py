"""Readers and writers for the invoice, segmentation and model tables."""

from tillwise.sources.tables import (
    EXPORT_ROWS_SCHEMA,
    INVOICE_LINES_SCHEMA,
    MODEL_SCORES_SCHEMA,
    SEGMENT_POINTS_SCHEMA,
    STOCK_ITEMS_SCHEMA,
    read_export_rows,
    read_invoice_lines,
    read_model_scores,
    read_segment_points,
    read_stock_items,
    read_table,
    read_transactions_csv,
    table_path,
    write_table,
)

__all__ = [
    "EXPORT_ROWS_SCHEMA",
    "INVOICE_LINES_SCHEMA",
    "MODEL_SCORES_SCHEMA",
    "SEGMENT_POINTS_SCHEMA",
    "STOCK_ITEMS_SCHEMA",
    "read_export_rows",
    "read_invoice_lines",
    "read_model_scores",
    "read_segment_points",
    "read_stock_items",
    "read_table",
    "read_transactions_csv",
    "table_path",
    "write_table",
]
