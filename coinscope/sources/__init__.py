"""Reading raw inputs: Parquet tables, price-file trees and interest-export trees."""

from coinscope.sources.tables import (
    TABLE_SCHEMAS,
    empty_table,
    read_price_paths,
    read_table,
    table_path,
)

__all__ = ["TABLE_SCHEMAS", "empty_table", "read_price_paths", "read_table", "table_path"]
