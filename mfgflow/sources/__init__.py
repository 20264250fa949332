"""Where tables are declared, read and saved."""

from mfgflow.sources.schema import SCHEMAS
from mfgflow.sources.tables import read_table, run_dir, shared_dir, table_path

__all__ = ["SCHEMAS", "read_table", "run_dir", "shared_dir", "table_path"]
