"""Sources and sinks: Parquet tables, text lines, CSV, SQL views, typed records."""
from tabletrends.sources.folders import (
    checkpointed,
    ensure_checkpoint_dir,
    run_folder,
    shared_folder,
)
from tabletrends.sources.tables import read_table, table_path
from tabletrends.sources.text import read_lines, write_lines
from tabletrends.sources.typed import PERSON_SCHEMA, typed_table

__all__ = [
    "checkpointed",
    "ensure_checkpoint_dir",
    "run_folder",
    "shared_folder",
    "read_table",
    "table_path",
    "read_lines",
    "write_lines",
    "PERSON_SCHEMA",
    "typed_table",
]
