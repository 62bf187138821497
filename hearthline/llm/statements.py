"""DuckDB reference SQL defining the expected results of three queries. Each reads views named after the tables."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

DEDUPLICATED_LINES_SQL = (_SQL_DIR / "deduplicated_lines.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_CLASSES_SQL = (_SQL_DIR / "near_duplicate_classes.sql").read_text(
    encoding="utf-8"
)
BENCHMARK_CONTAMINATION_SQL = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
