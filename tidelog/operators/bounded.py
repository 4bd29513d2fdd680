"""Guards for small, bounded inputs: registries and dimension tables.

A side is broadcast, or pulled to the driver, only after a check that it is
below a stated row bound; above the bound the caller falls back to a plain
shuffle join, or the job stops with a clear error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Registries such as logger runs or worlds stay far below this many rows.
DEFAULT_BROADCAST_ROWS = 200_000


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def collect_bounded(df: DataFrame, max_rows: int) -> list:
    """Collect a small result to the driver, refusing anything above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, found more")
    return rows
