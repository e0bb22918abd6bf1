"""Job metrics reporting. Metrics are logged to the ``tastemill`` logger at INFO level."""

import logging
import sys
from collections.abc import Mapping, Sequence
from typing import Any

from tastemill.sources.folders import Location

logger = logging.getLogger("tastemill")


def report(subject: str, metrics: Mapping[str, Any]) -> None:
    """Log metrics on one line. Handlers can read the raw values from the log record's ``figures`` attribute."""
    line = ", ".join(f"{name}={_format_cell(value)}" for name, value in metrics.items())
    logger.info(
        "%s: %s", subject, line, extra={"subject": subject, "figures": dict(metrics)}
    )


def show(subject: str, text: str, output_file: Location) -> None:
    """Write ``text`` to ``output_file`` and log it, falling back to stderr if INFO logging is disabled."""
    output_file.write_text(f"{text}\n")
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s:\n%s", subject, text)
    else:
        print(f"{subject}:\n{text}", file=sys.stderr)


def format_text_table(
    records: Sequence[Mapping[str, Any]], columns: Sequence[str]
) -> str:
    """Format records as a table with a header row, left-aligning text and right-aligning numbers."""
    padded_columns = []
    for name in columns:
        cells = [name, *(_format_cell(record[name]) for record in records)]
        align = (
            str.ljust
            if any(isinstance(record[name], str) for record in records)
            else str.rjust
        )
        width = max(map(len, cells))
        padded_columns.append([align(cell, width) for cell in cells])
    return "\n".join("  ".join(row) for row in zip(*padded_columns))


def _format_cell(value: Any) -> str:
    if value is None:
        return "-"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
