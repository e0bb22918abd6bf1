"""Date expressions for the models. Days and time bins are relative to a fixed epoch, never to the run date."""

EPOCH = "DATE'1999-01-01'"
BIN_DAYS = 30


def day_number(date: str) -> str:
    """Return the number of days since the epoch, negative for earlier dates."""
    return f"datediff({date}, {EPOCH})"


def time_bin(date: str, bin_days: int = BIN_DAYS) -> str:
    """Return the index of the time bin that contains a date."""
    return f"CAST(floor({day_number(date)} / {bin_days}) AS INT)"


def bin_start(bin_index: str, bin_days: int = BIN_DAYS) -> str:
    """Return the start date of a time bin."""
    return f"date_add({EPOCH}, {bin_index} * {bin_days})"
