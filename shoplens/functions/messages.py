"""Message keys for published window documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every window document is published under this scope name.
WINDOW_KEY_SCOPE = "ALL"


def window_message_key(window_start: Column) -> Column:
    """``ALL`` followed by the window start in epoch milliseconds, 8 bytes big-endian."""
    millis = F.lpad(F.hex(F.unix_millis(window_start)), 16, "0")
    return F.concat(F.encode(F.lit(WINDOW_KEY_SCOPE), "UTF-8"), F.unhex(millis))
