"""String identifiers used by downstream warehouse consumers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.clock import format_timestamp


def closure_id() -> Column:
    """Concatenate `closed` (`yyMMddHHmmss`), store and register with no separator."""
    timestamp = format_timestamp("closed", "{year}{month}{day}{hour}{minute}{second}")
    return F.concat(timestamp, _as_string("localid"), _as_string("pos"))


def ticket_code() -> Column:
    """Concatenate `opendate` (`MMddyyyyHHmmss`), ticket number, store and register with dots; null if any is null."""
    timestamp = format_timestamp(
        "opendate", "{month}{day}{century}{year}{hour}{minute}{second}"
    )
    return F.concat(
        timestamp,
        *(
            F.concat(F.lit("."), _as_string(name))
            for name in ("ticketnumber", "localid", "pos")
        )
    )


def line_code(ticket_code_col: str) -> Column:
    """Concatenate a `ticket_code` and the item with a dot; null if either is null."""
    return F.concat(ticket_code_col, F.lit("."), "item")


def _as_string(col_name: str) -> Column:
    return F.col(col_name).cast("string")
