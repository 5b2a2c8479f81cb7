"""The column sets that identify registers, tickets and closures.

Keys for joins and groupings start with their most distinctive column, because a sort compares a prefix of
the first column before it looks at the row.
"""

REGISTER = ["localid", "pos"]
REGISTER_DAY = [*REGISTER, "day"]

TICKET = ["opendate", "ticketnumber", *REGISTER]

# The same four columns in the order in which results show them.
TICKET_COLUMNS = [*REGISTER, "ticketnumber", "opendate"]

# Printed sheets and delivery records name their ticket without its store.
STORELESS_TICKET = ["opendate", "ticketnumber", "pos"]

# A discount is stamped slightly after its ticket, so the two are matched to the whole second.
TICKET_SECOND = ["second", "ticketnumber", *REGISTER]
DISCOUNTED_ITEM = [*TICKET_SECOND, "item"]

# Closures can share an id, so it takes all eight columns, nulls equal, to tell them apart.
CLOSURE = [
    "id",
    *REGISTER,
    "opened",
    "closed",
    "ticketnumberopened",
    "ticketnumberclosed",
    "z",
]

# Those of them that the ledger names differently.
LEDGER_COLUMN_MAPPING = {
    "ticketnumberopened": "ticketnumber_opened",
    "ticketnumberclosed": "ticketnumber_closed",
    "z": "znumber",
}
