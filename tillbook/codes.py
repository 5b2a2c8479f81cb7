"""Codes written by the point-of-sale system and expected by downstream warehouse consumers."""

from decimal import Decimal

# Subclass of the totals record that closes a register (its Z report).
CLOSURE_SUBCLASS = "postotal"

# ID range of production stores; test stores fall outside it.
MIN_STORE_ID = 100
MAX_STORE_ID = 999

# The store that also supplies remote stores, and the default origin of a recall.
SUPPLYING_STORE = 101

# Ticket document types.
SALE = "sale"
CANCELLATION = "sale-cancel"
DEPOSIT = "deposit"

# Ticket invoice types: consumer receipt (boleta), tax invoice (factura) and dispatch guide.
RECEIPT = "TEL"
INVOICE = "ICAE"
GUIDE = "DGE"

# Payment modes: cash, and those excluded from payment totals.
CASH_MODE = 1
EXCLUDED_MODES = (40,)

# Payment mode used to report cash rounding.
ROUNDING_MODE = 0
ROUNDING_NAME = "REDONDEO"

# Dispatch guide types for store transfers, and the fallback store ID for an unknown address.
TRANSFER_PATENTS = (2, 6)
UNKNOWN_STORE = 0

# Initial value of the ledger state and fact row send flags, and the state that marks a closure as sent.
NOT_SENT = "0"
SENT = "1"

# VAT included in all prices.
VAT_RATE = Decimal("0.19")
