"""Parameters that define the scope and business rules of a settlement run."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from enum import StrEnum
from typing import Any, Self

from tillbook import codes


class Module(StrEnum):
    """The five settlement modules, in gate evaluation order."""

    SALES = "VENTAS"
    PAYMENTS = "MEDIOS_PAGO"
    ROUNDING = "REDONDEOS"
    DEPOSITS = "DEPOSITOS"
    GUIDES = "GUIAS"


class Bounds(StrEnum):
    """Which endpoints are included in a closure's ticket number range."""

    INCLUSIVE = "inclusive"
    EXCLUSIVE = "exclusive"
    HALF_OPEN = "half_open"


@dataclass(frozen=True, kw_only=True)
class RunParameters:
    """Parameters for a load or report. Invalid values raise `ValueError` on construction, before any job starts.

    Attributes:
        modules: `Module` members or their codes, in any order.
        stores: Store ids; None means all.
        register: Register number within the stores; None means all.
        first_day: First closing day, as a date or `YYYYMMDD`; None means today.
        last_day: Last closing day, inclusive; None means today.
        vat_rate: VAT included in prices, as a fraction.
        half_open: Assign a boundary ticket only to the closure that it ends. By default it is assigned to both
            adjacent closures, and a boundary guide to neither.
        excluded_modes: Payment modes excluded from the payment totals.
        transfer_patents: Dispatch guide types whose address identifies a store.
    """

    modules: Iterable[Module | str] = tuple(Module)
    stores: Iterable[int] | None = None
    register: int | None = None
    first_day: date | str | int | None = None
    last_day: date | str | int | None = None
    vat_rate: Decimal | str | float = codes.VAT_RATE
    half_open: bool = False
    excluded_modes: tuple[int, ...] = codes.EXCLUDED_MODES
    transfer_patents: tuple[int, ...] = codes.TRANSFER_PATENTS

    def __post_init__(self) -> None:
        parsed = {
            "modules": _parse_modules(self.modules),
            "stores": None if self.stores is None else tuple(self.stores),
            "first_day": parse_day(self.first_day),
            "last_day": parse_day(self.last_day),
            "vat_rate": _parse_rate(self.vat_rate),
        }
        for name, value in parsed.items():
            object.__setattr__(self, name, value)
        if self.first_day > self.last_day:
            raise ValueError(
                f"first day {self.first_day} is after last day {self.last_day}"
            )

    @classmethod
    def all_days(cls, **kwargs: Any) -> Self:
        """Create parameters with an unbounded closing date range."""
        return cls(first_day=date.min, last_day=date.max, **kwargs)

    @property
    def closing_days(self) -> tuple[date, date]:
        return self.first_day, self.last_day

    @property
    def covers_everything(self) -> bool:
        return (self.first_day, self.last_day, self.stores, self.register) == (
            date.min,
            date.max,
            None,
            None,
        )

    @property
    def ticket_bounds(self) -> Bounds:
        return Bounds.HALF_OPEN if self.half_open else Bounds.INCLUSIVE

    @property
    def guide_bounds(self) -> Bounds:
        return Bounds.HALF_OPEN if self.half_open else Bounds.EXCLUSIVE


def parse_day(day: date | str | int | None) -> date:
    """Parse a date or `YYYYMMDD` value into a calendar date; None means today."""
    if day is None:
        return date.today()
    if isinstance(day, date):
        return day.date() if isinstance(day, datetime) else day
    if not re.fullmatch("[0-9]{8}", str(day)):
        raise ValueError(f"malformed day {day!r}: expected YYYYMMDD")
    try:
        return date.fromisoformat(str(day))
    except ValueError as error:
        raise ValueError(f"malformed day {day!r}: {error}") from None


def _parse_modules(names: Iterable[Module | str]) -> tuple[Module, ...]:
    selected = {names} if isinstance(names, str) else set(names)
    if unknown := selected - set(Module):
        raise ValueError(
            f"unknown modules {sorted(unknown)}: choose from {', '.join(Module)}"
        )
    if not selected:
        raise ValueError(f"no module chosen: choose from {', '.join(Module)}")
    return tuple(module for module in Module if module in selected)


def _parse_rate(rate: Decimal | str | float) -> Decimal:
    try:
        parsed = Decimal(str(rate))
    except InvalidOperation:
        raise ValueError(f"VAT rate {rate!r} is not a number") from None
    if not (parsed.is_finite() and 0 <= parsed < 1 and parsed == round(parsed, 6)):
        raise ValueError(
            f"VAT rate {rate!r} must be a fraction of at most six places, such as 0.19"
        )
    return parsed.normalize()
