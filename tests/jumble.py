"""Generate random synthetic source data with low-cardinality values to force ties, duplicates and near matches."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Any

from tests.sample import SourceBuilder

_STORES = [99, 100, 101, 101, 101, 102, 103, 999, 1000]
_TIMES = [
    "00:00",
    "00:00:00.000001",
    "09:00",
    "09:00:00.7",
    "10:00",
    "11:00:00.000001",
    "23:00",
    "23:59:59.999999",
]
_ITEMS = ["42", "0042", "7", "7", "a", "B", "ñ", "ﬁ", "𝄞", ""]
_AMOUNTS = [
    "0",
    "0.0005",
    "0.003",
    "1.0025",
    "-0.0015",
    "10",
    "10",
    "10",
    "-10",
    "119",
    "5000",
]
_ADDRESSES = {
    100: "Calle Ñandú 1",
    101: "Calle Ñandú 2",
    102: "Av. 3 ",
    103: "x",
    999: "Plaza",
    205: None,
}
_DAYS = 50
_NULL_FRACTION = 0.03


class _RandomSourceBuilder(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.source = SourceBuilder()

    def add(self, table: str, **row: Any) -> None:
        """Add zero, one or two copies of a row, randomly nulling fields in each copy."""
        for _ in range(self.choices([0, 1, 2], [1, 16, 3])[0]):
            fields = {
                name: value
                for name, value in row.items()
                if name == "received" or self.random() > _NULL_FRACTION
            }
            self.source.add(table, **fields)

    def moment(self, day: int) -> datetime:
        return datetime.fromisoformat(f"2024-01-25 {self.choice(_TIMES)}") + timedelta(
            day
        )

    def amount(self) -> Decimal:
        return Decimal(self.choice(_AMOUNTS))

    def closure(self, register: dict[str, int], day: int) -> None:
        closed_at = self.moment(day)
        if self.random() < 0.2:
            closure_id = (
                f"{closed_at:%y%m%d%H%M%S}{register['localid']}{register['pos']}"
            )
            self.add(
                "closure_ledger",
                id=closure_id,
                closed=closed_at - timedelta(self.choice([0, 0, 0, 1, 400])),
            )
        self.add(
            "pos_totals",
            **register,
            opened=self.moment(
                day - self.choices([0, 1, -1, 40, 9000], [30, 4, 1, 1, 1])[0]
            ),
            closed=closed_at,
            ticketsequencenumber=day * 6 + self.choice([3, 6, 6, 6, -50]),
            znumber=day,
            subclass=self.choices(["postotal", "postotal ", "reading"], [12, 1, 1])[0],
            received=self.moment(day + 1),
        )

    def ticket(self, register: dict[str, int], day: int) -> None:
        key = {
            **register,
            "ticketnumber": day * 6 + self.randint(0, 6),
            "opendate": self.moment(day),
        }
        attributes = {
            "document": str(self.randrange(400)),
            "documenttype": self.choices(
                ["sale", "sale-cancel", "deposit", "Sale"], [12, 3, 4, 1]
            )[0],
            "invoicetype": self.choices(["TEL", "ICAE", "DGE", "tel"], [8, 3, 6, 1])[0],
            "rounded": self.choice([-3, 0, 3]),
            "numerodeposito": day,
            "tipodeposito": "CASH",
            "montodeposito": self.amount(),
        }
        self.add(
            "tickets",
            **key,
            **attributes,
            received=self.moment(day + self.choice([0, 0, 1, 9])),
        )
        for item in self.choices(_ITEMS, k=self.randrange(5)):
            self.scan(key, item)
        for mode in self.choices([1, 1, 2, 3, 40, 77], k=self.randrange(4)):
            self.add(
                "payments",
                **key,
                paymentmode=mode,
                cardtypespdh4=self.choice(["", "V"]),
                amount=self.amount(),
            )
        if attributes["invoicetype"] == "DGE":
            address = (
                str(self.choice(list(_ADDRESSES.values()))).upper()
                + self.choices(["", " ", "Z"], [8, 1, 1])[0]
            )
            self.add("sheets", **key, thenumber=self.randrange(12))
            self.add(
                "dispatchguide",
                **key,
                patent=self.choice([1, 2, 6]),
                deliveryaddress=address,
            )
        while self.random() < 0.2:
            self.upload({**key, **attributes}, day)

    def scan(self, key: dict[str, Any], item: str) -> None:
        amounts = {
            name: self.amount()
            for name in (
                "umsignedquantity",
                "unitamount",
                "signednationalamount",
                "amount",
            )
        }
        description = self.choices(
            [item[-1:], item[-1:].upper() + " ", '",\n\\' + item], [8, 1, 1]
        )[0]
        self.add(
            "ticketitems",
            **key,
            **amounts,
            item=item,
            description=description,
            measure=self.choice([1, 1, 2, 3]),
        )
        if self.random() < 0.4:
            discount_ts = key["opendate"] + timedelta(seconds=self.choice([0, 0.4]))
            self.add(
                "discounts",
                **key | {"opendate": discount_ts},
                item=item,
                discountamount=self.amount(),
            )

    def upload(self, ticket: dict[str, Any], day: int) -> None:
        formats = self.choices(
            ["{}", " {} ", "0{}", "{}.0", ""], [40, 2, 1, 1, 1], k=len(ticket)
        )
        raw_fields = {
            name: fmt.format(value)
            for fmt, (name, value) in zip(formats, ticket.items())
        }
        self.source.add(
            "ticket_uploads",
            uploadid=self.getrandbits(62),
            **raw_fields,
            received=self.moment(day),
        )


def generate_random_source(seed: int) -> SourceBuilder:
    builder = _RandomSourceBuilder(seed)
    builder.source.add("measure_units", id=2).add("paymentmodes", id=3)
    builder.source.rows["addresses"] = [
        {"id": store, "address": address} for store, address in _ADDRESSES.items()
    ]
    for day in range(_DAYS):
        for store in _STORES:
            register = {"localid": store, "pos": builder.choice([1, 1, 1, 2])}
            builder.closure(register, day)
            for _ in range(builder.randrange(9)):
                builder.ticket(register, day)
    return builder.source
