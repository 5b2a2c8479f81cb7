"""Small hand-built source datasets. All stores, tickets and addresses are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any, Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillbook.parameters import RunParameters
from tillbook.sources.schemas import TIMESTAMP, SOURCE_TABLES

DAY = "2024-03-05"

# IDs of the three closures in `make_sample_source` that close on `DAY`.
MORNING = "2403051400001011"
EVENING = "2403052100001011"
NEW_STORE = "2403052000001021"

# Per closure: ID, row counts (ledger, header, detail, prices, tenders, deposits, guides, guide detail) and gross sales.
EXPECTED_INVENTORY = [
    (MORNING, 1, 1, 3, 3, 5, 1, 1, 2, 5192),
    (NEW_STORE, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    (EVENING, 1, 1, 1, 1, 2, 0, 0, 0, 1190),
]


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to `DAY` if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"{DAY} {text}")


def single_day_parameters(**parameters: Any) -> RunParameters:
    return RunParameters(
        first_day=parse_timestamp(DAY), last_day=parse_timestamp(DAY), **parameters
    )


def scan(
    item: str | None, quantity: float | None = 1, price: float = 1190, **others: Any
) -> dict[str, Any]:
    amount = Decimal(str(quantity or 0)) * Decimal(str(price))
    defaults = {
        "description": f"Item {item}",
        "signednationalamount": amount,
        "amount": amount,
        "measure": 1,
    }
    return {
        "item": item,
        "umsignedquantity": quantity,
        "unitamount": price,
        **defaults,
        **others,
    }


class SourceBuilder:
    """Builder for the rows of all source tables. Defaults to store 101 and register 1."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict[str, Any]]] = {
            name: [] for name in SOURCE_TABLES
        }
        self.add("measure_units", id=1, name="UNIT", decimals=0).add(
            "addresses", id=205, address="Main St 1"
        )
        for mode, name in {1: "CASH", 2: "CARD", 40: "EXCLUDED"}.items():
            self.add("paymentmodes", id=mode, name=name)

    def add(self, table: str, **row: Any) -> Self:
        self.rows[table].append(row)
        return self

    def closure(
        self,
        opened: str | None,
        closed: str | None,
        sequence_number: int | None,
        **others: Any,
    ) -> Self:
        defaults = {
            "localid": 101,
            "pos": 1,
            "znumber": 1,
            "subclass": "postotal",
            "received": closed or "23:00",
        }
        return self.add(
            "pos_totals",
            opened=opened,
            closed=closed,
            ticketsequencenumber=sequence_number,
            **defaults | others,
        )

    def ticket(
        self,
        number: int | None,
        timestamp: str | None,
        *scans: dict[str, Any],
        discounts: Iterable[tuple[str | None, float]] = (),
        payments: Iterable[tuple[int, str | None, float]] = (),
        localid: int = 101,
        pos: int = 1,
        **others: Any,
    ) -> Self:
        key = {
            "localid": localid,
            "pos": pos,
            "ticketnumber": number,
            "opendate": timestamp,
        }
        defaults = {
            "document": str(number),
            "documenttype": "sale",
            "invoicetype": "TEL",
            "rounded": 0,
        }
        for row in scans:
            self.add("ticketitems", **key, **row)
        for item, amount in discounts:
            self.add("discounts", **key, item=item, discountamount=amount)
        for mode, card, amount in payments:
            self.add(
                "payments", **key, paymentmode=mode, cardtypespdh4=card, amount=amount
            )
        return self.add(
            "tickets", **key, **{**defaults, "received": timestamp or "23:00", **others}
        )

    def deposit(
        self,
        number: int,
        timestamp: str,
        deposit_number: int,
        amount: float,
        **others: Any,
    ) -> Self:
        details = {
            "numerodeposito": deposit_number,
            "tipodeposito": "CASH",
            "montodeposito": amount,
        }
        return self.ticket(
            number,
            timestamp,
            documenttype="deposit",
            invoicetype=None,
            **details,
            **others,
        )

    def guide(
        self,
        number: int,
        timestamp: str,
        *scans: dict[str, Any],
        sheet: int = 9000,
        patent: int | None = 2,
        address: str | None = "MAIN ST 1",
        **others: Any,
    ) -> Self:
        key = {"pos": 1, "ticketnumber": number, "opendate": timestamp}
        self.add("sheets", **key, thenumber=sheet).add(
            "dispatchguide", **key, patent=patent, deliveryaddress=address
        )
        return self.ticket(number, timestamp, *scans, invoicetype="DGE", **others)

    def upload(self, uploadid: int, received: str = "22:00", **others: Any) -> Self:
        defaults = {
            "localid": "101",
            "pos": "1",
            "ticketnumber": "12",
            "opendate": f"{DAY} 10:00:00",
        }
        return self.add(
            "ticket_uploads", uploadid=uploadid, received=received, **defaults | others
        )

    def write(self, directory: Path) -> str:
        directory.mkdir(exist_ok=True)
        for name in SOURCE_TABLES:
            pq.write_table(self.table(name), directory / f"{name}.parquet")
        return str(directory)

    def table(self, name: str) -> pa.Table:
        return _to_arrow_table(SOURCE_TABLES[name], self.rows[name])


def make_sample_source() -> SourceBuilder:
    """Build a source with three closures that together cover every module, gate and ticket range boundary."""
    return (
        SourceBuilder()
        .closure("2024-03-04 08:00", "2024-03-04 21:00", 10)
        .closure("08:00", "14:00", 20, znumber=2)
        .closure("09:00", "12:00", 15, znumber=99, subclass="other")
        .closure("14:05", "21:00", 30, znumber=3)
        .closure("08:00", "20:00", 5, localid=102)
        .closure("08:00", "20:00", 5, localid=99)
        .ticket(
            11,
            "09:00",
            scan("A", 2),
            scan("B", 1, 500),
            discounts=[("A", 100), ("A", 88), ("B", 500)],
            payments=[(1, None, 2190)],
            rounded=-2,
        )
        .ticket(
            12,
            "10:00",
            scan("A"),
            scan("A", 1, 1000),
            discounts=[("A", 190)],
            payments=[(2, "VISA", 2000)],
            invoicetype="ICAE",
        )
        .ticket(
            13,
            "11:00",
            scan("A", -1),
            discounts=[("A", 50)],
            payments=[(1, None, -1140)],
            documenttype="sale-cancel",
        )
        .ticket(
            14,
            "11:30",
            scan("C", 1, 700),
            scan("C", -1, 700),
            payments=[(40, None, 300), (2, "VISA", 0)],
        )
        .deposit(15, "12:00", 7001, 50000)
        .guide(
            16,
            "12:30",
            scan("A", 3, amount=3570.9),
            scan("A"),
            scan("B", 1, 500),
            scan("B", -1, 500),
            scan("C", 2, 700),
            sheet=9001,
        )
        .ticket(20, "13:59", scan("A"), payments=[(1, "", 1190)])
        .guide(25, "16:00", scan("A"), sheet=9002, patent=6, address="NOWHERE")
        .guide(30, "20:59", scan("A"), sheet=9003, patent=1, address=None)
        .deposit(3, "10:00", 7002, 20000, localid=102)
    )


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Decimals become floats to keep expected values readable."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _to_arrow_table(schema: StructType, rows: Sequence[dict[str, Any]]) -> pa.Table:
    def convert(value: Any, data_type: Any) -> Any:
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            parse_timestamp(value)
            if isinstance(value, str) and data_type == TIMESTAMP
            else value
        )

    columns = {
        field.name: [convert(row.get(field.name), field.dataType) for row in rows]
        for field in schema
    }
    return pa.table(columns, to_arrow_schema(schema))
