"""Declared schemas for all input and output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(38, 4)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or cannot be cast losslessly."""


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `columns`, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


REGISTER_KEY = schema(localid=LONG, pos=LONG)
TICKET_KEY = schema(REGISTER_KEY, ticketnumber=LONG, opendate=TIMESTAMP)
_TICKET_KEY_WITHOUT_STORE = schema(pos=LONG, ticketnumber=LONG, opendate=TIMESTAMP)

# Optional ingestion timestamp column, set by the central database.
ARRIVAL_TIME_COLUMN = "received"

# Payload columns sent by a register.
TOTALS_CONTENT = schema(
    REGISTER_KEY,
    opened=TIMESTAMP,
    closed=TIMESTAMP,
    ticketsequencenumber=LONG,
    znumber=LONG,
    subclass=STRING,
)
TICKET_CONTENT = schema(
    TICKET_KEY,
    document=STRING,
    documenttype=STRING,
    invoicetype=STRING,
    rounded=MONEY,
    numerodeposito=LONG,
    tipodeposito=STRING,
    montodeposito=MONEY,
)

# The ten tables of the point-of-sale database.
POS_TABLES = {
    "pos_totals": schema(TOTALS_CONTENT, received=TIMESTAMP),
    "tickets": schema(TICKET_CONTENT, received=TIMESTAMP),
    "ticketitems": schema(
        TICKET_KEY,
        item=STRING,
        description=STRING,
        umsignedquantity=MONEY,
        unitamount=MONEY,
        signednationalamount=MONEY,
        amount=MONEY,
        measure=LONG,
    ),
    "measure_units": schema(id=LONG, name=STRING, decimals=INT),
    "discounts": schema(TICKET_KEY, item=STRING, discountamount=MONEY),
    "payments": schema(
        TICKET_KEY, paymentmode=LONG, cardtypespdh4=STRING, amount=MONEY
    ),
    "paymentmodes": schema(id=LONG, name=STRING),
    "sheets": schema(_TICKET_KEY_WITHOUT_STORE, thenumber=LONG),
    "dispatchguide": schema(
        _TICKET_KEY_WITHOUT_STORE, patent=INT, deliveryaddress=STRING
    ),
    "addresses": schema(id=LONG, address=STRING),
}

# The POS tables, the ledger inherited from earlier loads, and the tickets that stores re-upload as text.
SOURCE_TABLES = {
    **POS_TABLES,
    "closure_ledger": schema(id=STRING, closed=TIMESTAMP),
    "ticket_uploads": schema(
        uploadid=LONG, **dict.fromkeys(TICKET_CONTENT.names, STRING), received=TIMESTAMP
    ),
}

_SESSION = schema(id=STRING, localid=LONG, pos=LONG, opened=TIMESTAMP, closed=TIMESTAMP)
CLOSURE_KEY = schema(_SESSION, ticketnumberopened=LONG, ticketnumberclosed=LONG, z=LONG)
SEND_FLAGS = {"sendstate": STRING, "sendresponse": STRING}

FACT_TABLES = {
    "sales_header": schema(
        CLOSURE_KEY,
        discountamountsale=MONEY,
        discountamountsalecancel=MONEY,
        grossamountboleta=MONEY,
        taxamountboleta=MONEY,
        netamountboleta=MONEY,
        grossamountfactura=MONEY,
        taxamountfactura=MONEY,
        netamountfactura=MONEY,
        grossamounttotal=MONEY,
        taxamounttotal=MONEY,
        netamounttotal=MONEY,
        **SEND_FLAGS,
    ),
    "sales_detail": schema(
        CLOSURE_KEY,
        item=STRING,
        description=STRING,
        invoicetype=STRING,
        umquantity=MONEY,
        discountamount=MONEY,
        grossamount=MONEY,
        taxamount=MONEY,
        netamount=MONEY,
        discounttaxamount=MONEY,
        discountnetamount=MONEY,
    ),
    "item_prices": schema(
        CLOSURE_KEY,
        item=STRING,
        description=STRING,
        idmeasure=LONG,
        descripcion=STRING,
        decimals=INT,
        unitamount=MONEY,
        netunitamount=MONEY,
        taxunitamount=MONEY,
        discountamount=MONEY,
    ),
    "tenders": schema(
        CLOSURE_KEY,
        paymentid=LONG,
        name=STRING,
        cardtype=STRING,
        invoicetype=STRING,
        grossamount=MONEY,
        taxamount=MONEY,
        netamount=MONEY,
        **SEND_FLAGS,
    ),
    "deposits": schema(
        CLOSURE_KEY, folio=LONG, type=STRING, amount=MONEY, **SEND_FLAGS
    ),
    "guide_header": schema(
        CLOSURE_KEY,
        documentnumber=LONG,
        date=DATE,
        hour=STRING,
        patent=INT,
        localiddestino=LONG,
        **SEND_FLAGS,
    ),
    "guide_detail": schema(
        CLOSURE_KEY,
        documentnumber=LONG,
        item=STRING,
        quantity=MONEY,
        amount=LONG,
        netamount=MONEY,
        taxamount=MONEY,
        position=INT,
    ),
}

LEDGER = "closures"

WAREHOUSE_TABLES = {
    LEDGER: schema(
        _SESSION,
        ticketnumber_opened=LONG,
        ticketnumber_closed=LONG,
        znumber=LONG,
        subclass=STRING,
        state=STRING,
    ),
    **FACT_TABLES,
}

# The send status column of each table that has one.
SEND_STATUS_COLUMNS = {LEDGER: "state"} | {
    name: "sendstate" for name in FACT_TABLES if "sendstate" in FACT_TABLES[name].names
}

# Maximum number of decimal digits for each integer type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, INT: 10, LONG: 19}


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select only the columns of `target_schema`, in order, and cast them to their declared types."""
    casts = [
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in target_schema
    ]
    return df.selectExpr(*casts)


def create_empty_df(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return conform_to_schema(
        spark.range(0)
        .limit(0)
        .selectExpr(*(f"NULL AS `{name}`" for name in target_schema.names)),
        target_schema,
    )


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaMismatchError` listing any expected columns that are missing or have an incompatible type."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif not _is_lossless_cast(actual_type, field.dataType):
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"table {table}: {'; '.join(errors)}")


def _is_lossless_cast(source: DataType, target: DataType) -> bool:
    """Return whether the `target` type can represent every value of the `source` type."""
    if source in _INTEGER_PRECISION and target in _INTEGER_PRECISION:
        return _INTEGER_PRECISION[source] <= _INTEGER_PRECISION[target]
    if source in _INTEGER_PRECISION:
        source = DecimalType(_INTEGER_PRECISION[source], 0)
    if isinstance(source, DecimalType) and target in _INTEGER_PRECISION:
        return source.scale == 0 and source.precision < _INTEGER_PRECISION[target]
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            source.precision - source.scale <= target.precision - target.scale
        )
        return integer_digits_fit and source.scale <= target.scale
    return source == target
