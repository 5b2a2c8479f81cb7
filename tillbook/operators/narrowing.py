"""Reduce shuffle size by encoding rows before the shuffle and decoding them afterwards.

Most of a shuffled scan row consists of item strings, which repeat too far apart to compress, and the space Spark
reserves for decimals with precision above 18. Frequent strings are therefore dictionary-encoded, and amounts are cast
to long-backed decimals. Values that cannot be encoded are shuffled unchanged, so the encoding is lossless.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructType

from tillbook.operators.relational import count_rows
from tillbook.sources.scratch import materialize

# These limits bound the size of the label dictionary, which is broadcast to every executor.
MAX_LABELS = 2**16
_MAX_LABEL_BYTES = 200

# The maximum decimal precision that Spark stores in a long.
_LONG_DIGITS = 18


def build_label_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a `_label` id to the most frequent value combinations of `columns`. Materializing keeps the ids stable."""
    is_short = F.octet_length(F.concat_ws("", *columns)) <= _MAX_LABEL_BYTES
    counts = count_rows(df.dropna(subset=columns), columns, "_uses").filter(
        is_short & (F.col("_uses") > 1)
    )
    most_frequent = counts.orderBy(F.desc("_uses")).limit(MAX_LABELS)
    return materialize(
        most_frequent.select(*columns, F.monotonically_increasing_id().alias("_label")),
        "labels",
    )


def repartition_encoded(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Repartition by `keys`, encoding the rows to reduce shuffle size.

    The keys must not be decimals or columns of `labels`, the dictionary from `build_label_dictionary`.
    """
    label_columns = [] if labels is None else labels.drop("_label").columns
    # Put fixed-width columns first. The variable-width ones are mostly null and compress well when adjacent.
    fixed_width = []
    variable_width = []
    decode_exprs = []
    for field in df.schema:
        name, data_type = field.name, field.dataType
        if name in label_columns:
            fixed_width.append("_label")
            variable_width.append(
                f"if(_label IS NULL, `{name}`, NULL) AS `_rare_{name}`"
            )
            decode_exprs.append(f"coalesce(`_rare_{name}`, `{name}`) AS `{name}`")
        elif (
            isinstance(data_type, DecimalType)
            and data_type.scale <= _LONG_DIGITS < data_type.precision
        ):
            downcast = (
                f"try_cast(`{name}` AS decimal({_LONG_DIGITS}, {data_type.scale}))"
            )
            fixed_width.append(f"{downcast} AS `{name}`")
            # Wrap overflowing values in a struct: unlike a null decimal, a null struct reserves no extra space.
            variable_width.append(
                f"if(`{name}` IS NOT NULL AND {downcast} IS NULL, struct(`{name}`), NULL) AS `_rare_{name}`"
            )
            decode_exprs.append(
                f"coalesce(`_rare_{name}`.`{name}`, `{name}`) AS `{name}`"
            )
        else:
            (
                variable_width
                if isinstance(data_type, StringType | StructType)
                else fixed_width
            ).append(f"`{name}`")
            decode_exprs.append(f"`{name}`")

    def join_labels(left: DataFrame, on: Sequence[str]) -> DataFrame:
        return (
            left if labels is None else left.join(F.broadcast(labels), list(on), "left")
        )

    encoded = join_labels(df, label_columns).selectExpr(
        *dict.fromkeys(fixed_width), *variable_width
    )
    shuffled = (
        encoded.repartition(*keys)
        if num_partitions is None
        else encoded.repartition(num_partitions, *keys)
    )
    return join_labels(shuffled, ["_label"]).selectExpr(*decode_exprs)
