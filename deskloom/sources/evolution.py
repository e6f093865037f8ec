"""Schema evolution for datasets whose columns change over time, such as help-desk exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, NullType, StructType

from deskloom.functions.names import quoted

# Each type can be read losslessly from Parquet as any later type in its chain.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class SchemaConflictError(ValueError):
    """Raised when an incoming column's type is incompatible with the stored type."""


def align_to_schema(
    stored_schema: StructType, df: DataFrame, fixed: Sequence[str] = ()
) -> DataFrame:
    """Align `df` to the column order and casing of `stored_schema`, appending any new columns.

    Missing columns are filled with nulls. Compatible numeric types resolve to the wider type, but the
    stored types of `fixed` columns are never widened. Any other type mismatch raises `SchemaConflictError`.
    """
    if df.schema.simpleString() == stored_schema.simpleString():
        return df
    incoming_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for stored in stored_schema:
        incoming = incoming_fields.pop(stored.name.lower(), None)
        if incoming is None or _can_widen_to(incoming.dataType, stored.dataType):
            column = (col(quoted(incoming.name)) if incoming else lit(None)).cast(
                stored.dataType
            )
        elif stored.name not in fixed and _can_widen_to(
            stored.dataType, incoming.dataType
        ):
            column = col(quoted(incoming.name))
        else:
            old_type = stored.dataType.simpleString()
            new_type = incoming.dataType.simpleString()
            raise SchemaConflictError(
                f"column '{stored.name}' is stored as {old_type} and cannot become {new_type}"
            )
        columns.append(column.alias(stored.name))
    return df.select(
        *columns, *(quoted(field.name) for field in incoming_fields.values())
    )


def _can_widen_to(source_type: DataType, target_type: DataType) -> bool:
    source = source_type.simpleString()
    target = target_type.simpleString()
    is_widening = any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _TYPE_WIDENING_CHAINS
    )
    return source == target or is_widening or isinstance(source_type, NullType)
