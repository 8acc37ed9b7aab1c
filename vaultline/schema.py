"""Column contract of the transaction layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 13 transaction columns, in table order.
CONTRACT_COLUMNS: tuple[str, ...] = (
    "timestamp",
    "sending_address",
    "receiving_address",
    "amount",
    "transaction_type",
    "location_region",
    "ip_prefix",
    "login_frequency",
    "session_duration",
    "purchase_pattern",
    "age_group",
    "risk_score",
    "anomaly",
)

# Contract columns typed as 64-bit integers in bronze and silver; all others are text in bronze.
INTEGER_COLUMNS: frozenset[str] = frozenset({"timestamp", "login_frequency", "session_duration"})

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name in INTEGER_COLUMNS else T.StringType(), True)
        for name in CONTRACT_COLUMNS
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.TimestampType()
            if name == "timestamp"
            else T.DoubleType()
            if name in ("amount", "risk_score")
            else T.LongType()
            if name in INTEGER_COLUMNS
            else T.StringType(),
            True,
        )
        for name in CONTRACT_COLUMNS
    ]
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks one or more contract columns."""

    def __init__(self, missing: list[str], where: str = "input"):
        self.missing = missing
        super().__init__(f"{where} lacks contract column(s): {', '.join(missing)}")


def require_columns(names, required=CONTRACT_COLUMNS, where: str = "input") -> None:
    """Fail when any required column name is absent (exact, case-sensitive match)."""
    present = set(names)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing, where)


def project_contract(df: DataFrame) -> DataFrame:
    """Keep exactly the contract columns, by name and in contract order; values untouched."""
    require_columns(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in CONTRACT_COLUMNS])


def empty_as_null(c: Column) -> Column:
    """An empty text value is a missing value, as an empty CSV field is."""
    return F.nullif(c, F.lit(""))


def to_bronze(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bind the contract columns by name and type them as the bronze table stores them.

    Integer columns are cast strictly, so text that is not a whole number fails the job rather
    than silently becoming null. Text columns keep every character; only the empty string
    becomes null. Columns named in ``keep`` (such as the source file) follow unchanged.
    """
    require_columns(df.columns)
    require_columns(df.columns, keep)
    cols = []
    for name in CONTRACT_COLUMNS:
        c = F.col(f"`{name}`")
        if name in INTEGER_COLUMNS:
            src_type = df.schema[name].dataType
            if isinstance(src_type, T.StringType):
                c = empty_as_null(c)
            cols.append(c.cast("bigint").alias(name))
        else:
            cols.append(empty_as_null(c.cast("string")).alias(name))
    return df.select(*cols, *[F.col(f"`{k}`") for k in keep])
