"""Silver layer: per-column rules over bronze; no row is dropped or merged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions import cleansing as C
from vaultline.schema import CONTRACT_COLUMNS, require_columns

# Text columns that are parsed as numbers before their rules apply, in a projection of their own:
# rounding reads a value several times, and would otherwise parse it each time.
NUMBER_COLUMNS = ("amount", "risk_score")

# Cleansing rule per silver column; columns without a rule pass through unchanged.
SILVER_RULES: dict[str, Callable[[Column], Column]] = {
    "timestamp": C.epoch_to_timestamp,
    "sending_address": C.trim_spaces,
    "receiving_address": C.trim_spaces,
    "amount": lambda c: C.fill_zero(C.round_half_away(c)),
    "transaction_type": C.upper_trim,
    "location_region": C.region_rule,
    "ip_prefix": C.trim_spaces,
    "purchase_pattern": C.upper_trim,
    "age_group": C.upper_trim,
    "risk_score": C.round_half_away,
    "anomaly": C.upper_trim,
}


def cleanse(
    df: DataFrame, rules: dict[str, Callable[[Column], Column]] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` column by column, keeping the contract column order.

    Columns named in ``keep`` (such as the source file) follow the contract columns unchanged.
    The result is two narrow projections: they add no shuffle and keep the input's
    partitioning, so silver costs one scan of bronze.
    """
    rules = SILVER_RULES if rules is None else rules
    require_columns(df.columns)
    require_columns(df.columns, keep)
    df = df.withColumns({c: C.parse_number(F.col(f"`{c}`")) for c in NUMBER_COLUMNS})
    return df.select(
        *[
            (rules[name](F.col(f"`{name}`")) if name in rules else F.col(f"`{name}`")).alias(name)
            for name in CONTRACT_COLUMNS
        ],
        *[F.col(f"`{k}`") for k in keep],
    )
