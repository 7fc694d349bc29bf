"""Supported training targets for price models, and their inverse transforms to the price scale."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ridgepole.errors import UnknownTargetError
from ridgepole.functions.sql import text_literal
from ridgepole.schemas import LOG_PRICE, PRICE


@dataclass(frozen=True)
class Target:
    """The inverse transform from target values to prices, as a SQL template and a NumPy function."""

    to_price_sql: str
    to_price: Callable[[np.ndarray], np.ndarray]


TARGETS = {
    PRICE: Target("{}", np.positive),
    LOG_PRICE: Target("exp({}) - 1", np.expm1),
}


def require_target(name: str) -> Target:
    """Look up a target by exact name, raising `UnknownTargetError` if there is no match."""
    if name not in TARGETS:
        raise UnknownTargetError(
            f"Unknown target {name!r}; expected one of {', '.join(TARGETS)}"
        )
    return TARGETS[name]


def price_sql(value_sql: str, target_column: str = "target_col") -> str:
    """Build SQL that converts a value from the row's target scale to a price. Unknown targets yield null."""
    branches = " ".join(
        f"WHEN {text_literal(name)} THEN {target.to_price_sql.format(value_sql)}"
        for name, target in TARGETS.items()
    )
    return f"CASE {target_column} {branches} END"
