"""SQL expressions for the engineered features and the log-transformed target."""

from ridgepole.schemas import FEATURE_TABLE

# Formulas for the derived columns. Null or out-of-domain inputs yield null.
FORMULAS = {
    "rm_sq": "rm * rm",
    "crime_tax_ratio": "CASE WHEN tax > 0 THEN crim / tax END",
    "lstat_ptratio_interact": "lstat * ptratio",
    "dis_rm_interact": "dis * rm",
    "tax_norm": "tax / 1000",
    "log1p_medv": "CASE WHEN medv > -1 THEN ln(1 + medv) END",
}


def feature_table_sql() -> list[str]:
    """Return the select expressions that build the feature table columns from keyed raw rows."""
    return [
        f"{FORMULAS[name]} AS {name}" if name in FORMULAS else name
        for name in FEATURE_TABLE.names
    ]
