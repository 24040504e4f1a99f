"""DuckDB spellings of the cleaning rules, used to state expected results as SQL in the tests.

They restate the rules independently of Spark: a double is rounded on its shortest decimal text
(DuckDB prints doubles in shortest form), half to even, after clamping to the staging bound.
"""


def money(col: str, decimal: bool = False, bound: str = "999999999999999.99", limit: str = "1e15") -> str:
    if decimal:
        return (f"(CASE WHEN {col} IS NULL THEN NULL WHEN {col} > {bound} THEN {bound} "
                f"WHEN {col} < -{bound} THEN -{bound} ELSE round_even({col}, 2) END)::DECIMAL(18,2)")
    return (f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL WHEN {col} >= {limit} THEN {bound} "
            f"WHEN {col} <= -{limit} THEN -{bound} "
            f"ELSE round_even(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,12)), 2) END)::DECIMAL(18,2)")


def rate(col: str) -> str:
    return (f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL WHEN {col} >= 9999.9999 THEN 9999.9999 "
            f"WHEN {col} <= -9999.9999 THEN -9999.9999 "
            f"ELSE round_even(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,12)), 4) END)::DECIMAL(8,4)")


NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_TEXT = r"^[+-]?(inf|infinity|nan)$"


def numeric_ok(col: str) -> str:
    t = f"trim({col}, ' \t')"
    return (f"(CASE WHEN {col} IS NULL OR {t} = '' THEN NULL ELSE "
            f"(regexp_full_match({t}, '{NUMERIC_TEXT}') OR regexp_full_match(lower({t}), '{SPECIAL_TEXT}')) "
            f"AND length({t}) <= 25 END)")


def numeric_text(col: str) -> str:
    t = f"trim({col}, ' \t')"
    return money(f"(CASE WHEN {numeric_ok(col)} THEN TRY_CAST({t} AS DOUBLE) END)")
