"""SQL fragments shared by the reference statements of the jobs.

The statements are written for any SQL engine with views named after the
tables; these fragments keep the date rule and the white-space class in one
place.
"""


def valid_date(col: str) -> str:
    """SQL: ``col`` read as yyyyMMdd is a real Gregorian date (years 1..9999)."""
    y, m, d = f"({col} // 10000)", f"(({col} // 100) % 100)", f"({col} % 100)"
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    dim = (
        f"CASE WHEN {m} IN (1,3,5,7,8,10,12) THEN 31 WHEN {m} IN (4,6,9,11) THEN 30 "
        f"WHEN {m} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END ELSE 0 END"
    )
    return f"({col} >= 10000 AND {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND {dim})"


def to_date(col: str) -> str:
    return f"make_date(CAST({col} // 10000 AS INT), CAST(({col} // 100) % 100 AS INT), CAST({col} % 100 AS INT))"


# Unicode White_Space as a character class of RE2-style regular expressions
WHITE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
