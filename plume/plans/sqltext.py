"""Fragments for the reference SQL texts (portable SQL run on DuckDB in tests)."""

from plume.schemas import FLIGHT_COLUMNS


def sql_int(expr: str) -> str:
    """SQL for a strict 32-bit integer parse of trimmed text, NULL otherwise."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS INTEGER) END)")


def sql_code(expr: str) -> str:
    """SQL for a trimmed airport code, NULL when empty or NA."""
    return f"(CASE WHEN trim({expr}) NOT IN ('', 'NA') THEN trim({expr}) END)"


# Predicate that keeps every row except copies of the flight header.
SQL_NOT_HEADER = "NOT coalesce(" + " AND ".join(f"{c} = '{c}'" for c in FLIGHT_COLUMNS) + ", false)"

# Flight rows without header copies.
SQL_FLIGHT_ROWS = f"(SELECT * FROM flights WHERE {SQL_NOT_HEADER})"

# Valid taxi observations, one row per (airport, minutes, role).
SQL_TAXI_OBSERVATIONS = f"""(
  SELECT * FROM (
    SELECT {sql_code('Dest')} AS airport, {sql_int('TaxiIn')} AS minutes, 'in' AS role FROM flights
    UNION ALL
    SELECT {sql_code('Origin')} AS airport, {sql_int('TaxiOut')} AS minutes, 'out' AS role FROM flights
  ) o WHERE airport IS NOT NULL AND minutes IS NOT NULL)"""

# Late departures: DepDelay parses and is above zero.
SQL_LATE_ROWS = f"(SELECT * FROM {SQL_FLIGHT_ROWS} f WHERE {sql_int('DepDelay')} > 0)"
