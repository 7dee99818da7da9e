"""Shared pieces of the DuckDB statements that the tests run beside the jobs.

Each job module builds its checking statements from these, so the cleaning
rules are written once per engine.  The regex class is the same one the Spark
side uses (RE2 and Java both accept ``\\x{...}``).
"""

from __future__ import annotations

from tillroll.functions.text import WHITE_SPACE_CLASS

SYMBOLS = r"[^\p{L}\p{N}_" + WHITE_SPACE_CLASS + "]"
PADDING = "^[" + WHITE_SPACE_CLASS + "]+|[" + WHITE_SPACE_CLASS + "]+$"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{PADDING}', '', 'g')"


def delete_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{SYMBOLS}', '', 'g')"


def clean_sql(expr: str, profile: str) -> str:
    if profile == "dashboard":
        return delete_sql(strip_sql(expr))
    return strip_sql(delete_sql(expr))


PARSE_DATE_SQL = r"""CASE
      WHEN regexp_full_match(InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
        THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
    END"""

def not_nan_sql(expr: str) -> str:
    """NaN test spelled so that DuckDB cannot answer it from Parquet min/max
    statistics, which leave NaN out."""
    return f"CAST({expr} AS VARCHAR) NOT IN ('nan', '-nan')"


COMPLETE_SQL = f"""InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL
    AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
    AND CustomerID IS NOT NULL AND Country IS NOT NULL
    AND {not_nan_sql('UnitPrice')} AND {not_nan_sql('CustomerID')}"""

SEASON_SQL = """CASE WHEN Month IN (12, 1, 2) THEN 'Winter'
       WHEN Month IN (3, 4, 5) THEN 'Spring'
       WHEN Month IN (6, 7, 8) THEN 'Summer'
       ELSE 'Autumn' END"""


def money_sum_sql(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,4))) AS DOUBLE)"


# Distinct, complete rows with a whole-number CustomerID and a parsed date
# (null where unparseable).
TYPED_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity,
    {PARSE_DATE_SQL} AS InvoiceDate,
    UnitPrice, CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, Country
FROM (SELECT DISTINCT * FROM invoice_lines)
WHERE {COMPLETE_SQL}
"""


def cleaned_lines_sql(profile: str, sales_only: bool = True) -> str:
    """Lines after dedup, completeness, casts, date parsing, totals, calendar
    parts, the sale filter and text cleaning of ``profile``.  Without
    ``sales_only``, priced lines of any quantity stay."""
    dow = "dayofweek(InvoiceDate) + 1" if profile == "batch" else "isodow(InvoiceDate) - 1"
    return f"""
SELECT
  {clean_sql('InvoiceNo', profile)} AS InvoiceNo,
  {clean_sql('StockCode', profile)} AS StockCode,
  {clean_sql('Description', profile)} AS Description,
  Quantity, InvoiceDate, UnitPrice, CustomerID,
  {clean_sql('Country', profile)} AS Country,
  Total_Price, Year, Month, DayOfWeek, {SEASON_SQL} AS Season
FROM (
  SELECT *, CAST(Quantity AS DOUBLE) * UnitPrice AS Total_Price,
         CAST(year(InvoiceDate) AS INTEGER) AS Year,
         CAST(month(InvoiceDate) AS INTEGER) AS Month,
         CAST({dow} AS INTEGER) AS DayOfWeek
  FROM ({TYPED_LINES_SQL}) t
  WHERE InvoiceDate IS NOT NULL
) x
WHERE {"Quantity > 0 AND " if sales_only else ""}UnitPrice > 0
"""


# Exact per-product median with the interpolation of Spark's percentile.
def median_sql(source: str, key: str, value: str) -> str:
    return f"""
SELECT {key}, CASE WHEN lo = hi OR xlo = xhi THEN xlo ELSE (hi - pos) * xlo + (pos - lo) * xhi END AS median_price, c AS lines
FROM (
  SELECT {key}, c, pos, lo, hi,
         max(v) FILTER (WHERE i = lo) AS xlo, max(v) FILTER (WHERE i = hi) AS xhi
  FROM (
    SELECT {key}, v, i, c, (c - 1) * 0.5 AS pos, floor((c - 1) * 0.5) AS lo, ceil((c - 1) * 0.5) AS hi
    FROM (SELECT {key}, CAST({value} AS DOUBLE) AS v,
                 row_number() OVER (PARTITION BY {key} ORDER BY {value}) - 1 AS i,
                 count(*) OVER (PARTITION BY {key}) AS c
          FROM ({source}) s0) s1
  ) s2
  GROUP BY {key}, c, pos, lo, hi
) s3
"""


def quartiles_sql(source: str, value: str, k: float = 1.5) -> str:
    """``n, q1, q3, lower_fence, upper_fence`` of ``value`` over ``source``,
    with the neighbours found by ``row_number`` and Spark's interpolation."""
    return f"""
WITH a AS ({source}),
n AS (SELECT count(*) AS n FROM a),
r AS (SELECT {value} AS v, row_number() OVER (ORDER BY {value}) - 1 AS i FROM a),
q AS (
  SELECT p, pos, lo, hi, (SELECT v FROM r WHERE i = lo) AS xlo, (SELECT v FROM r WHERE i = hi) AS xhi
  FROM (SELECT p, (n - 1) * p AS pos, floor((n - 1) * p) AS lo, ceil((n - 1) * p) AS hi
        FROM n, (VALUES (CAST(0.25 AS DOUBLE)), (CAST(0.75 AS DOUBLE))) t(p)) z
),
qv AS (SELECT p, CASE WHEN lo = hi OR xlo = xhi THEN xlo ELSE (hi - pos) * xlo + (pos - lo) * xhi END AS v FROM q),
g AS (SELECT max(v) FILTER (WHERE p = 0.25) AS q1, max(v) FILTER (WHERE p = 0.75) AS q3 FROM qv)
SELECT CAST((SELECT n FROM n) AS BIGINT) AS n, q1, q3, q1 - {k} * (q3 - q1) AS lower_fence, q3 + {k} * (q3 - q1) AS upper_fence
FROM g
"""
