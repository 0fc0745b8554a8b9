"""DuckDB reference SQL for the price list queries. Assumes single-line CSV records and simple, well-formed XML."""

from tablewright.plans.cars.listings import LISTING_COLUMNS
from tablewright.plans.sql_parts import round_half_even_sql


def _split_csv_line(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""[if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN {raw_fields}]"""


def _extract_xml_text(name: str) -> str:
    escaped = f"regexp_extract(piece, '<{name}>([^<]*)</{name}>', 1)"
    return (
        f"replace(replace(replace({escaped}, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"
    )


def _extract_field(name: str) -> str:
    return f"""nullif(CASE WHEN file_format = 'csv' THEN cells[list_position(header, '{name}')]
                           WHEN file_format = 'xml' THEN {_extract_xml_text(name)}
                           WHEN NOT broken THEN json_extract_string(piece, '$.{name}') END, '') AS {name}"""


_RECORDS_CTE = rf"""
files AS (
  SELECT *, nullif(regexp_extract(file_name, '\.(csv|json|xml)$', 1), '') AS file_format,
         regexp_extract_all(body, '[^\r\n]*\S[^\r\n]*') AS lines
  FROM car_files),
cut AS (
  SELECT file_name, arrived_at, file_format, {_split_csv_line("lines[1]")} AS header,
         CASE file_format WHEN 'csv' THEN lines[2:] WHEN 'json' THEN lines
                          WHEN 'xml' THEN regexp_extract_all(body, '(?s)<row>.*?</row>') END AS pieces
  FROM files),
pieces AS (
  SELECT *, {_split_csv_line("piece")} AS cells, file_format = 'json' AND NOT json_valid(piece) AS broken
  FROM (SELECT * EXCLUDE (pieces), unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut)),
texts AS (SELECT file_name, arrived_at, file_format, place, broken, {", ".join(map(_extract_field, LISTING_COLUMNS))} FROM pieces),
records AS (
  SELECT file_name, arrived_at, row_number() OVER (PARTITION BY file_name ORDER BY place)::INTEGER AS record_no,
         file_format, car_model, TRY_CAST(year_of_manufacture AS INTEGER) AS year_of_manufacture,
         TRY_CAST(price AS DOUBLE) AS price, fuel
  FROM texts WHERE NOT broken)
"""


def build_dedup_query(order_by: str, extra_columns: str = "") -> str:
    """Build a query that selects each model's first record by ``order_by`` and rounds its price."""
    return f"""
    WITH {_RECORDS_CTE}
    SELECT car_model, year_of_manufacture, {round_half_even_sql("price", 2)} AS price, fuel {extra_columns}
    FROM records
    WINDOW model AS (PARTITION BY car_model)
    QUALIFY row_number() OVER (PARTITION BY car_model ORDER BY {order_by}) = 1
    """


CARS_MIXED_FOLDER_SCAN = (
    f"WITH {_RECORDS_CTE} SELECT * EXCLUDE (arrived_at) FROM records"
)

CARS_CONSOLIDATE_FILES = build_dedup_query("file_format, file_name, record_no")

CARS_INCREMENTAL_MERGE = build_dedup_query(
    "date_trunc('month', arrived_at), file_format, file_name, record_no",
    """, count(*) OVER model AS listings, strftime(min(arrived_at) OVER model, '%Y-%m') AS first_month,
    strftime(max(arrived_at) OVER model, '%Y-%m') AS last_month""",
)

CARS_FILE_AUDIT = f"""
WITH {_RECORDS_CTE}
SELECT file_name, files.file_format, count(*) FILTER (NOT broken) AS records, count(*) FILTER (broken) AS broken,
       count(*) FILTER (year_of_manufacture IS NOT NULL AND TRY_CAST(year_of_manufacture AS INTEGER) IS NULL
                        OR price IS NOT NULL AND TRY_CAST(price AS DOUBLE) IS NULL) AS bad_numbers,
       count(*) FILTER (NOT broken AND ({" OR ".join(f"{name} IS NULL" for name in LISTING_COLUMNS)})) AS incomplete
FROM files LEFT JOIN texts USING (file_name)
GROUP BY 1, 2
"""
