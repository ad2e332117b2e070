"""DuckDB SQL equivalents of the file ingestion jobs, using views named after the input tables."""

_PARSED_FILES = """
SELECT file_id, symbol,
       list_transform(string_split(file_text, chr(10)), lambda line:
           list_transform(string_split(line, ','), lambda field: trim(field, ' ' || chr(13)))
       ) AS lines
FROM price_files
"""

_PARSED_LINES = rf"""
SELECT file_id, line_no::INT AS line_no, symbol, try_cast(fields[1] AS DATE) AS trade_date,
       CASE WHEN price NOT IN ('', 'null', 'NaN') THEN try_cast(price AS DOUBLE) END AS close_px,
       CASE WHEN NOT list_contains(header, 'Close') THEN 'no_close_field'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN NOT regexp_full_match(fields[1], '\d\d\d\d-\d\d-\d\d')
              OR trade_date IS NULL OR year(trade_date) < 1 THEN 'bad_date'
            WHEN price IN ('', 'null', 'NaN') THEN 'accepted'
            WHEN regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(close_px) THEN 'accepted'
            ELSE 'bad_close' END AS status
FROM (
    SELECT *, fields[list_position(header, 'Close')] AS price
    FROM (
        SELECT file_id, symbol, lines[1] AS header, unnest(lines) AS fields,
               generate_subscripts(lines, 1) AS line_no
        FROM ({_PARSED_FILES})
    )
)
WHERE line_no > 1 AND fields <> [''] AND fields[1] NOT IN ('Ticker', 'Date')
"""

INGEST_PRICE_FILES = (
    f"SELECT * EXCLUDE (status) FROM ({_PARSED_LINES}) WHERE status = 'accepted'"
)

PRICE_FILE_AUDIT = f"""
SELECT file_id, symbol, layout,
       count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'accepted' AND close_px IS NULL) AS missing_closes,
       accepted - count(DISTINCT trade_date) FILTER (status = 'accepted') AS repeated_dates,
       count(*) FILTER (status = 'no_close_field') AS no_close_field,
       count(*) FILTER (status = 'field_count') AS field_count,
       count(*) FILTER (status = 'bad_date') AS bad_date,
       count(*) FILTER (status = 'bad_close') AS bad_close,
       min(trade_date) FILTER (status = 'accepted') AS first_date,
       max(trade_date) FILTER (status = 'accepted') AS last_date
FROM (
    SELECT file_id, symbol,
           CASE WHEN lines IS NULL OR NOT list_contains(lines[1], 'Close') THEN 'unreadable'
                WHEN lines[2][1] = 'Ticker' THEN 'two_level' ELSE 'flat' END AS layout
    FROM ({_PARSED_FILES})
) LEFT JOIN ({_PARSED_LINES}) USING (file_id, symbol)
GROUP BY file_id, symbol, layout
"""

CLOSES_FROM_PRICE_FILES = f"""
SELECT symbol, trade_date, close_px, file_id, count(*) OVER day AS line_count,
       count(DISTINCT close_px) OVER day > 1 AS is_disputed
FROM ({INGEST_PRICE_FILES}) JOIN price_files USING (file_id, symbol)
WINDOW day AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (
    day ORDER BY close_px IS NULL, received_at DESC, file_id DESC, line_no DESC
) = 1
"""
