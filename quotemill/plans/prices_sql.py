"""DuckDB SQL equivalents of the daily price jobs, using views named after the input tables."""

CURRENT_BARS = """
SELECT * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1
"""

CURRENT_CLOSES = f"""
SELECT symbol, trade_date, CASE WHEN isfinite(close_px) THEN close_px END AS close_px
FROM ({CURRENT_BARS})
"""

IN_STUDY_PERIOD = "trade_date >= DATE '2015-01-01' AND trade_date < DATE '2025-01-01'"
BY_DATE = "PARTITION BY symbol ORDER BY trade_date"


def fill_gaps_sql(closes_query: str) -> str:
    """Build a query that forward-fills null closes in ``closes_query``."""
    return f"""
    SELECT symbol, trade_date, last_value(close_px IGNORE NULLS) OVER ({BY_DATE}) AS close_px
    FROM ({closes_query})
    """


def simple_return_sql(close: str, previous: str) -> str:
    """Build a simple return expression. A zero divisor yields signed infinity, or null for 0/0."""
    return f"""CASE WHEN {previous} <> 0 THEN {close} / {previous} - 1
                    WHEN {previous} = 0 AND {close} > 0 THEN 'inf'::DOUBLE
                    WHEN {previous} = 0 AND {close} < 0 THEN '-inf'::DOUBLE END"""


def ema_sql(value: str, span: int, window: str) -> str:
    """Build an EMA expression that recomputes the recurrence over the full history for each row."""
    reducer = f"lambda mean, x: mean + 2 / {span + 1} * (x - mean)"
    return f"list_reduce(list({value}) OVER ({window} ROWS UNBOUNDED PRECEDING), {reducer})"


FILLED_CLOSES = fill_gaps_sql(CURRENT_CLOSES)

LOAD_PRICES = f"SELECT * FROM ({CURRENT_CLOSES}) WHERE {IN_STUDY_PERIOD}"

LOAD_REQUESTED_PRICES = f"""
SELECT r.request_id, c.symbol, c.trade_date, c.close_px
FROM price_requests r JOIN ({CURRENT_CLOSES}) c ON c.symbol = upper(trim(r.symbol, ' '))
WHERE c.trade_date >= coalesce(r.start_date, DATE '2015-01-01')
  AND c.trade_date < coalesce(r.end_date, DATE '2025-01-01')
"""

FLATTEN_QUOTE_PANELS = """
WITH panels AS (SELECT DISTINCT * FROM quote_panels),
closes AS (
    FROM (SELECT download_id, trade_date, close_px.* FROM panels)
    UNPIVOT INCLUDE NULLS (px FOR symbol IN (COLUMNS(* EXCLUDE (download_id, trade_date))))
),
opens AS (
    FROM (SELECT download_id, trade_date, open_px.* FROM panels)
    UNPIVOT INCLUDE NULLS (px FOR symbol IN (COLUMNS(* EXCLUDE (download_id, trade_date))))
)
SELECT download_id, upper(symbol) AS symbol, trade_date,
       CASE WHEN isfinite(closes.px) THEN closes.px END AS close_px,
       CASE WHEN isfinite(opens.px) THEN opens.px END AS open_px
FROM closes JOIN opens USING (download_id, trade_date, symbol)
"""

CLOSES_FROM_QUOTE_PANELS = f"""
SELECT symbol, trade_date, close_px, download_id,
       count(DISTINCT close_px) OVER day > 1 AS is_disputed
FROM ({FLATTEN_QUOTE_PANELS}) WHERE close_px IS NOT NULL
WINDOW day AS (PARTITION BY symbol, trade_date) QUALIFY download_id = max(download_id) OVER day
"""

MISSING_VALUE_REPORT = f"""
WITH cells AS (
    SELECT symbol, trade_date, field_name, NOT coalesce(isfinite(value), false) AS missing
    FROM (SELECT * REPLACE (volume::DOUBLE AS volume) FROM ({CURRENT_BARS}))
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (open_px, high_px, low_px, close_px, volume))
),
stretches AS (
    SELECT symbol, field_name, values_seen, count(*) AS cells, count(*) FILTER (missing) AS gap
    FROM (
        SELECT *, count(*) FILTER (NOT missing)
                  OVER (PARTITION BY symbol, field_name ORDER BY trade_date) AS values_seen
        FROM cells
    )
    GROUP BY ALL
)
SELECT symbol, field_name, sum(cells)::BIGINT AS row_count, sum(gap)::BIGINT AS missing_count,
       sum(gap) > 0 AS has_missing,
       coalesce(max(gap) FILTER (values_seen = 0), 0) AS leading_missing, max(gap) AS longest_gap
FROM stretches GROUP BY ALL
"""

PRICE_HISTORY_AUDIT = f"""
WITH deliveries AS (
    SELECT symbol, count(*) AS raw_rows, count(*) - count(DISTINCT bar_id) AS repeated_rows,
           count(DISTINCT trade_date) AS day_count,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM daily_bars GROUP BY symbol
),
restated AS (
    SELECT symbol FROM daily_bars GROUP BY symbol, trade_date HAVING count(DISTINCT bar_id) > 1
),
absent AS (
    SELECT symbol
    FROM (
        SELECT symbol,
               unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS trade_date
        FROM deliveries
    ) ANTI JOIN daily_bars USING (symbol, trade_date)
    WHERE isodow(trade_date) <= 5
),
runs AS (
    SELECT symbol, count(*) AS run_rows
    FROM (
        SELECT *, row_number() OVER ({BY_DATE})
                  - row_number() OVER (PARTITION BY symbol, close_px ORDER BY trade_date) AS run
        FROM ({FILLED_CLOSES})
    )
    WHERE close_px IS NOT NULL GROUP BY symbol, close_px, run
)
SELECT symbol, raw_rows, repeated_rows, day_count,
       (SELECT count(*) FROM restated WHERE symbol = d.symbol) AS restated_days,
       first_date, last_date,
       (SELECT count(*) FROM absent WHERE symbol = d.symbol) AS absent_weekdays,
       (SELECT count(*) FROM ({CURRENT_CLOSES}) WHERE symbol = d.symbol AND close_px <= 0)
           AS nonpositive_closes,
       (SELECT coalesce(max(run_rows), 0) FROM runs WHERE symbol = d.symbol) AS longest_flat_run
FROM deliveries d
"""

PRICE_SPIKES = f"""
WITH quoted AS (
    SELECT *, row_number() OVER ({BY_DATE})
              - row_number() OVER (PARTITION BY symbol, close_px ORDER BY trade_date) AS run
    FROM ({CURRENT_CLOSES}) WHERE close_px IS NOT NULL
), runs AS (
    SELECT symbol, min(trade_date) AS trade_date, close_px, count(*) AS spike_rows
    FROM quoted GROUP BY symbol, close_px, run
), padded AS (
    FROM runs
    UNION ALL
    FROM runs
    QUALIFY lag(close_px) OVER ({BY_DATE}) IS NULL OR lead(close_px) OVER ({BY_DATE}) IS NULL
)
SELECT symbol, trade_date, close_px, quantile_disc(close_px, 0.5) OVER five AS usual_close,
       spike_rows, close_px / usual_close AS spike_ratio
FROM padded
WINDOW five AS ({BY_DATE} ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER five = 5 AND usual_close > 0 AND (spike_ratio >= 3 OR spike_ratio <= 1 / 3)
"""

CLEAN_DAILY_CLOSES = f"""
WITH closes AS ({CURRENT_CLOSES})
SELECT d.symbol, d.trade_date, known.close_px, known.trade_date AS source_date,
       coalesce(known.trade_date < d.trade_date, false) AS was_filled
FROM closes d ASOF LEFT JOIN (SELECT * FROM closes WHERE close_px IS NOT NULL) known
  ON d.symbol = known.symbol AND d.trade_date >= known.trade_date
"""

DAILY_RETURNS = f"""
SELECT symbol, trade_date, close_px, close_px - previous AS price_change,
       {simple_return_sql("close_px", "previous")} AS ret,
       greatest(close_px - previous, 0) AS gain, greatest(previous - close_px, 0) AS loss
FROM (SELECT *, lag(close_px) OVER ({BY_DATE}) AS previous FROM ({FILLED_CLOSES}))
"""

CO_MOVING_SERIES = f"""
WITH moves AS MATERIALIZED (FROM ({DAILY_RETURNS}) WHERE isfinite(ret)), pairs AS (
    SELECT a.symbol, b.symbol AS peer_symbol, corr(a.ret, b.ret) AS correlation,
           count(*) AS common_days
    FROM moves a JOIN moves b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING common_days >= 200 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
)
SELECT symbol, row_number() OVER closest::INT AS peer_rank, * EXCLUDE (symbol)
FROM pairs
WINDOW closest AS (PARTITION BY symbol ORDER BY round(abs(correlation), 6) DESC, peer_symbol)
QUALIFY peer_rank <= 5
"""

NEXT_DAY_TARGETS = f"""
SELECT symbol, trade_date, close_px,
       lead(trade_date) OVER ({BY_DATE}) AS next_date,
       lead(close_px) OVER ({BY_DATE}) AS next_close,
       next_close - close_px AS target_diff,
       CASE WHEN next_close > close_px THEN 1 ELSE 0 END AS target_class
FROM ({FILLED_CLOSES})
"""

DAILY_EMA = f"""
SELECT *, {ema_sql("close_px", 12, BY_DATE)} AS ema_12,
          {ema_sql("close_px", 26, BY_DATE)} AS ema_26
FROM ({FILLED_CLOSES}) WHERE close_px IS NOT NULL
"""
