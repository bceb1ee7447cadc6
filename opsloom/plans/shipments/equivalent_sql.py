"""DuckDB SQL equivalents of the deterministic shipment queries, used as reference implementations in tests."""

DAILY_QUANTITIES = "SELECT l_shipdate::DATE AS ship_date, sum(l_quantity) AS total_quantity FROM lineitem GROUP BY ALL"

SUPPLIER_FORECASTS = """
WITH series AS (
    SELECT l_suppkey, l_shipdate, l_shipdate - DATE '2025-01-01' AS x, sum(l_quantity) AS y
    FROM shipment_lines
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_quantity IS NOT NULL
    GROUP BY ALL
), trends AS (
    SELECT l_suppkey, if(count(*) > 1, regr_slope(y, x), 0) AS slope, avg(y) - slope * avg(x) AS intercept,
           max(l_shipdate) AS last_date, max(x) AS last_x
    FROM series
    GROUP BY l_suppkey
), detrended AS (
    SELECT l_suppkey, dayofweek(l_shipdate) AS weekday, y - intercept - slope * x AS rest
    FROM series JOIN trends USING (l_suppkey)
), effects AS (
    SELECT l_suppkey, weekday, avg(rest) AS effect FROM detrended GROUP BY ALL
), spreads AS (
    SELECT l_suppkey, stddev_samp(rest - effect) AS spread
    FROM detrended JOIN effects USING (l_suppkey, weekday)
    GROUP BY l_suppkey
), ahead AS (
    SELECT *, last_date + horizon AS forecast_date, dayofweek(forecast_date) AS weekday
    FROM (SELECT *, unnest(range(1, 11))::INT AS horizon FROM trends)
)
SELECT l_suppkey, horizon, forecast_date, intercept + slope * (last_x + horizon) + coalesce(effect, 0) AS forecast,
       forecast - 1.96 * spread AS lower_bound, forecast + 1.96 * spread AS upper_bound
FROM ahead JOIN spreads USING (l_suppkey) LEFT JOIN effects USING (l_suppkey, weekday)
"""
