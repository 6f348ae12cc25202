"""DuckDB SQL stating what each batch job returns.

Each constant is a self-contained query over the tables ``flight_records``
and ``airports`` registered under those names. Tests run them in DuckDB and
compare with the Spark jobs, so the expected values come from an engine that
shares no code with the library. Percentiles here are exact
(``quantile_disc``: the smallest value with at least q of the n values at or
below it); the Spark jobs use a sketch whose rank error is at most n/10000.
"""

from __future__ import annotations

from tarmac.functions.lookups import CARRIER_NAMES, MONTH_LABELS


def _r(expr: str, places: int) -> str:
    """Round half away from zero on the decimal text of a double, as Spark does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 20)), {places}) AS DOUBLE)"


_NAME_CASE = (
    "CASE op_unique_carrier "
    + " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in CARRIER_NAMES.items())
    + " ELSE 'Unknown Carrier' END"
)
_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_LABELS) + "]"


def _month_label(expr: str) -> str:
    return f"CASE WHEN ({expr}) BETWEEN 1 AND 12 THEN {_MONTHS}[{expr}] END"


def _pct_text(rate: str) -> str:
    return f"CAST({_r(f'({rate}) * 100.0', 2)} AS VARCHAR) || '%'"


PARSED_CANCELLED = "CAST(trunc(TRY_CAST(cancelled AS DECIMAL(38, 10))) AS INTEGER)"

CANONICAL_FLIGHTS_SQL = f"""
SELECT op_unique_carrier AS Airline, origin AS Origin_Airport, origin_city_name AS Origin_City,
       origin_state_nm AS Origin_State, dest AS Destination_Airport, dest_city_name AS Destination_City,
       dest_state_nm AS Destination_State, CAST(dep_delay AS DOUBLE) AS Departure_Delay,
       CAST(arr_delay AS DOUBLE) AS Arrival_Delay, {PARSED_CANCELLED} AS Cancelled,
       CAST(month AS INTEGER) AS Month, CAST(distance AS DOUBLE) AS Distance,
       {_NAME_CASE} AS Airline_Name
FROM flight_records
"""

CLEAN_FLIGHTS_SQL = f"""
SELECT * FROM ({CANONICAL_FLIGHTS_SQL}) c
WHERE Departure_Delay IS NOT NULL AND NOT isnan(Departure_Delay)
  AND Arrival_Delay IS NOT NULL AND NOT isnan(Arrival_Delay) AND Cancelled IS NOT NULL
"""

STRICT_FLIGHTS_SQL = f"""
SELECT Airline, Origin_Airport, Origin_City, Origin_State, Destination_Airport, Destination_City,
       Destination_State, Departure_Delay, Arrival_Delay, Cancelled, Month, Airline_Name
FROM ({CANONICAL_FLIGHTS_SQL}) c
WHERE Airline IS NOT NULL AND Origin_Airport IS NOT NULL AND Origin_City IS NOT NULL
  AND Origin_State IS NOT NULL AND Destination_Airport IS NOT NULL AND Destination_City IS NOT NULL
  AND Destination_State IS NOT NULL AND Departure_Delay IS NOT NULL AND NOT isnan(Departure_Delay)
  AND Arrival_Delay IS NOT NULL AND NOT isnan(Arrival_Delay) AND Cancelled IS NOT NULL AND Month IS NOT NULL
"""


def _over_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_FLIGHTS_SQL}) {body}"


def _over_strict(body: str) -> str:
    return f"WITH strict AS ({STRICT_FLIGHTS_SQL}) {body}"


_BENCHMARK_BODY = f"""
SELECT Airline, Airline_Name, count(*) AS Total_Flights,
       {_r('avg(Departure_Delay)', 2)} AS Avg_Departure_Delay,
       {_r('avg(Arrival_Delay)', 2)} AS Avg_Arrival_Delay,
       {_r('quantile_disc(Departure_Delay, 0.75)', 2)} AS P75_Departure_Delay,
       {_r('quantile_disc(Departure_Delay, 0.95)', 2)} AS P95_Departure_Delay,
       {_r('avg(Cancelled)', 4)} AS Cancellation_Rate,
       {_r('stddev_pop(Departure_Delay)', 2)} AS Delay_StdDev
FROM clean GROUP BY Airline, Airline_Name
"""

_AIRPORTS_BODY = f"""
SELECT Origin_Airport, Origin_City, Origin_State, count(*) AS Flight_Count,
       {_r('avg(Departure_Delay)', 2)} AS Avg_Departure_Delay,
       {_r('quantile_disc(Departure_Delay, 0.9)', 2)} AS P90_Delay,
       {_r('avg(Cancelled)', 4)} AS Cancellation_Rate
FROM clean GROUP BY Origin_Airport, Origin_City, Origin_State HAVING count(*) >= 50
"""

_MONTHLY_BODY = f"""
SELECT Month, count(*) AS Total_Flights, {_r('avg(Departure_Delay)', 2)} AS Avg_Delay,
       {_r('avg(Arrival_Delay)', 2)} AS Avg_Arrival_Delay,
       {_r('quantile_disc(Departure_Delay, 0.75)', 2)} AS P75_Delay,
       {_r('avg(Cancelled)', 4)} AS Cancellation_Rate,
       {_r('stddev_pop(Departure_Delay)', 2)} AS Delay_StdDev
FROM clean GROUP BY Month
"""

_SCORED_BODY = f"""
SELECT Month, Travel_Score, CAST(dense_rank() OVER (ORDER BY Travel_Score) AS INTEGER) AS Rank,
       Avg_Delay, Cancellation_Rate, Delay_StdDev
FROM (SELECT Month, {_r('Avg_Delay * 0.7::DOUBLE + Cancellation_Rate * 100.0::DOUBLE * 0.3::DOUBLE', 2)} AS Travel_Score,
             Avg_Delay, Cancellation_Rate, Delay_StdDev FROM ({_MONTHLY_BODY}) m) s
"""

_HIGH_ROUTES_BODY = f"""
SELECT Origin_Airport, Destination_Airport, count(*) AS High_Delay_Count,
       {_r('avg(Departure_Delay)', 2)} AS Avg_Delay, {_r('avg(Distance)', 0)} AS Distance_Miles
FROM clean WHERE Departure_Delay > 60
GROUP BY Origin_Airport, Destination_Airport HAVING count(*) >= 5
"""

_CARRIER_ROUTES_BODY = f"""
SELECT Airline, Airline_Name, Origin_Airport, Destination_Airport, count(*) AS Flight_Count,
       {_r('avg(Departure_Delay)', 2)} AS Avg_Delay, {_r('avg(Distance)', 0)} AS Distance
FROM clean GROUP BY Airline, Airline_Name, Origin_Airport, Destination_Airport HAVING count(*) >= 10
"""

_SUMMARY_BODY = f"""
SELECT count(*) AS Total_Flights, avg(Departure_Delay) AS Avg_Departure_Delay,
       min(Departure_Delay) AS Min_Delay, max(Departure_Delay) AS Max_Delay,
       quantile_disc(Departure_Delay, 0.5) AS Median_Delay, quantile_disc(Departure_Delay, 0.95) AS P95_Delay,
       stddev_pop(Departure_Delay) AS StdDev, avg(Cancelled) AS Cancellation_Rate,
       {_r('avg(Distance)', 2)} AS Avg_Distance
FROM clean
"""

_CARRIER_MONTHS_BODY = """
SELECT Airline, Airline_Name, Month, count(*) AS Flights, avg(Departure_Delay) AS Avg_Delay,
       avg(Cancelled) AS Cancellation_Rate
FROM clean GROUP BY Airline, Airline_Name, Month
"""

_WORST_BODY = f"""
SELECT * FROM ({_BENCHMARK_BODY}) b
ORDER BY Avg_Departure_Delay DESC, Cancellation_Rate DESC, Airline ASC NULLS LAST LIMIT 10
"""

_HEADLINE_BODY = f"""
SELECT CAST(sum(Total_Flights) AS BIGINT) AS Total_Flights, avg(Avg_Departure_Delay) AS Avg_Delay,
       100.0 * avg(Cancellation_Rate) AS Cancel_Rate_Pct,
       arg_min_null(Airline, (Avg_Departure_Delay, Airline IS NULL, Airline)) AS Best_Airline,
       min(Avg_Departure_Delay) AS Best_Airline_Delay
FROM ({_BENCHMARK_BODY}) b
"""

CLEAN_FLIGHTS = _over_clean("SELECT * FROM clean")
STRICT_FLIGHTS = STRICT_FLIGHTS_SQL
CANONICAL_FLIGHTS = CANONICAL_FLIGHTS_SQL
CARRIER_BENCHMARK = _over_clean(_BENCHMARK_BODY)
AIRPORT_PERFORMANCE = _over_clean(_AIRPORTS_BODY)
MONTHLY_TRENDS = _over_clean(_MONTHLY_BODY)
BEST_TRAVEL_MONTHS = _over_clean(_SCORED_BODY)
HIGH_DELAY_ROUTES = _over_clean(_HIGH_ROUTES_BODY)
CARRIER_ROUTES = _over_clean(_CARRIER_ROUTES_BODY)
SUMMARY_STATISTICS = _over_clean(_SUMMARY_BODY)
WORST_PERFORMERS = _over_clean(_WORST_BODY)
HEADLINE_METRICS = _over_clean(_HEADLINE_BODY)

ENGINE_BATCH_RUN = _over_clean(f"""
SELECT 'airline_benchmark' AS result_name, (SELECT count(*) FROM ({_BENCHMARK_BODY}) x) AS row_count
UNION ALL SELECT 'airport_analysis', (SELECT count(*) FROM ({_AIRPORTS_BODY}) x)
UNION ALL SELECT 'temporal_analysis', (SELECT count(*) FROM ({_MONTHLY_BODY}) x)
UNION ALL SELECT 'high_delay_routes', (SELECT count(*) FROM ({_HIGH_ROUTES_BODY}) x)
UNION ALL SELECT 'airline_routes', (SELECT count(*) FROM ({_CARRIER_ROUTES_BODY}) x)
UNION ALL SELECT 'worst_performers', (SELECT count(*) FROM ({_WORST_BODY}) x)
UNION ALL SELECT 'best_travel_months', (SELECT count(*) FROM ({_MONTHLY_BODY}) x)
UNION ALL SELECT 'statistical_summary', 1
""")

DELAY_QUANTILES = _over_clean("""
SELECT 0.5::DOUBLE AS probability, quantile_disc(Departure_Delay, 0.5) AS quantile FROM clean
UNION ALL SELECT 0.75::DOUBLE, quantile_disc(Departure_Delay, 0.75) FROM clean
UNION ALL SELECT 0.95::DOUBLE, quantile_disc(Departure_Delay, 0.95) FROM clean
""")

MODERATE_DELAY_ROUTES = _over_clean("""
SELECT Origin_Airport, Destination_Airport, count(*) AS high_delay_count, avg(Departure_Delay) AS avg_delay
FROM clean WHERE Departure_Delay > 30 GROUP BY Origin_Airport, Destination_Airport
""")

DELAY_COST = _over_clean("""
SELECT Airline, avg(Departure_Delay) AS Avg_Delay, count(*) AS Flights,
       avg(Departure_Delay) * 150.0 * count(*) AS Est_Lost_Revenue
FROM clean GROUP BY Airline
""")

ARRIVAL_PERFORMANCE = _over_clean(f"""
SELECT Destination_Airport, Destination_City, Destination_State, count(*) AS Flight_Count,
       {_r('avg(Arrival_Delay)', 2)} AS Avg_Arrival_Delay,
       {_r('quantile_disc(Arrival_Delay, 0.9)', 2)} AS P90_Arrival_Delay,
       {_r('avg(Cancelled)', 4)} AS Cancellation_Rate
FROM clean GROUP BY Destination_Airport, Destination_City, Destination_State HAVING count(*) >= 50
""")

DISTANCE_IMPACT = _over_clean("""
SELECT floor(Distance / 500.0) * 500.0 AS Band_Start, floor(Distance / 500.0) * 500.0 + 500.0 AS Band_End,
       count(*) AS Flights, avg(Departure_Delay) AS Avg_Departure_Delay, avg(Arrival_Delay) AS Avg_Arrival_Delay
FROM clean GROUP BY floor(Distance / 500.0)
""")

BUSIEST_ROUTES = _over_clean("""
SELECT Origin_Airport, Destination_Airport, count(*) AS Flight_Count
FROM clean GROUP BY Origin_Airport, Destination_Airport
""")

ROUTE_DELAY_PROFILE = _over_clean(f"""
SELECT Origin_Airport, Destination_Airport, count(*) AS Flights,
       {_r('avg(Departure_Delay)', 2)} AS Avg_Departure_Delay,
       {_r('quantile_disc(Departure_Delay, 0.9)', 2)} AS P90_Delay,
       {_r('avg(Cancelled)', 4)} AS Cancellation_Rate,
       {_r('avg(CASE WHEN Departure_Delay > 60 THEN 1.0 ELSE 0.0 END)', 4)} AS High_Delay_Share,
       {_r('avg(Distance)', 0)} AS Avg_Distance
FROM clean GROUP BY Origin_Airport, Destination_Airport
""")

CARRIER_DELAY_BANDS = _over_clean("""
SELECT Airline, Airline_Name, count(*) AS Flights,
       count(*) FILTER (WHERE Departure_Delay <= 0) AS On_Time,
       count(*) FILTER (WHERE Departure_Delay > 0 AND Departure_Delay <= 30) AS Minor,
       count(*) FILTER (WHERE Departure_Delay > 30 AND Departure_Delay <= 60) AS Moderate,
       count(*) FILTER (WHERE Departure_Delay > 60) AS Severe,
       count(*) FILTER (WHERE Cancelled = 1) AS Cancelled_Flights
FROM clean GROUP BY Airline, Airline_Name
""")

CARRIER_SCORECARD = _over_clean(f"""
SELECT *, CAST(rank() OVER (ORDER BY Avg_Departure_Delay) AS INTEGER) AS Punctuality_Rank
FROM (SELECT Airline, Airline_Name, count(*) AS Flights,
             {_r('avg(Departure_Delay)', 2)} AS Avg_Departure_Delay,
             {_r('avg(Cancelled)', 4)} AS Cancellation_Rate,
             count(*) FILTER (WHERE Departure_Delay > 60) AS High_Delay_Flights,
             150.0 * sum(Departure_Delay) AS Est_Lost_Revenue
      FROM clean GROUP BY Airline, Airline_Name) s
""")

CARRIER_MONTH_PERFORMANCE = _over_clean(_CARRIER_MONTHS_BODY)

MONTH_OVER_MONTH = _over_clean(f"""
SELECT Airline, Month, Avg_Delay,
       lag(Month) OVER w AS Prev_Month, lag(Avg_Delay) OVER w AS Prev_Avg_Delay,
       lead(Month) OVER w AS Next_Month, lead(Avg_Delay) OVER w AS Next_Avg_Delay,
       Avg_Delay - lag(Avg_Delay) OVER w AS Change
FROM ({_CARRIER_MONTHS_BODY}) cm
WINDOW w AS (PARTITION BY Airline ORDER BY Month ASC NULLS FIRST)
""")

RUNNING_MONTHLY_STATS = _over_clean(f"""
SELECT Airline, Month, Flights, Avg_Delay,
       CAST(sum(Flights) OVER w AS BIGINT) AS Running_Flights, avg(Avg_Delay) OVER w AS Running_Avg_Delay,
       min(Avg_Delay) OVER w AS Running_Min_Delay, max(Avg_Delay) OVER w AS Running_Max_Delay
FROM ({_CARRIER_MONTHS_BODY}) cm
WINDOW w AS (PARTITION BY Airline ORDER BY Month ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

MONTHLY_CARRIER_RANKING = _over_clean(f"""
SELECT Month, Airline, Flights, Avg_Delay,
       CAST(dense_rank() OVER (PARTITION BY Month ORDER BY Avg_Delay) AS INTEGER) AS Month_Rank,
       count(*) OVER (PARTITION BY Month) AS Carriers_In_Month
FROM ({_CARRIER_MONTHS_BODY}) cm
""")

NORMALIZED_TRAVEL_SCORE = _over_clean(f"""
SELECT Month, {_month_label('Month')} AS Month_Label, Travel_Score,
       CASE WHEN max(Travel_Score) OVER () > min(Travel_Score) OVER ()
            THEN (Travel_Score - min(Travel_Score) OVER ()) / (max(Travel_Score) OVER () - min(Travel_Score) OVER ()) END
         AS Normalized_Score
FROM ({_SCORED_BODY}) s
""")

NUMBERED_WORST_CARRIERS = _over_clean(f"""
SELECT CAST(row_number() OVER (ORDER BY Avg_Departure_Delay DESC, Cancellation_Rate DESC, Airline ASC NULLS LAST) AS INTEGER) AS Position,
       Airline, Airline_Name, Avg_Departure_Delay, Cancellation_Rate, P95_Departure_Delay
FROM ({_WORST_BODY}) w
""")

ROUTE_RANK_IN_CARRIER = _over_clean(f"""
SELECT Airline, Airline_Name, Origin_Airport, Destination_Airport, Flight_Count, Avg_Delay,
       CAST(rank() OVER (PARTITION BY Airline ORDER BY Avg_Delay) AS INTEGER) AS Route_Rank
FROM ({_CARRIER_ROUTES_BODY}) r
""")

MOST_PUNCTUAL_CARRIERS = _over_clean(f"""
SELECT Airline, Airline_Name, Total_Flights, Avg_Departure_Delay, Cancellation_Rate
FROM ({_BENCHMARK_BODY}) b ORDER BY Avg_Departure_Delay ASC, Airline ASC NULLS LAST LIMIT 5
""")

MOST_DELAYED_CARRIERS = _over_clean(f"""
SELECT Airline, Airline_Name, Total_Flights, Avg_Departure_Delay, Cancellation_Rate
FROM ({_BENCHMARK_BODY}) b ORDER BY Avg_Departure_Delay DESC, Airline ASC NULLS LAST LIMIT 5
""")

_AIRPORT_LABEL = "Origin_Airport || ' (' || Origin_City || ')'"

BUSIEST_AIRPORTS = _over_clean(f"""
SELECT Origin_Airport, Origin_City, Origin_State, {_AIRPORT_LABEL} AS Airport_Label, Flight_Count, Avg_Departure_Delay
FROM ({_AIRPORTS_BODY}) a
ORDER BY Flight_Count DESC, Origin_Airport ASC NULLS LAST, Origin_City ASC NULLS LAST, Origin_State ASC NULLS LAST LIMIT 5
""")

MOST_DELAYED_AIRPORTS = _over_clean(f"""
SELECT Origin_Airport, Origin_City, Origin_State, {_AIRPORT_LABEL} AS Airport_Label, Flight_Count, Avg_Departure_Delay
FROM ({_AIRPORTS_BODY}) a
ORDER BY Avg_Departure_Delay DESC, Origin_Airport ASC NULLS LAST, Origin_City ASC NULLS LAST, Origin_State ASC NULLS LAST LIMIT 5
""")

TOP_TRAVEL_MONTHS = _over_clean(f"""
SELECT Month, Travel_Score, Rank, Avg_Delay, Cancellation_Rate
FROM ({_SCORED_BODY}) s ORDER BY Rank, Month ASC NULLS LAST LIMIT 5
""")

WORST_TRAVEL_MONTHS = _over_clean(f"""
SELECT Month, Travel_Score, Rank, Avg_Delay, Cancellation_Rate
FROM ({_SCORED_BODY}) s ORDER BY Rank DESC, Month DESC NULLS FIRST LIMIT 3
""")

TOP_HIGH_DELAY_ROUTES = _over_clean(f"""
SELECT * FROM ({_HIGH_ROUTES_BODY}) r
ORDER BY High_Delay_Count DESC, Origin_Airport ASC NULLS LAST, Destination_Airport ASC NULLS LAST LIMIT 5
""")

TOP_DELAYED_CARRIER_ROUTES = _over_clean(f"""
SELECT * FROM ({_CARRIER_ROUTES_BODY}) r
ORDER BY Avg_Delay DESC, Airline ASC NULLS LAST, Origin_Airport ASC NULLS LAST, Destination_Airport ASC NULLS LAST LIMIT 5
""")

CARRIER_DELAY_SPREAD = _over_clean(f"""
SELECT Airline, Avg_Departure_Delay, P95_Departure_Delay, Total_Flights / 5.0 AS Marker_Size,
       max(greatest(Avg_Departure_Delay, P95_Departure_Delay)) OVER () AS Axis_Max
FROM (SELECT * FROM ({_BENCHMARK_BODY}) b ORDER BY Avg_Departure_Delay DESC, Airline ASC NULLS LAST LIMIT 15) t
""")

CARRIER_REPORT = _over_clean(f"""
SELECT Airline_Name AS Airline, Total_Flights AS Flights, Avg_Departure_Delay AS Avg_Delay_m,
       P95_Departure_Delay AS P95_Delay_m, {_pct_text('Cancellation_Rate')} AS Cancel_Rate, Delay_StdDev AS Std_Dev
FROM ({_BENCHMARK_BODY}) b
""")

AIRPORT_REPORT = _over_clean(f"""
SELECT Origin_Airport AS Airport, Origin_City AS City, Flight_Count AS Flights,
       Avg_Departure_Delay AS Avg_Delay_m, P90_Delay AS P90_Delay_m, {_pct_text('Cancellation_Rate')} AS Cancel_Rate
FROM ({_AIRPORTS_BODY}) a
""")

TRAVEL_REPORT = _over_clean(f"""
SELECT {_month_label('Month')} AS Month, Travel_Score AS Score, Avg_Delay AS Avg_Delay_m,
       {_pct_text('Cancellation_Rate')} AS Cancel_Rate, Delay_StdDev AS Std_Dev
FROM ({_SCORED_BODY}) s
""")


def _fixed2(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NOT NULL THEN printf('%.2f', {_r(expr, 2)} + 0.0) END"


SUMMARY_METRIC_LABELS = _over_clean(f"""
SELECT unnest(['Total_Flights', 'Avg_Departure_Delay', 'Min_Delay', 'Max_Delay', 'Median_Delay',
               'P95_Delay', 'StdDev', 'Cancellation_Rate', 'Avg_Distance']) AS metric,
       unnest([format('{{:,}}', Total_Flights), {_fixed2('Avg_Departure_Delay')}, {_fixed2('Min_Delay')},
               {_fixed2('Max_Delay')}, {_fixed2('Median_Delay')}, {_fixed2('P95_Delay')}, {_fixed2('StdDev')},
               {_fixed2('Cancellation_Rate * 100.0')} || '%', {_fixed2('Avg_Distance')}]) AS value
FROM ({_SUMMARY_BODY}) s
""")

CARRIER_NAME_PREFIX = _over_clean(f"""
SELECT Airline, Airline_Name, upper(substr(Airline_Name, 1, 2)) AS Name_Prefix, Avg_Departure_Delay
FROM ({_BENCHMARK_BODY}) b
""")

QUICK_START_REPORT = _over_clean(f"""
SELECT arg_min_null(b.Airline_Name, (-b.Avg_Departure_Delay, b.Airline IS NULL, b.Airline)) AS Worst_Airline_Name,
       max(b.Avg_Departure_Delay) AS Worst_Avg_Delay,
       arg_min_null(b.Airline_Name, (b.Avg_Departure_Delay, b.Airline IS NULL, b.Airline)) AS Best_Airline_Name,
       min(b.Avg_Departure_Delay) AS Best_Avg_Delay,
       (SELECT arg_min_null(Month, (Travel_Score, Month IS NULL, Month)) FROM ({_SCORED_BODY}) s) AS Best_Month,
       (SELECT {_month_label('arg_min_null(Month, (Travel_Score, Month IS NULL, Month))')} FROM ({_SCORED_BODY}) s) AS Best_Month_Label,
       (SELECT min(Travel_Score) FROM ({_SCORED_BODY}) s) AS Best_Travel_Score,
       (SELECT count(*) FROM clean) AS Total_Flights
FROM ({_BENCHMARK_BODY}) b
""")

DASHBOARD_REFRESH = HEADLINE_METRICS

YEAR_MONTH_TRENDS = f"""
SELECT CAST(year(fl_date) AS INTEGER) AS Year, CAST(month(fl_date) AS INTEGER) AS Month, count(*) AS Flights,
       {_r('avg(dep_delay)', 2)} AS Avg_Delay, {_r('avg(arr_delay)', 2)} AS Avg_Arrival_Delay,
       {_r(f'avg({PARSED_CANCELLED})', 4)} AS Cancellation_Rate
FROM flight_records
WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay) AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
  AND {PARSED_CANCELLED} IS NOT NULL
GROUP BY year(fl_date), month(fl_date)
"""

DEPARTURE_HOUR_PROFILE = f"""
SELECT CAST(floor(crs_dep_time / 100) AS INTEGER) AS Dep_Hour, count(*) AS Flights,
       {_r('avg(dep_delay) FILTER (WHERE NOT isnan(dep_delay))', 2)} AS Avg_Departure_Delay,
       {_r('avg(CASE WHEN dep_delay > 60 THEN 1.0 ELSE 0.0 END) FILTER (WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay))', 4)} AS High_Delay_Share,
       {_r(f'avg({PARSED_CANCELLED})', 4)} AS Cancellation_Rate
FROM flight_records
WHERE {PARSED_CANCELLED} = 1 OR ({PARSED_CANCELLED} IS NOT NULL AND dep_delay IS NOT NULL AND NOT isnan(dep_delay)
  AND arr_delay IS NOT NULL AND NOT isnan(arr_delay))
GROUP BY floor(crs_dep_time / 100)
"""

CARRIER_ROUTE_MONTH_TRENDS = f"""
SELECT op_unique_carrier AS Airline, {_NAME_CASE} AS Airline_Name, origin AS Origin_Airport,
       dest AS Destination_Airport, CAST(year(fl_date) AS INTEGER) AS Year, CAST(month(fl_date) AS INTEGER) AS Month,
       count(*) AS Flights, {_r('avg(dep_delay) FILTER (WHERE NOT isnan(dep_delay))', 2)} AS Avg_Departure_Delay,
       {_r('avg(arr_delay) FILTER (WHERE NOT isnan(arr_delay))', 2)} AS Avg_Arrival_Delay, {_r(f'avg({PARSED_CANCELLED})', 4)} AS Cancellation_Rate
FROM flight_records
WHERE {PARSED_CANCELLED} = 1 OR ({PARSED_CANCELLED} IS NOT NULL AND dep_delay IS NOT NULL AND NOT isnan(dep_delay)
  AND arr_delay IS NOT NULL AND NOT isnan(arr_delay))
GROUP BY op_unique_carrier, origin, dest, year(fl_date), month(fl_date)
"""

DELAY_ESTIMATE_ACCURACY = """
WITH m AS (
  SELECT DISTINCT event_id, fl_date, carrier, flight_number, origin, upper(trim(status)) AS status,
         delay_minutes, event_time
  FROM flight_status_events),
f AS (
  SELECT fl_date, carrier, flight_number, origin,
         arg_max(delay_minutes, (event_time, event_id)) FILTER (WHERE status = 'DELAYED' AND delay_minutes IS NOT NULL) AS estimate,
         arg_max(delay_minutes, (event_time, event_id)) FILTER (WHERE status = 'DEPARTED' AND delay_minutes IS NOT NULL) AS actual
  FROM m GROUP BY fl_date, carrier, flight_number, origin)
SELECT carrier, origin, count(*) AS Flights, avg(actual - estimate) AS Mean_Error,
       avg(abs(actual - estimate)) AS Mean_Abs_Error
FROM f WHERE estimate IS NOT NULL AND actual IS NOT NULL
GROUP BY carrier, origin
"""

CARRIER_ON_TIME_RATE = f"""
SELECT Airline, Airline_Name, Flown, On_Time_Arrivals,
       CASE WHEN Flown > 0 THEN {_r('On_Time_Arrivals / Flown', 4)} END AS On_Time_Rate
FROM (SELECT op_unique_carrier AS Airline, {_NAME_CASE} AS Airline_Name,
             count(*) FILTER (WHERE {PARSED_CANCELLED} = 0) AS Flown,
             count(*) FILTER (WHERE {PARSED_CANCELLED} = 0 AND arr_delay < 15) AS On_Time_Arrivals
      FROM flight_records WHERE {PARSED_CANCELLED} IS NOT NULL GROUP BY op_unique_carrier) g
"""

CARRIER_PUNCTUAL_STREAKS = f"""
WITH days AS (
  SELECT op_unique_carrier, fl_date, avg(dep_delay) < 15 AS punctual
  FROM flight_records
  WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay) AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
    AND {PARSED_CANCELLED} IS NOT NULL
  GROUP BY op_unique_carrier, fl_date),
runs AS (
  SELECT op_unique_carrier, count(*) AS n, min(fl_date) AS a, max(fl_date) AS b
  FROM (SELECT op_unique_carrier, fl_date,
               fl_date - CAST(row_number() OVER (PARTITION BY op_unique_carrier ORDER BY fl_date) AS INTEGER) AS run
        FROM days WHERE punctual)
  GROUP BY op_unique_carrier, run),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY op_unique_carrier ORDER BY n DESC, a) = 1)
SELECT c.op_unique_carrier AS Airline, {_NAME_CASE.replace('op_unique_carrier', 'c.op_unique_carrier')} AS Airline_Name,
       coalesce(n, 0) AS streak_days, a AS first_date, b AS last_date
FROM (SELECT DISTINCT op_unique_carrier FROM days) c
LEFT JOIN best ON best.op_unique_carrier IS NOT DISTINCT FROM c.op_unique_carrier
"""

# -- strict script -------------------------------------------------------------
CARRIER_AVG_DELAY = _over_strict(
    "SELECT Airline, Airline_Name, avg(Departure_Delay) AS Avg_Departure_Delay FROM strict GROUP BY Airline, Airline_Name"
)
CARRIER_CANCEL_RATE = _over_strict(
    "SELECT Airline, Airline_Name, avg(Cancelled) AS Cancellation_Rate FROM strict GROUP BY Airline, Airline_Name"
)
AIRPORT_AVG_DELAY = _over_strict(
    "SELECT Origin_Airport, Origin_City, Origin_State, avg(Departure_Delay) AS Avg_Delay "
    "FROM strict GROUP BY Origin_Airport, Origin_City, Origin_State"
)
AIRPORT_FLIGHT_COUNTS = _over_strict(
    "SELECT Origin_Airport, Origin_City, Origin_State, count(*) AS Flight_Count "
    "FROM strict GROUP BY Origin_Airport, Origin_City, Origin_State"
)
MONTHLY_AVG_DELAY = _over_strict("SELECT Month, avg(Departure_Delay) AS Avg_Delay FROM strict GROUP BY Month")
CARRIER_HIGH_DELAY_COUNTS = _over_strict(
    "SELECT Airline, Airline_Name, count(*) AS count FROM strict WHERE Departure_Delay > 60 GROUP BY Airline, Airline_Name"
)
STRICT_SCRIPT_RUN = _over_strict(
    "SELECT Airline, Airline_Name, avg(Departure_Delay) AS Avg_Departure_Delay, avg(Cancelled) AS Cancellation_Rate "
    "FROM strict GROUP BY Airline, Airline_Name"
)

# -- profiles, checks, joins, SQL, files -----------------------------------------
_RAW_COLUMN_NAMES = (
    "['row_id', 'fl_date', 'op_unique_carrier', 'op_carrier_fl_num', 'crs_dep_time', 'origin', "
    "'origin_city_name', 'origin_state_nm', 'dest', 'dest_city_name', 'dest_state_nm', 'dep_delay', "
    "'arr_delay', 'cancelled', 'month', 'distance', 'source_file', 'ingested_at', 'remarks']"
)
_CLEAN_COLUMN_NAMES = (
    "['Airline', 'Origin_Airport', 'Origin_City', 'Origin_State', 'Destination_Airport', 'Destination_City', "
    "'Destination_State', 'Departure_Delay', 'Arrival_Delay', 'Cancelled', 'Month', 'Distance', 'Airline_Name']"
)

TABLE_SHAPE = _over_clean(f"""
SELECT 'raw' AS stage, (SELECT count(*) FROM flight_records) AS rows, 19 AS columns, {_RAW_COLUMN_NAMES} AS column_names
UNION ALL
SELECT 'clean', (SELECT count(*) FROM clean), 13, {_CLEAN_COLUMN_NAMES}
""")

DATASET_PROFILE = f"""
SELECT count(*) AS Total_Records, count(DISTINCT op_unique_carrier) AS Unique_Airlines,
       count(DISTINCT origin) AS Unique_Origins, count(DISTINCT dest) AS Unique_Destinations,
       count(*) FILTER (WHERE {PARSED_CANCELLED} = 1) AS Cancelled_Flights,
       100.0 * avg({PARSED_CANCELLED}) AS Cancelled_Pct,
       avg(dep_delay) FILTER (WHERE NOT isnan(dep_delay)) AS Avg_Departure_Delay,
       avg(arr_delay) FILTER (WHERE NOT isnan(arr_delay)) AS Avg_Arrival_Delay,
       min(dep_delay) FILTER (WHERE NOT isnan(dep_delay)) AS Min_Departure_Delay,
       max(dep_delay) FILTER (WHERE NOT isnan(dep_delay)) AS Max_Departure_Delay,
       stddev_samp(dep_delay) FILTER (WHERE NOT isnan(dep_delay)) AS StdDev_Departure_Delay
FROM flight_records
"""

DELIVERY_LAG_PROFILE = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS Ingest_Date, count(*) AS Rows,
       count(*) FILTER (WHERE date_diff('day', fl_date, CAST(timezone('UTC', ingested_at) AS DATE)) >= 5) AS Late_Rows,
       avg(date_diff('day', fl_date, CAST(timezone('UTC', ingested_at) AS DATE))) AS Avg_Lag_Days,
       CAST(max(date_diff('day', fl_date, CAST(timezone('UTC', ingested_at) AS DATE))) AS INTEGER) AS Max_Lag_Days
FROM flight_records
GROUP BY CAST(timezone('UTC', ingested_at) AS DATE)
"""

CORRECTION_PROFILE = f"""
WITH rows AS (
  SELECT DISTINCT fl_date, upper(trim(op_unique_carrier)) AS carrier, op_carrier_fl_num, origin, row_id,
         {PARSED_CANCELLED} AS cancelled, ingested_at
  FROM flight_records
  WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL),
firsts AS (
  SELECT fl_date, carrier, op_carrier_fl_num, origin,
         arg_min_null(row_id, (ingested_at, row_id)) AS first_row_id,
         arg_min_null(cancelled, (ingested_at, row_id)) AS first_cancelled
  FROM rows GROUP BY fl_date, carrier, op_carrier_fl_num, origin)
SELECT CAST(timezone('UTC', r.ingested_at) AS DATE) AS Ingest_Date, count(*) AS Deliveries,
       count(*) FILTER (WHERE r.row_id <> f.first_row_id) AS Corrections,
       count(*) FILTER (WHERE r.row_id <> f.first_row_id AND r.cancelled IS DISTINCT FROM f.first_cancelled) AS Cancelled_Flips
FROM rows r JOIN firsts f USING (fl_date, carrier, op_carrier_fl_num, origin)
GROUP BY CAST(timezone('UTC', r.ingested_at) AS DATE)
"""

_KNOWN_CODES = "(" + ", ".join(f"'{c}'" for c in CARRIER_NAMES) + ")"

FLIGHT_QUALITY_CHECKS = f"""
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE dep_delay IS NULL OR isnan(dep_delay)) AS missing_dep_delay,
    count(*) FILTER (WHERE arr_delay IS NULL OR isnan(arr_delay)) AS missing_arr_delay,
    count(*) FILTER (WHERE {PARSED_CANCELLED} IS NULL OR {PARSED_CANCELLED} NOT IN (0, 1)) AS bad_cancelled,
    count(*) FILTER (WHERE month IS NULL OR month NOT BETWEEN 1 AND 12) AS bad_month,
    count(*) FILTER (WHERE month BETWEEN 1 AND 12 AND month <> month(fl_date)) AS month_date_mismatch,
    count(*) FILTER (WHERE op_unique_carrier IS NULL OR op_unique_carrier NOT IN {_KNOWN_CODES}) AS unknown_carrier,
    count(*) FILTER (WHERE origin IS NULL OR dest IS NULL) AS missing_airport,
    count(*) FILTER (WHERE origin = dest) AS same_airport,
    count(*) FILTER (WHERE distance IS NULL OR isnan(distance) OR distance <= 0) AS bad_distance,
    count(*) - count(DISTINCT row_id) AS repeated_row
  FROM flight_records)
SELECT check_name, failed_rows, CASE WHEN total > 0 THEN failed_rows / total END AS failed_share
FROM (UNPIVOT c ON missing_dep_delay, missing_arr_delay, bad_cancelled, bad_month, month_date_mismatch,
      unknown_carrier, missing_airport, same_airport, bad_distance, repeated_row
      INTO NAME check_name VALUE failed_rows)
"""

AIRPORT_ENRICHMENT = _over_clean("""
SELECT f.Airline, f.Origin_Airport, f.Destination_Airport, f.Departure_Delay, f.Arrival_Delay,
       o.airport_name AS Origin_Airport_Name, o.state_name AS Origin_Region,
       o.latitude AS Origin_Latitude, o.longitude AS Origin_Longitude,
       d.airport_name AS Dest_Airport_Name, d.state_name AS Dest_Region,
       d.latitude AS Dest_Latitude, d.longitude AS Dest_Longitude
FROM clean f LEFT JOIN airports o ON o.airport_code = f.Origin_Airport
             LEFT JOIN airports d ON d.airport_code = f.Destination_Airport
""")

AIRPORT_DELAY_BALANCE = _over_clean("""
, sides AS (
  SELECT Origin_Airport AS code, 1 AS dep, Departure_Delay AS delay FROM clean WHERE Origin_Airport IS NOT NULL
  UNION ALL
  SELECT Destination_Airport, 0, Arrival_Delay FROM clean WHERE Destination_Airport IS NOT NULL)
SELECT s.code AS Airport, a.airport_name AS Airport_Name,
       count(*) FILTER (WHERE dep = 1) AS Departures, avg(delay) FILTER (WHERE dep = 1) AS Avg_Departure_Delay,
       count(*) FILTER (WHERE dep = 0) AS Arrivals, avg(delay) FILTER (WHERE dep = 0) AS Avg_Arrival_Delay
FROM sides s LEFT JOIN airports a ON a.airport_code = s.code
GROUP BY s.code, a.airport_name
""")

SQL_OVER_FLIGHTS = _over_clean("""
SELECT Airline AS airline, count(*) AS flights, avg(Departure_Delay) AS avg_delay
FROM clean WHERE Departure_Delay > 60 GROUP BY Airline
""")

PARQUET_SCAN = "SELECT * FROM flight_records"

CSV_EXPORT = CLEAN_FLIGHTS
JSON_EXPORT = AIRPORT_FLIGHT_COUNTS
FLIGHTS_TO_PARQUET = CANONICAL_FLIGHTS_SQL

# -- current flights: the newest delivery of each flight ------------------------------

_CURRENT = f"""
WITH current_flights AS (
  SELECT * EXCLUDE (cancelled), upper(trim(op_unique_carrier)) AS carrier, {PARSED_CANCELLED} AS cancelled
  FROM flight_records
  WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fl_date, upper(trim(op_unique_carrier)), op_carrier_fl_num, origin
                             ORDER BY ingested_at DESC, row_id DESC) = 1)
"""

CANCELLATION_RATES = f"""{_CURRENT}
, known AS (SELECT * FROM current_flights WHERE cancelled IS NOT NULL)
, levels AS (
  SELECT 'all' AS level, 'all' AS value, cancelled FROM known
  UNION ALL SELECT 'carrier', carrier, cancelled FROM known
  UNION ALL SELECT 'origin', origin, cancelled FROM known
  UNION ALL SELECT 'month', CAST(month(fl_date) AS VARCHAR), cancelled FROM known)
SELECT level, value, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights,
       count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancellation_rate
FROM levels GROUP BY level, value
"""

REBOOKING_OPTIONS = f"""{_CURRENT}
, timed AS (
  SELECT fl_date, carrier, op_carrier_fl_num AS flight_number, origin, dest, cancelled,
         fl_date + to_minutes(CAST(crs_dep_time // 100 * 60 + crs_dep_time % 100 AS BIGINT)) AS planned
  FROM current_flights)
SELECT c.fl_date, c.carrier, c.flight_number, c.origin, c.dest, o.fl_date, o.carrier, o.flight_number,
       date_diff('minute', c.planned, o.planned) AS wait_minutes
FROM timed c LEFT JOIN timed o ON o.cancelled = 0 AND o.origin = c.origin AND o.dest = c.dest AND o.planned > c.planned
WHERE c.cancelled = 1
QUALIFY row_number() OVER (PARTITION BY c.fl_date, c.carrier, c.flight_number, c.origin
                           ORDER BY o.planned NULLS LAST, o.carrier, o.flight_number) = 1
"""

MISSED_CONNECTIONS = """
WITH last AS (
  SELECT fl_date, carrier, flight_number, origin, upper(trim(status)) AS status,
         arg_max({'dest': dest, 'delay': delay_minutes, 'time': event_time}, (event_time, event_id)) AS m
  FROM flight_status_events GROUP BY ALL)
, moves AS (
  SELECT carrier, origin, m.dest AS dest, status, m.time AS actual,
         m.time - to_microseconds(CAST(round(m.delay * 60000000) AS BIGINT)) AS planned
  FROM last WHERE m.delay IS NOT NULL AND NOT isnan(m.delay))
SELECT a.carrier, a.dest AS airport, count(*) AS connections,
       count(*) FILTER (WHERE d.actual - a.actual < INTERVAL 45 MINUTE) AS missed_connections,
       count(*) FILTER (WHERE d.actual - a.actual < INTERVAL 45 MINUTE) / count(*) AS missed_share
FROM moves a JOIN moves d ON d.carrier = a.carrier AND d.origin = a.dest AND d.dest <> a.origin
     AND d.planned BETWEEN a.planned + INTERVAL 45 MINUTE AND a.planned + INTERVAL 240 MINUTE
WHERE a.status = 'ARRIVED' AND d.status = 'DEPARTED'
GROUP BY a.carrier, a.dest
"""

FLIGHT_VERSION_HISTORY = f"""
WITH versions AS (
  SELECT DISTINCT fl_date, upper(trim(op_unique_carrier)) AS carrier, op_carrier_fl_num, origin, row_id, ingested_at,
         dep_delay, arr_delay, {PARSED_CANCELLED} AS cancelled
  FROM flight_records
  WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL)
SELECT fl_date, carrier, op_carrier_fl_num, origin, row_id, row_number() OVER w AS version,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to, dep_delay, arr_delay, cancelled
FROM versions WINDOW w AS (PARTITION BY fl_date, carrier, op_carrier_fl_num, origin ORDER BY ingested_at, row_id)
"""

INCREMENTAL_CARRIER_MONTHS = f"""{_CURRENT}
, marked AS (
  SELECT *, dep_delay IS NOT NULL AND NOT isnan(dep_delay) AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
            AND cancelled IS NOT NULL AS timed
  FROM current_flights)
SELECT carrier, year(fl_date) AS year, month(fl_date) AS month, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights, count(*) FILTER (WHERE timed) AS timed_flights,
       avg(dep_delay) FILTER (WHERE timed) AS avg_dep_delay, avg(arr_delay) FILTER (WHERE timed) AS avg_arr_delay
FROM marked GROUP BY carrier, year(fl_date), month(fl_date)
"""
