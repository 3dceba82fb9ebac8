WITH t AS (
  SELECT CAST(event_id AS VARCHAR) AS event_id, CAST(property_id AS VARCHAR) AS property_id,
         login_name, ip_address, user_agent, outcome,
         CAST(event_time AS VARCHAR) AS event_time, CAST(ingested_at AS VARCHAR) AS ingested_at,
         session_info
  FROM login_events),
long AS (
  SELECT * FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN
    (event_id, property_id, login_name, ip_address, user_agent, outcome, event_time,
     ingested_at, session_info))),
d AS (SELECT DISTINCT column_name, value FROM long)
SELECT 'login_events' AS table_name, column_name, CAST(rk AS INTEGER) AS sample_rank,
       value AS sample_value
FROM (SELECT *, row_number() OVER (PARTITION BY column_name
        ORDER BY value COLLATE "C" ASC NULLS FIRST) AS rk FROM d)
WHERE rk <= 5
