"""DuckDB SQL fragments that state the line rules independently of the Spark code.

They are used as reference SQL over views named ``meter_lines``, ``meter_feed`` and
``meters``.  ``CLASSIFIED_LINES`` classifies every line; ``READINGS`` keeps the valid ones.
"""

CLASSIFIED_LINES = r"""
split_lines AS (
  SELECT meter_id, source_file, line_no, landed_at, line,
         string_split(line, ';') AS f
  FROM meter_lines
),
shaped AS (
  SELECT *,
    len(f) AS nf,
    regexp_matches(coalesce(f[1], ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') AS date_shape,
    regexp_matches(coalesce(f[2], ''), '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$') AS time_shape
  FROM split_lines
),
parted AS (
  SELECT *,
    CASE WHEN date_shape THEN TRY_CAST(regexp_extract(f[1], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER) END AS yy,
    CASE WHEN date_shape THEN TRY_CAST(regexp_extract(f[1], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER) END AS mo,
    CASE WHEN date_shape THEN TRY_CAST(regexp_extract(f[1], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER) END AS dd,
    CASE WHEN time_shape THEN TRY_CAST(regexp_extract(f[2], '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) END AS hh,
    CASE WHEN time_shape THEN TRY_CAST(regexp_extract(f[2], '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER) END AS mi,
    CASE WHEN time_shape THEN TRY_CAST(regexp_extract(f[2], '^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) END AS ss,
    [TRY_CAST(nullif(regexp_extract(coalesce(f[i], ''),
        '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE)
     FOR i IN range(3, 10)] AS v
  FROM shaped
),
dated AS (
  SELECT *,
    (yy IS NOT NULL AND TRY_CAST(printf('%04d-%02d-%02d', yy, mo, dd) AS DATE) IS NOT NULL
       AND day(TRY_CAST(printf('%04d-%02d-%02d', yy, mo, dd) AS DATE)) = dd
       AND month(TRY_CAST(printf('%04d-%02d-%02d', yy, mo, dd) AS DATE)) = mo) AS date_ok,
    (hh IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss <= 59) AS time_ok
  FROM parted
),
classified AS (
  SELECT meter_id, source_file, line_no, landed_at, line,
    CASE
      WHEN contains(line, '?') THEN 'missing'
      WHEN contains(line, 'Global_active_power;Global_reactive_power') THEN 'header'
      WHEN nf < 9 OR NOT date_ok OR NOT time_ok
           OR list_count(v) < 7 THEN 'bad'
      ELSE 'valid'
    END AS line_class,
    CASE
      WHEN contains(line, '?') OR contains(line, 'Global_active_power;Global_reactive_power') THEN NULL
      WHEN nf < 9 THEN 'fields'
      WHEN NOT date_ok THEN 'date'
      WHEN NOT time_ok THEN 'time'
      WHEN list_count(v) < 7 THEN 'number'
    END AS reason,
    CASE WHEN date_ok AND time_ok THEN make_timestamp(yy, mo, dd, hh, mi, ss) END AS line_ts,
    v
  FROM dated
)
"""

READINGS = CLASSIFIED_LINES + r""",
readings AS (
  SELECT meter_id, source_file, line_no, line_ts AS ts,
         v[1] AS active_kw, v[2] AS reactive_kvar, v[3] AS voltage_v, v[4] AS intensity_a,
         v[5] AS sub1_wh, v[6] AS sub2_wh, v[7] AS sub3_wh
  FROM classified WHERE line_class = 'valid'
)
"""

HOURLY = READINGS + r""",
hourly AS (
  SELECT meter_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
         count(*) AS n_readings,
         sum(active_kw) AS active_kw_sum, sum(reactive_kvar) AS reactive_kvar_sum,
         avg(voltage_v) AS voltage_v, avg(intensity_a) AS intensity_a,
         sum(sub1_wh) AS sub1_wh, sum(sub2_wh) AS sub2_wh, sum(sub3_wh) AS sub3_wh,
         sum(active_kw) * 1000 / 60 AS energy_wh,
         sum(sub1_wh) + sum(sub2_wh) + sum(sub3_wh) AS metered_wh
  FROM readings GROUP BY 1, 2, 3
),
priced AS (
  SELECT *,
    CAST(CASE WHEN hour <= 4 OR hour BETWEEN 10 AND 15 THEN 4
              WHEN hour IN (5, 6, 16, 17, 18, 19, 22, 23) THEN 6
              WHEN hour BETWEEN 7 AND 9 THEN 12
              ELSE 10 END AS DOUBLE) AS rate
  FROM hourly
),
priced_hours AS (
  SELECT *, metered_wh * rate / 1000 AS cost FROM priced
)
"""

LATEST_FEED = r"""
latest_feed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn
    FROM meter_feed
  ) WHERE rn = 1
)
"""

ALL_READINGS = READINGS + "," + LATEST_FEED + r""",
all_readings AS (
  SELECT meter_id, 'file' AS channel, ts, active_kw, reactive_kvar, voltage_v, intensity_a,
         sub1_wh, sub2_wh, sub3_wh FROM readings
  UNION ALL
  SELECT meter_id, 'feed' AS channel, ts, active_kw, reactive_kvar, voltage_v, intensity_a,
         sub1_wh, sub2_wh, sub3_wh FROM latest_feed
  WHERE active_kw IS NOT NULL AND reactive_kvar IS NOT NULL AND voltage_v IS NOT NULL
    AND intensity_a IS NOT NULL AND sub1_wh IS NOT NULL AND sub2_wh IS NOT NULL AND sub3_wh IS NOT NULL
)
"""

REGISTRY = r"""
registry AS (
  SELECT meter_id, lower(trim(region)) AS region, channel, installed_on, removed_on FROM meters
)
"""
