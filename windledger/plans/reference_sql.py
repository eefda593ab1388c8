"""Reference SQL for the history jobs, written for DuckDB over the raw extracts.

Each constant states what one job returns as a single plain SQL query over
views named like the source relations. Tests run it with DuckDB on small
inputs and compare it with the Spark job, so the two are independent
statements of the same rules. Stored timestamps are instants; every one is
turned into a UTC wall-clock value with ``timezone('UTC', ...)``. The run time
``as_of`` is ``now()``; stored end dates lie far from any run time.
"""

from __future__ import annotations

# Leading or trailing Unicode white space, as RE2 character classes: ASCII
# controls tab to carriage return, next line, and every Unicode separator.
_EDGE_SPACE = r"'^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$'"

# Shared stages, from typed sources to the cleaned series.
_STAGES = f"""
gens AS (
  SELECT gen_id, gen_name, gen_full_name, capacity, timezone('UTC', end_date) AS end_date
  FROM wind_generator),
active AS (
  SELECT * FROM gens WHERE end_date IS NULL OR end_date > timezone('UTC', now())),
metered_ids AS (SELECT DISTINCT gen_id FROM gen_metered_data),
active_metered AS (SELECT * FROM active WHERE gen_id IN (SELECT gen_id FROM metered_ids)),
used_locs AS (
  SELECT loc_id FROM gen_frcstr_loc_map UNION SELECT loc_id FROM spf_frcstr_loc_station_map),
named AS (
  SELECT loc_id, loc_name FROM weather_locations WHERE loc_id IN (SELECT loc_id FROM used_locs)),
stations AS (
  SELECT s.loc_id, s.station_id, d.stnum, d.stname, d.stcode
  FROM spf_frcstr_loc_station_map s LEFT JOIN vweath_dict d ON d.stnum = s.station_id
  WHERE s.station_id IS NOT NULL),
directory AS (
  SELECT n.loc_id, n.loc_name, s.stnum,
         regexp_replace(s.stname, {_EDGE_SPACE}, '', 'g') AS stname,
         regexp_replace(s.stcode, {_EDGE_SPACE}, '', 'g') AS stcode,
         s.station_id
  FROM named n LEFT JOIN stations s ON s.loc_id = n.loc_id),
mappings AS (
  SELECT DISTINCT m.gen_id, m.frcstr_id, m.loc_id, d.station_id, g.gen_name, g.capacity
  FROM gen_frcstr_loc_map m
  JOIN active g ON g.gen_id = m.gen_id
  JOIN directory d ON d.loc_id = m.loc_id),
meter_typed AS (
  SELECT gen_id,
         CASE WHEN regexp_full_match(metered_datetime,
                   '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?')
              THEN try_cast(metered_datetime AS TIMESTAMP) END AS datetime,
         CASE WHEN isnan(gen_mw) THEN NULL WHEN gen_mw <= 0 THEN 0.0 ELSE gen_mw END AS gen_mw,
         src_seq
  FROM gen_metered_data),
meter AS (SELECT * FROM meter_typed WHERE datetime >= TIMESTAMP '2011-01-01'),
meter_last AS (
  SELECT gen_id, datetime, gen_mw FROM meter
  QUALIFY row_number() OVER (PARTITION BY gen_id, datetime ORDER BY src_seq DESC) = 1),
obs AS (
  SELECT stnum,
         CASE WHEN gtime BETWEEN 0 AND 2400 AND gtime % 100 <= 59
              THEN try_strptime(CAST(gdate AS VARCHAR), '%Y%m%d')
                   + to_hours(gtime // 100) + to_minutes(gtime % 100) END AS datetime,
         CASE WHEN isnan(ws) THEN NULL ELSE ws * CAST(0.514444 AS DOUBLE) END AS ws,
         src_seq
  FROM vactweather WHERE gdate >= 20110101),
obs_last AS (
  SELECT stnum, datetime, ws FROM obs WHERE datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stnum, datetime ORDER BY src_seq DESC) = 1),
fc AS (
  SELECT loc_id, timezone('UTC', target_datetime) AS datetime,
         timezone('UTC', frcst_datetime) AS frcst_datetime,
         CASE WHEN isnan(f_ws_mean) THEN NULL ELSE f_ws_mean END AS ws, src_seq
  FROM weather_frcst_data
  WHERE target_datetime > frcst_datetime
    AND target_datetime < frcst_datetime + INTERVAL 6 HOUR),
fc_latest AS (
  SELECT * FROM fc
  QUALIFY rank() OVER (PARTITION BY loc_id, datetime ORDER BY frcst_datetime DESC) = 1),
fc_last AS (
  SELECT loc_id, datetime, ws FROM fc_latest
  QUALIFY row_number() OVER (PARTITION BY loc_id, datetime ORDER BY src_seq DESC) = 1),
wind AS (
  SELECT 'S' AS kind, stnum AS id, datetime, ws FROM obs_last
  UNION ALL SELECT 'L', loc_id, datetime, ws FROM fc_last),
aligned AS (
  SELECT m.gen_id, m.frcstr_id, m.loc_id, m.station_id, m.gen_name, m.capacity,
         r.datetime, w.ws, r.gen_mw
  FROM mappings m
  JOIN meter_last r ON r.gen_id = m.gen_id
  JOIN wind w ON w.kind = CASE WHEN m.station_id IS NULL THEN 'L' ELSE 'S' END
             AND w.id = coalesce(m.station_id, m.loc_id)
             AND w.datetime = r.datetime),
pair_counts AS (
  SELECT gen_id, frcstr_id, loc_id, station_id, count(*) AS n_rows
  FROM aligned GROUP BY ALL),
chosen AS (
  SELECT * FROM pair_counts
  QUALIFY row_number() OVER (PARTITION BY gen_id
          ORDER BY frcstr_id DESC, loc_id DESC, station_id DESC NULLS LAST) = 1),
series AS (
  SELECT a.* FROM aligned a JOIN chosen c
    ON a.gen_id = c.gen_id AND a.frcstr_id = c.frcstr_id AND a.loc_id = c.loc_id
   AND a.station_id IS NOT DISTINCT FROM c.station_id),
flagged AS (
  SELECT *, row_number() OVER w AS rn, lag(gen_mw) OVER w AS prev_mw
  FROM series WINDOW w AS (PARTITION BY gen_id ORDER BY datetime)),
flat AS (SELECT * FROM flagged WHERE rn = 1 OR gen_mw <> prev_mw OR gen_mw = capacity),
cal AS (
  SELECT DISTINCT sett_date, sett_period, timezone('UTC', gmt_prd_dtm) AS p
  FROM general_date_times),
units AS (
  SELECT bmu_id, ngc_bmu_id, fuel_i, timezone('UTC', datetime_from) AS dt_from,
         timezone('UTC', datetime_to) AS dt_to
  FROM bm_units),
acc AS (
  SELECT a.bmu_id, c.p + INTERVAL 30 MINUTE AS datetime
  FROM baar_bidoffer_acceptance a
  JOIN cal c ON c.sett_date = a.sett_date AND c.sett_period = a.sett_period
  JOIN units u ON u.bmu_id = a.bmu_id AND u.fuel_i = 'WIND'
              AND u.dt_from <= c.p AND c.p <= u.dt_to
  WHERE a.qab < 0 AND c.p >= TIMESTAMP '2011-01-01'),
eligible AS (
  SELECT DISTINCT bmu_id FROM units
  WHERE fuel_i = 'WIND'
    AND bmu_id IN (SELECT ngc_bmu_id FROM units WHERE ngc_bmu_id IS NOT NULL)),
cst AS (
  SELECT v.bmu_id, c.p + INTERVAL 30 MINUTE AS datetime
  FROM vw_cst_bid_units v
  JOIN cal c ON c.sett_date = v.sett_date AND c.sett_period = v.sett_period
  WHERE v.bmu_id IN (SELECT bmu_id FROM eligible)),
after_acc AS (
  SELECT * FROM flat f
  WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.bmu_id = f.gen_name AND acc.datetime = f.datetime)),
final AS (
  SELECT * FROM after_acc f
  WHERE NOT EXISTS (
    SELECT 1 FROM cst
    WHERE cst.bmu_id = f.gen_name AND cst.datetime = f.datetime
      AND cst.bmu_id IN (SELECT bmu_id FROM acc))),
final_ungated AS (
  SELECT * FROM after_acc f
  WHERE NOT EXISTS (SELECT 1 FROM cst WHERE cst.bmu_id = f.gen_name AND cst.datetime = f.datetime))
"""

_WITH = "WITH" + _STAGES

CLEAN_HISTORY = _WITH + """
SELECT datetime, ws, gen_mw, gen_id, capacity FROM final
"""

CLEAN_HISTORY_UNGATED = _WITH + """
SELECT datetime, ws, gen_mw, gen_id, capacity FROM final_ungated
"""

EXTRACTION_STATUS = _WITH + """
, cat AS (SELECT DISTINCT m.gen_id FROM gen_frcstr_loc_map m JOIN directory d ON d.loc_id = m.loc_id),
  n_final AS (SELECT gen_id, count(*) AS n FROM final GROUP BY gen_id)
SELECT g.gen_id,
       CASE WHEN g.gen_id NOT IN (SELECT gen_id FROM cat) THEN 'no_location'
            WHEN g.gen_id NOT IN (SELECT gen_id FROM chosen) THEN 'no_overlap'
            WHEN f.n IS NULL THEN 'all_excluded'
            ELSE 'ok' END AS status,
       coalesce(f.n, 0) AS n_rows
FROM active_metered g LEFT JOIN n_final f ON f.gen_id = g.gen_id
"""

ALIGN_WIND_OUTPUT = _WITH + """
SELECT gen_id, frcstr_id, loc_id, station_id, datetime, ws, gen_mw FROM aligned
"""

PICK_MAPPING = _WITH + """
SELECT gen_id, frcstr_id, loc_id, station_id, n_rows FROM chosen
"""

CLEANING_STAGE_COUNTS = _WITH + """
, c_meter AS (SELECT gen_id, count(*) AS n FROM meter GROUP BY 1),
  c_dedup AS (SELECT gen_id, count(*) AS n FROM meter_last GROUP BY 1),
  c_flat AS (SELECT gen_id, count(*) AS n FROM flat GROUP BY 1),
  c_acc AS (SELECT gen_id, count(*) AS n FROM after_acc GROUP BY 1),
  c_final AS (SELECT gen_id, count(*) AS n FROM final GROUP BY 1)
SELECT g.gen_id,
       coalesce(c_meter.n, 0) AS n_meter, coalesce(c_dedup.n, 0) AS n_dedup,
       coalesce(chosen.n_rows, 0) AS n_aligned, coalesce(c_flat.n, 0) AS n_flat,
       coalesce(c_acc.n, 0) AS n_after_acceptance, coalesce(c_final.n, 0) AS n_final
FROM active_metered g
LEFT JOIN c_meter USING (gen_id) LEFT JOIN c_dedup USING (gen_id)
LEFT JOIN chosen USING (gen_id) LEFT JOIN c_flat USING (gen_id)
LEFT JOIN c_acc USING (gen_id) LEFT JOIN c_final USING (gen_id)
"""

GENERATOR_CATALOGUE = _WITH + f"""
, gl AS (
  SELECT DISTINCT g.gen_id, g.gen_name, g.gen_full_name, g.capacity, m.frcstr_id, m.loc_id
  FROM active_metered g JOIN gen_frcstr_loc_map m ON m.gen_id = g.gen_id)
SELECT gl.gen_id, gl.gen_name,
       regexp_replace(gl.gen_full_name, {_EDGE_SPACE}, '', 'g') AS gen_full_name,
       gl.capacity, gl.frcstr_id, gl.loc_id, d.loc_name, d.stnum, d.stname, d.stcode, d.station_id
FROM gl JOIN directory d ON d.loc_id = gl.loc_id
"""

LOCATION_DIRECTORY = _WITH + """
SELECT loc_id, loc_name, stnum, stname, stcode, station_id FROM directory
"""

OBSERVED_WIND = _WITH + """
SELECT stnum, datetime, ws, src_seq FROM obs WHERE datetime IS NOT NULL
"""

FORECAST_WIND = _WITH + """
SELECT loc_id, datetime, frcst_datetime, ws, src_seq FROM fc_latest
"""

METERED_OUTPUT = _WITH + """
SELECT gen_id, datetime, gen_mw, src_seq FROM meter
"""

ACCEPTANCE_PERIODS = _WITH + """
SELECT bmu_id, datetime FROM acc
"""

CONSTRAINT_PERIODS = _WITH + """
SELECT bmu_id, datetime FROM cst
"""

DROP_FLATLINES = _WITH + """
, s AS (
  SELECT r.gen_id, r.datetime, r.gen_mw, g.capacity,
         row_number() OVER w AS rn, lag(r.gen_mw) OVER w AS prev_mw
  FROM meter_last r JOIN gens g ON g.gen_id = r.gen_id
  WINDOW w AS (PARTITION BY r.gen_id ORDER BY r.datetime))
SELECT gen_id, datetime, gen_mw FROM s WHERE rn = 1 OR gen_mw <> prev_mw OR gen_mw = capacity
"""

CURTAILMENT_BY_MONTH = _WITH + """
, lost AS (
  SELECT gen_id, strftime(datetime, '%Y-%m') AS month, 1 AS a, 0 AS c FROM flat
  WHERE (gen_id, datetime) NOT IN (SELECT gen_id, datetime FROM after_acc)
  UNION ALL
  SELECT gen_id, strftime(datetime, '%Y-%m'), 0, 1 FROM after_acc
  WHERE (gen_id, datetime) NOT IN (SELECT gen_id, datetime FROM final))
SELECT gen_id, month, sum(a)::BIGINT AS n_acceptance, sum(c)::BIGINT AS n_constraint
FROM lost GROUP BY ALL
"""

DAILY_ENERGY = _WITH + """
SELECT gen_id, CAST(datetime - INTERVAL 30 MINUTE AS DATE) AS day,
       sum(gen_mw * 0.5) AS energy_mwh, count(*) AS n_periods
FROM final WHERE gen_mw IS NOT NULL GROUP BY ALL
"""

CAPACITY_FACTOR_MONTHLY = _WITH + """
SELECT gen_id, strftime(datetime, '%Y-%m') AS month, count(*) AS n_rows, avg(gen_mw) AS mean_mw,
       CASE WHEN any_value(capacity) IS NULL OR any_value(capacity) = 0 THEN NULL
            ELSE avg(gen_mw) / any_value(capacity) END AS capacity_factor
FROM final WHERE gen_mw IS NOT NULL GROUP BY gen_id, month
"""

FLEET_OUTPUT_BY_PERIOD = _WITH + """
SELECT datetime, sum(gen_mw) AS total_mw, count(*) AS n_generators, avg(ws) AS mean_ws
FROM final GROUP BY datetime
"""

POWER_CURVE_BINS = _WITH + """
SELECT gen_id, CAST(floor(ws / 0.5) AS INTEGER) AS bin, count(*) AS n,
       avg(ws) AS mean_ws, avg(gen_mw) AS mean_mw,
       CASE WHEN any_value(capacity) IS NULL OR any_value(capacity) = 0 THEN NULL
            ELSE avg(gen_mw) / any_value(capacity) END AS cf
FROM final WHERE ws IS NOT NULL AND gen_mw IS NOT NULL GROUP BY gen_id, bin
"""

WIND_OUTPUT_CORRELATION = _WITH + """
SELECT gen_id, count(*) AS n,
       CASE WHEN count(*) < 3 OR var_pop(ws) = 0 OR var_pop(gen_mw) = 0 THEN NULL
            ELSE corr(ws, gen_mw) END AS r
FROM final WHERE ws IS NOT NULL AND gen_mw IS NOT NULL GROUP BY gen_id
"""

ACTIVE_GENERATORS = _WITH + """
SELECT gen_id, gen_name, capacity, end_date FROM active
"""

METERED_GENERATORS = _WITH + """
SELECT gen_id, gen_name FROM gens WHERE gen_id IN (SELECT gen_id FROM metered_ids)
"""

SELECT_ENTITIES = _WITH + """
SELECT gen_id, gen_name, capacity FROM gens WHERE gen_id IN (SELECT gen_id FROM metered_ids)
"""

ALL_LOCATIONS = _WITH + """
SELECT loc_id FROM used_locs
"""

NAMED_LOCATIONS = _WITH + """
SELECT loc_id, loc_name FROM named
"""

LOCATION_STATIONS = _WITH + """
SELECT l.loc_id, l.loc_name, s.station_id, s.stnum, s.stname, s.stcode
FROM weather_locations l LEFT JOIN stations s ON s.loc_id = l.loc_id
"""

GENERATOR_STATIONS = _WITH + """
SELECT m.gen_id, m.frcstr_id, m.loc_id, s.station_id
FROM gen_frcstr_loc_map m LEFT JOIN stations s ON s.loc_id = m.loc_id
"""

GENERATOR_LOCATIONS = _WITH + """
SELECT m.gen_id, m.frcstr_id, m.loc_id
FROM gen_frcstr_loc_map m WHERE m.gen_id IN (SELECT gen_id FROM active_metered)
"""

DISTINCT_GENERATORS = _WITH + """
SELECT DISTINCT g.gen_id, g.gen_name, g.gen_full_name, g.capacity, m.frcstr_id, m.loc_id
FROM active_metered g JOIN gen_frcstr_loc_map m ON m.gen_id = g.gen_id
"""

JOIN_CATALOGUE = _WITH + """
SELECT m.gen_id, g.gen_name, g.capacity, m.frcstr_id, m.loc_id, d.loc_name, d.station_id, d.stname
FROM (SELECT DISTINCT gen_id, frcstr_id, loc_id FROM gen_frcstr_loc_map) m
JOIN gens g ON g.gen_id = m.gen_id
JOIN directory d ON d.loc_id = m.loc_id
"""

ROUTE_WIND_SOURCE = _WITH + """
SELECT DISTINCT gl.gen_id, gl.frcstr_id, gl.loc_id, d.station_id,
       CASE WHEN d.station_id IS NULL THEN 'forecast' ELSE 'observed' END AS source
FROM (SELECT DISTINCT g.gen_id, m.frcstr_id, m.loc_id
      FROM active_metered g JOIN gen_frcstr_loc_map m ON m.gen_id = g.gen_id) gl
JOIN directory d ON d.loc_id = gl.loc_id
"""

ATTACH_GENERATOR = _WITH + """
, cat AS (
  SELECT DISTINCT g.gen_id, g.capacity FROM active_metered g
  JOIN gen_frcstr_loc_map m ON m.gen_id = g.gen_id JOIN directory d ON d.loc_id = m.loc_id)
SELECT r.gen_id, r.datetime, r.gen_mw, c.capacity, r.src_seq FROM meter r JOIN cat c ON c.gen_id = r.gen_id
"""

FORECAST_HORIZON = _WITH + """
SELECT loc_id, datetime AS target_datetime, frcst_datetime, ws AS f_ws_mean, src_seq,
       CAST(floor(epoch_us(datetime - frcst_datetime) / 60000000.0) AS INTEGER) AS lead_minutes
FROM fc
"""

LATEST_FORECAST = _WITH + """
SELECT loc_id, datetime AS target_datetime, frcst_datetime, ws AS f_ws_mean, src_seq,
       count(*) OVER (PARTITION BY loc_id, datetime, frcst_datetime) AS n_tied
FROM fc_latest
"""

KEEP_LAST_READING = _WITH + """
SELECT gen_id, datetime, gen_mw, src_seq, n_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY gen_id, datetime) AS n_rows FROM meter)
QUALIFY row_number() OVER (PARTITION BY gen_id, datetime ORDER BY src_seq DESC) = 1
"""

NUMBER_READINGS = _WITH + """
SELECT gen_id, datetime, gen_mw, row_number() OVER (PARTITION BY gen_id ORDER BY datetime) AS rn
FROM meter_last
"""

OUTPUT_CHANGE = _WITH + """
SELECT gen_id, datetime, gen_mw,
       abs(gen_mw - lag(gen_mw) OVER (PARTITION BY gen_id ORDER BY datetime)) AS delta
FROM meter_last
"""

ORDERED_SERIES = _WITH + """
SELECT stnum, datetime, ws, row_number() OVER (PARTITION BY stnum ORDER BY datetime) AS pos
FROM obs_last
"""

ORDERED_LOCATIONS = _WITH + """
SELECT loc_id, loc_name, station_id,
       rank() OVER (ORDER BY loc_name COLLATE "C" ASC NULLS LAST) AS pos
FROM directory
"""

CONVERT_WIND_SPEED = """
SELECT src_seq, CASE WHEN isnan(ws) THEN NULL ELSE ws * CAST(0.514444 AS DOUBLE) END AS ws_ms
FROM vactweather
"""

DECODE_PACKED_TIMES = """
SELECT src_seq, gdate, gtime,
       CASE WHEN gtime BETWEEN 0 AND 2400 AND gtime % 100 <= 59
            THEN try_strptime(CAST(gdate AS VARCHAR), '%Y%m%d')
                 + to_hours(gtime // 100) + to_minutes(gtime % 100) END AS datetime
FROM vactweather
"""

PARSE_TEXT_TIMES = _WITH + """
SELECT g.src_seq, g.metered_datetime, t.datetime
FROM gen_metered_data g JOIN meter_typed t USING (src_seq)
"""

CLAMP_OUTPUT = """
SELECT src_seq,
       CASE WHEN isnan(gen_mw) THEN NULL WHEN gen_mw <= 0 THEN 0.0 ELSE gen_mw END AS gen_mw_clamped
FROM gen_metered_data
"""

HISTORY_CUTOFF = _WITH + """
SELECT 'vactweather' AS table_name, count(*) FILTER (WHERE gdate >= 20110101) AS n_kept,
       count(*) FILTER (WHERE gdate < 20110101) AS n_dropped FROM vactweather
UNION ALL
SELECT 'gen_metered_data', count(*) FILTER (WHERE datetime >= TIMESTAMP '2011-01-01'),
       count(*) FILTER (WHERE datetime < TIMESTAMP '2011-01-01') FROM meter_typed
UNION ALL
SELECT 'baar_bidoffer_acceptance', count(*) FILTER (WHERE c.p >= TIMESTAMP '2011-01-01'),
       count(*) FILTER (WHERE c.p < TIMESTAMP '2011-01-01')
FROM baar_bidoffer_acceptance a JOIN cal c ON c.sett_date = a.sett_date AND c.sett_period = a.sett_period
"""

SETTLEMENT_TIMES = _WITH + """
SELECT a.bmu_id, a.sett_date, a.sett_period, a.qab, c.p AS gmt_prd_dtm
FROM baar_bidoffer_acceptance a JOIN cal c ON c.sett_date = a.sett_date AND c.sett_period = a.sett_period
"""

VALID_UNIT_ACCEPTANCES = _WITH + """
SELECT a.bmu_id, c.p AS gmt_prd_dtm, a.qab, u.fuel_i, u.dt_from AS datetime_from, u.dt_to AS datetime_to
FROM baar_bidoffer_acceptance a
JOIN cal c ON c.sett_date = a.sett_date AND c.sett_period = a.sett_period
JOIN units u ON u.bmu_id = a.bmu_id AND u.dt_from <= c.p AND c.p <= u.dt_to
"""

ACCEPTED_WIND_BIDS = """
SELECT bmu_id, sett_date, sett_period, qab FROM baar_bidoffer_acceptance
WHERE qab < 0 AND bmu_id IN (SELECT bmu_id FROM bm_units WHERE fuel_i = 'WIND')
"""

ELIGIBLE_UNITS = """
SELECT DISTINCT bmu_id FROM bm_units WHERE fuel_i = 'WIND'
"""

ELIGIBLE_CONSTRAINTS = _WITH + """
SELECT bmu_id, sett_date, sett_period, cst_group, cvol, vwa_pb FROM vw_cst_bid_units
WHERE bmu_id IN (SELECT bmu_id FROM eligible)
"""

SHIFT_PERIOD_END = _WITH + """
SELECT v.bmu_id, v.sett_date, v.sett_period, c.p + INTERVAL 30 MINUTE AS period_end
FROM vw_cst_bid_units v JOIN cal c ON c.sett_date = v.sett_date AND c.sett_period = v.sett_period
"""

UNITS_WITH_EXCLUSIONS = _WITH + """
, a AS (SELECT bmu_id, count(*) AS n FROM acc GROUP BY 1),
  c AS (SELECT bmu_id, count(*) AS n FROM cst GROUP BY 1)
SELECT coalesce(a.bmu_id, c.bmu_id) AS bmu_id, coalesce(a.n, 0) AS n_acceptance,
       coalesce(c.n, 0) AS n_constraint, coalesce(a.n, 0) > 0 AS has_acceptance
FROM a FULL JOIN c ON a.bmu_id = c.bmu_id
"""

EXCLUDE_ACCEPTANCES = _WITH + """
SELECT r.gen_id, r.datetime, r.gen_mw FROM meter_last r JOIN gens g ON g.gen_id = r.gen_id
WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.bmu_id = g.gen_name AND acc.datetime = r.datetime)
"""

EXCLUDE_CONSTRAINTS = _WITH + """
SELECT r.gen_id, r.datetime, r.gen_mw FROM meter_last r JOIN gens g ON g.gen_id = r.gen_id
WHERE NOT EXISTS (
  SELECT 1 FROM cst WHERE cst.bmu_id = g.gen_name AND cst.datetime = r.datetime
    AND cst.bmu_id IN (SELECT bmu_id FROM acc))
"""

CLEAN_NAMES = f"""
SELECT 'station' AS kind, stnum AS id, regexp_replace(stname, {_EDGE_SPACE}, '', 'g') AS name,
       regexp_replace(stcode, {_EDGE_SPACE}, '', 'g') AS code
FROM vweath_dict
UNION ALL
SELECT 'generator', gen_id, regexp_replace(gen_full_name, {_EDGE_SPACE}, '', 'g'), NULL
FROM wind_generator
"""

SCAN_SOURCE = """
SELECT 'wind_generator' AS table_name, count(*) AS n_rows FROM wind_generator
UNION ALL SELECT 'gen_frcstr_loc_map', count(*) FROM gen_frcstr_loc_map
UNION ALL SELECT 'weather_locations', count(*) FROM weather_locations
UNION ALL SELECT 'spf_frcstr_loc_station_map', count(*) FROM spf_frcstr_loc_station_map
UNION ALL SELECT 'vweath_dict', count(*) FROM vweath_dict
UNION ALL SELECT 'vactweather', count(*) FROM vactweather
UNION ALL SELECT 'weather_frcst_data', count(*) FROM weather_frcst_data
UNION ALL SELECT 'gen_metered_data', count(*) FROM gen_metered_data
UNION ALL SELECT 'general_date_times', count(*) FROM general_date_times
UNION ALL SELECT 'bm_units', count(*) FROM bm_units
UNION ALL SELECT 'baar_bidoffer_acceptance', count(*) FROM baar_bidoffer_acceptance
UNION ALL SELECT 'vw_cst_bid_units', count(*) FROM vw_cst_bid_units
"""

SCAN_TYPED = """
SELECT gen_id, metered_datetime, gen_mw, src_seq FROM gen_metered_data
"""

PROJECT_SERIES = _WITH + """
SELECT 'station' AS source, stnum AS source_id, datetime, ws, src_seq FROM obs WHERE datetime IS NOT NULL
UNION ALL
SELECT 'location', loc_id, datetime, ws, src_seq FROM fc_latest
"""

DUPLICATE_READINGS = _WITH + """
SELECT gen_id, datetime, count(*) AS n_rows,
       count(DISTINCT gen_mw) + max(CASE WHEN gen_mw IS NULL THEN 1 ELSE 0 END) AS n_values,
       arg_max_null(gen_mw, src_seq) AS kept_gen_mw
FROM meter GROUP BY gen_id, datetime HAVING count(*) >= 2
"""

STUCK_METER_RUNS = _WITH + """
, s AS (
  SELECT gen_id, datetime, gen_mw,
         CASE WHEN gen_mw = lag(gen_mw) OVER w THEN 0 ELSE 1 END AS start
  FROM meter_last WINDOW w AS (PARTITION BY gen_id ORDER BY datetime)),
  r AS (SELECT *, sum(start) OVER (PARTITION BY gen_id ORDER BY datetime) AS run FROM s)
SELECT r.gen_id, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS n_rows,
       any_value(gen_mw) AS gen_mw, any_value(gen_mw) = any_value(g.capacity) AS at_capacity
FROM r LEFT JOIN gens g ON g.gen_id = r.gen_id
WHERE gen_mw IS NOT NULL GROUP BY r.gen_id, run HAVING count(*) >= 2
"""

GENERATOR_UNIT_LINKS = f"""
WITH norm AS (
  SELECT DISTINCT upper(regexp_replace(bmu_id, {_EDGE_SPACE}, '', 'g')) AS k FROM bm_units),
exact AS (SELECT bmu_id, count(*) AS n FROM bm_units GROUP BY 1)
SELECT g.gen_id, g.gen_name,
       CASE WHEN e.n IS NOT NULL THEN 'exact'
            WHEN upper(regexp_replace(g.gen_name, {_EDGE_SPACE}, '', 'g')) IN (SELECT k FROM norm) THEN 'near'
            ELSE 'missing' END AS link,
       coalesce(e.n, 0) AS n_versions
FROM wind_generator g LEFT JOIN exact e ON e.bmu_id = g.gen_name
"""

MAPPING_CONFLICTS = _WITH + """
, cm AS (
  SELECT DISTINCT gl.gen_id, gl.frcstr_id, gl.loc_id, d.station_id
  FROM (SELECT g.gen_id, m.frcstr_id, m.loc_id FROM active_metered g
        JOIN gen_frcstr_loc_map m ON m.gen_id = g.gen_id) gl
  JOIN directory d ON d.loc_id = gl.loc_id),
  n AS (SELECT gen_id, count(*) AS n_mappings FROM cm GROUP BY 1 HAVING count(*) >= 2),
  w AS (SELECT gen_id, count(*) AS n_with_data FROM pair_counts GROUP BY 1)
SELECT n.gen_id, n.n_mappings, coalesce(w.n_with_data, 0) AS n_with_data
FROM n LEFT JOIN w ON w.gen_id = n.gen_id
"""

CALENDAR_CHECK = """
SELECT sett_date, count(*) AS n_periods, timezone('UTC', min(gmt_prd_dtm)) AS first_start,
       timezone('UTC', max(gmt_prd_dtm)) AS last_start,
       count(DISTINCT sett_period) = count(*) AND min(sett_period) = 1 AND max(sett_period) = count(*)
       AND min(epoch_us(gmt_prd_dtm) - CAST(sett_period - 1 AS BIGINT) * 1800000000)
         = max(epoch_us(gmt_prd_dtm) - CAST(sett_period - 1 AS BIGINT) * 1800000000) AS contiguous
FROM general_date_times GROUP BY sett_date
"""

STATION_GAPS = _WITH + """
, s AS (SELECT stnum, lag(datetime) OVER (PARTITION BY stnum ORDER BY datetime) AS gap_start,
               datetime AS gap_end FROM obs_last)
SELECT stnum, gap_start, gap_end,
       CAST(floor(epoch_us(gap_end - gap_start) / 60000000.0) AS BIGINT) AS gap_minutes
FROM s WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 1 HOUR
"""

FORECAST_REVISIONS = """
SELECT loc_id, timezone('UTC', target_datetime) AS target_datetime,
       count(DISTINCT frcst_datetime) AS n_issues, count(*) AS n_rows,
       timezone('UTC', max(frcst_datetime)) AS latest_issue,
       min(CASE WHEN isnan(f_ws_mean) THEN NULL ELSE f_ws_mean END) AS min_ws,
       max(CASE WHEN isnan(f_ws_mean) THEN NULL ELSE f_ws_mean END) AS max_ws
FROM weather_frcst_data GROUP BY loc_id, target_datetime
"""

FORECAST_ERROR_BY_LEAD = _WITH + """
, f AS (
  SELECT loc_id, timezone('UTC', target_datetime) AS t, timezone('UTC', frcst_datetime) AS i,
         CASE WHEN isnan(f_ws_mean) THEN NULL ELSE f_ws_mean END AS ws
  FROM weather_frcst_data WHERE target_datetime >= frcst_datetime
  QUALIFY row_number() OVER (PARTITION BY loc_id, target_datetime, frcst_datetime ORDER BY src_seq DESC) = 1),
  m AS (SELECT DISTINCT loc_id, station_id FROM spf_frcstr_loc_station_map WHERE station_id IS NOT NULL),
  p AS (
  SELECT CAST(floor(epoch_us(f.t - f.i) / 3600000000.0) AS INTEGER) AS lead_hour, f.ws - o.ws AS e
  FROM f JOIN m ON m.loc_id = f.loc_id JOIN obs_last o ON o.stnum = m.station_id AND o.datetime = f.t
  WHERE f.ws IS NOT NULL AND o.ws IS NOT NULL)
SELECT lead_hour, count(*) AS n, avg(abs(e)) AS mae, avg(e) AS bias FROM p GROUP BY lead_hour
"""

QUARANTINE_BAD_ROWS = _WITH + """
SELECT g.src_seq, g.gen_id, g.metered_datetime, g.gen_mw,
       CASE WHEN t.datetime IS NULL THEN 'bad_time' ELSE 'unknown_generator' END AS reason
FROM gen_metered_data g JOIN meter_typed t USING (src_seq)
WHERE t.datetime IS NULL OR g.gen_id NOT IN (SELECT gen_id FROM wind_generator)
"""

SOURCE_VALIDATION = _WITH + """
SELECT 'meter_time_unparseable' AS "check", count(*) FILTER (WHERE datetime IS NULL) AS n_bad FROM meter_typed
UNION ALL SELECT 'meter_value_missing', count(*) FILTER (WHERE gen_mw IS NULL OR isnan(gen_mw)) FROM gen_metered_data
UNION ALL SELECT 'meter_value_negative', count(*) FILTER (WHERE gen_mw < 0) FROM gen_metered_data
UNION ALL SELECT 'obs_time_invalid', count(*) FILTER (WHERE datetime IS NULL) FROM (
  SELECT CASE WHEN gtime BETWEEN 0 AND 2400 AND gtime % 100 <= 59
              THEN try_strptime(CAST(gdate AS VARCHAR), '%Y%m%d') END AS datetime FROM vactweather)
UNION ALL SELECT 'obs_speed_missing', count(*) FILTER (WHERE ws IS NULL OR isnan(ws)) FROM vactweather
UNION ALL SELECT 'forecast_speed_missing', count(*) FILTER (WHERE f_ws_mean IS NULL OR isnan(f_ws_mean))
  FROM weather_frcst_data
UNION ALL SELECT 'map_location_unknown', count(*) FROM gen_frcstr_loc_map
  WHERE loc_id NOT IN (SELECT loc_id FROM weather_locations)
UNION ALL SELECT 'station_unknown', count(*) FROM spf_frcstr_loc_station_map
  WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT stnum FROM vweath_dict)
UNION ALL SELECT 'period_unknown', count(*) FROM (
  SELECT sett_date, sett_period FROM baar_bidoffer_acceptance
  UNION ALL SELECT sett_date, sett_period FROM vw_cst_bid_units) x
  WHERE NOT EXISTS (SELECT 1 FROM cal WHERE cal.sett_date = x.sett_date AND cal.sett_period = x.sett_period)
UNION ALL SELECT 'unit_unknown', count(*) FROM baar_bidoffer_acceptance
  WHERE bmu_id NOT IN (SELECT bmu_id FROM bm_units)
UNION ALL SELECT 'generator_unit_unknown', count(*) FROM wind_generator
  WHERE gen_name IS NULL OR gen_name NOT IN (SELECT bmu_id FROM bm_units)
"""

UNIT_VERSION_OVERLAPS = """
WITH u AS (
  SELECT bmu_id, timezone('UTC', datetime_from) AS f, timezone('UTC', datetime_to) AS t,
         row_number() OVER (ORDER BY bmu_id, datetime_from, datetime_to NULLS LAST, ngc_bmu_id, fuel_i) AS rid
  FROM bm_units)
SELECT a.bmu_id,
       CASE WHEN (a.f, a.t IS NULL, a.t) <= (b.f, b.t IS NULL, b.t) THEN a.f ELSE b.f END AS from_a,
       CASE WHEN (a.f, a.t IS NULL, a.t) <= (b.f, b.t IS NULL, b.t) THEN a.t ELSE b.t END AS to_a,
       CASE WHEN (a.f, a.t IS NULL, a.t) <= (b.f, b.t IS NULL, b.t) THEN b.f ELSE a.f END AS from_b,
       CASE WHEN (a.f, a.t IS NULL, a.t) <= (b.f, b.t IS NULL, b.t) THEN b.t ELSE a.t END AS to_b
FROM u a JOIN u b ON a.bmu_id = b.bmu_id AND a.rid < b.rid
WHERE a.f <= coalesce(b.t, TIMESTAMP '9999-12-31') AND b.f <= coalesce(a.t, TIMESTAMP '9999-12-31')
  AND a.f <= coalesce(a.t, TIMESTAMP '9999-12-31') AND b.f <= coalesce(b.t, TIMESTAMP '9999-12-31')
"""

MONTHLY_CLEAN_YIELD = _WITH + """
, d AS (SELECT gen_id, strftime(datetime, '%Y-%m') AS month, count(*) AS n_readings
        FROM meter_last GROUP BY ALL),
  c AS (SELECT gen_id, strftime(datetime, '%Y-%m') AS month, count(*) AS n FROM final GROUP BY ALL)
SELECT d.gen_id, d.month, d.n_readings, coalesce(c.n, 0) AS n_clean,
       coalesce(c.n, 0) / d.n_readings AS clean_share
FROM d LEFT JOIN c ON c.gen_id = d.gen_id AND c.month = d.month
WHERE d.gen_id IN (SELECT gen_id FROM active)
"""

GENERATOR_AVAILABILITY = _WITH + """
, span AS (SELECT gen_id, min(datetime) AS f, max(datetime) AS l FROM meter_last GROUP BY gen_id),
  months AS (
  SELECT gen_id, f, l, unnest(generate_series(date_trunc('month', f), date_trunc('month', l),
                                              INTERVAL 1 MONTH)) AS m
  FROM span),
  present AS (SELECT gen_id, date_trunc('month', datetime) AS m, count(*) AS n FROM meter_last GROUP BY ALL),
  grid AS (
  SELECT months.gen_id, months.m, coalesce(present.n, 0) AS n_present,
         CAST(floor(epoch(least(months.l, months.m + INTERVAL 1 MONTH - INTERVAL 30 MINUTE)
                          - greatest(months.f, months.m)) / 1800) AS BIGINT) + 1
           AS n_expected
  FROM months LEFT JOIN present ON present.gen_id = months.gen_id AND present.m = months.m)
SELECT gen_id, strftime(m, '%Y-%m') AS month, n_expected, n_present, n_present / n_expected AS share_present
FROM grid
"""

STATION_HISTORY_SLICE = _WITH + """
, slice_maps AS (
  SELECT m.gen_id, m.frcstr_id, m.loc_id, s.station_id
  FROM gen_frcstr_loc_map m JOIN stations s ON s.loc_id = m.loc_id
  WHERE m.gen_id IN (SELECT gen_id FROM active_metered)
  QUALIFY row_number() OVER (PARTITION BY m.gen_id
          ORDER BY m.frcstr_id DESC, m.loc_id DESC, s.station_id DESC) = 1),
  slice_pairs AS (
  SELECT r.gen_id, r.datetime, o.ws, r.gen_mw, g.capacity
  FROM slice_maps sm JOIN active_metered g ON g.gen_id = sm.gen_id
  JOIN meter_last r ON r.gen_id = sm.gen_id
  JOIN obs_last o ON o.stnum = sm.station_id AND o.datetime = r.datetime),
  slice_flagged AS (
  SELECT *, row_number() OVER w AS rn, lag(gen_mw) OVER w AS prev_mw
  FROM slice_pairs WINDOW w AS (PARTITION BY gen_id ORDER BY datetime))
SELECT datetime, ws, gen_mw, gen_id, capacity FROM slice_flagged
WHERE rn = 1 OR gen_mw <> prev_mw OR gen_mw = capacity
"""

# The older mapping lookup: mapping rows with each station of their location,
# without the location record or station dictionary.
_CURRENT_MAPPINGS = """mappings AS (
  SELECT DISTINCT m.gen_id, m.frcstr_id, m.loc_id, d.station_id, g.gen_name, g.capacity
  FROM gen_frcstr_loc_map m
  JOIN active g ON g.gen_id = m.gen_id
  JOIN directory d ON d.loc_id = m.loc_id),"""
_LEGACY_MAPPINGS = """mappings AS (
  SELECT DISTINCT m.gen_id, m.frcstr_id, m.loc_id, s.station_id, g.gen_name, g.capacity
  FROM gen_frcstr_loc_map m
  JOIN active g ON g.gen_id = m.gen_id
  LEFT JOIN (SELECT DISTINCT loc_id, station_id FROM spf_frcstr_loc_station_map
             WHERE station_id IS NOT NULL) s ON s.loc_id = m.loc_id),"""

CLEAN_HISTORY_LEGACY_LOOKUP = _WITH.replace(_CURRENT_MAPPINGS, _LEGACY_MAPPINGS) + """
SELECT datetime, ws, gen_mw, gen_id, capacity FROM final
"""

SINGLE_GENERATOR_HISTORY = _WITH + """
SELECT datetime, ws, gen_mw, gen_id, capacity FROM final
WHERE gen_id = (SELECT min(gen_id) FROM active)
"""

CONSTRAINT_VOLUMES = _WITH + """
SELECT v.bmu_id, strftime(c.p, '%Y-%m') AS month, count(*) AS n_rows,
       sum(abs(v.cvol) * 0.5) AS constrained_mwh,
       CASE WHEN sum(abs(v.cvol)) FILTER (WHERE v.cvol IS NOT NULL AND v.vwa_pb IS NOT NULL) IS NULL
              OR sum(abs(v.cvol)) FILTER (WHERE v.cvol IS NOT NULL AND v.vwa_pb IS NOT NULL) = 0 THEN NULL
            ELSE sum(abs(v.cvol) * v.vwa_pb) FILTER (WHERE v.cvol IS NOT NULL AND v.vwa_pb IS NOT NULL)
               / sum(abs(v.cvol)) FILTER (WHERE v.cvol IS NOT NULL AND v.vwa_pb IS NOT NULL) END AS vw_price
FROM (SELECT DISTINCT bmu_id, sett_date, sett_period, cst_group,
             CASE WHEN isnan(cvol) THEN NULL ELSE cvol END AS cvol,
             CASE WHEN isnan(vwa_pb) THEN NULL ELSE vwa_pb END AS vwa_pb
      FROM vw_cst_bid_units) v
JOIN cal c ON c.sett_date = v.sett_date AND c.sett_period = v.sett_period
GROUP BY v.bmu_id, month
"""
