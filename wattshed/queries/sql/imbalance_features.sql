-- uses: hourly_model_frame
SELECT * EXCLUDE (smf, smf_ptf_diff),
    demand - wind - solar - hydro AS demand_renewable_diff,
    demand - lag(demand, 24) OVER area AS demand_diff24,
    CAST(hour(ts) AS DOUBLE) AS hour,
    CAST(hour(ts) <= 9 AS DOUBLE) AS is_peak_off_peak1,
    CAST(hour(ts) BETWEEN 10 AND 17 AS DOUBLE) AS is_peak_off_peak2,
    CAST(hour(ts) >= 18 AS DOUBLE) AS is_peak_peak,
    CAST(isodow(ts) = 6 AS DOUBLE) AS week_part_saturday,
    CAST(isodow(ts) = 7 AS DOUBLE) AS week_part_sunday,
    CAST(isodow(ts) <= 5 AS DOUBLE) AS week_part_weekday,
    lag(system_direction) OVER area AS system_direction_lag1,
    lag(smf, 168) OVER area AS smf_lag168,
    lag(smf, 24) OVER area AS smf_lag24,
    lag(smf_ptf_diff, 24) OVER area AS smf_ptf_diff_lag24,
    if(count(system_direction) OVER last3 = 3, avg(system_direction) OVER last3, NULL) AS system_direction_ma3,
    if(count(system_direction) OVER last6 = 6, avg(system_direction) OVER last6, NULL) AS system_direction_ma6,
    if(count(system_direction) OVER last12 = 12, avg(system_direction) OVER last12, NULL) AS system_direction_ma12
FROM hourly_model_frame
WINDOW area AS (PARTITION BY area_id ORDER BY ts),
    last3 AS (area ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last6 AS (area ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    last12 AS (area ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER area > 168
