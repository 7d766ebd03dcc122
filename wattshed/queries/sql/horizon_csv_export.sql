-- uses: baseline_quantile_forecasts
WITH named AS (
    SELECT area_id, horizon, ts,
        coalesce(
            (SELECT monthname(max(started_utc) + INTERVAL 3 HOUR) FROM load_runs WHERE job = 'backtest'), 'Undated'
        ) AS folder,
        concat('system_forecast_', min(ts) OVER export, '_', max(ts) OVER export, '_t+', horizon, '.csv')
            AS export_name,
        prediction AS predictions, quantile_pct, forecast
    FROM baseline_quantile_forecasts
    WINDOW export AS (PARTITION BY horizon)
)
FROM named
PIVOT (
    max(forecast) FOR quantile_pct IN (
        5 AS q05, 15 AS q15, 25 AS q25, 35 AS q35, 45 AS q45, 55 AS q55, 65 AS q65, 75 AS q75, 85 AS q85, 95 AS q95
    )
)
