-- uses: offers_by_run
SELECT * EXCLUDE (run_id, fetched_at, response_id) FROM offers_by_run
QUALIFY rank() OVER (PARTITION BY area_id, ts ORDER BY fetched_at DESC, response_id DESC) = 1
