"""Key and ordering columns shared across the library."""

AREA_KEYS = ["area_id"]
AREA_HOUR_KEYS = ["area_id", "ts"]
AREA_FEED_HOUR_KEYS = ["area_id", "feed", "ts"]
AREA_HORIZON_KEYS = ["area_id", "horizon"]
RUN = ["area_id", "run_id"]

# Responses are ordered by fetch time, with ties broken by id (higher is newer).
RESPONSE_VERSION_COLUMNS = ["fetched_at", "response_id"]

# Forecast target: the system's net imbalance in MW, positive in a deficit.
TARGET = "system_direction"
