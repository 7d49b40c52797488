"""Default parameters for the built-in queries. Values are fixed so that runs are comparable."""

from datetime import UTC, datetime

# Reference times for trailing windows over the history table and the topic.
HISTORY_AS_OF = datetime(2024, 1, 2, 12, 0, 30, tzinfo=UTC)
TOPIC_AS_OF = datetime(2024, 1, 4, 12, 0, 30, tzinfo=UTC)

# Timestamp of the earlier snapshot used for time travel and version comparisons.
TIME_TRAVEL_AS_OF = datetime(2024, 1, 1, 12, tzinfo=UTC)

# Boundary between expired and retained loads, training and scoring data, and known and new schemas.
CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

# Start time of a rollup that must pick up later schemas, and restart time after checkpoint loss.
ROLLOUT_START = datetime(2024, 1, 2, tzinfo=UTC)
REJOINED_AT = datetime(2024, 1, 3, tzinfo=UTC)

# Time range for history table scans.
SCAN_START = datetime(2023, 12, 31, 18, tzinfo=UTC)
SCAN_END = datetime(2024, 1, 2, 6, tzinfo=UTC)

# Default model and agent for drill-down queries.
MODEL = "model_0"
AGENT = "agent_7"

# Minimum number of batches when replaying a table to a streaming job. The job restarts per batch.
REPLAY_SPANS = 2
