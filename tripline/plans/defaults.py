"""Default timestamps for job parameters.

They are fixed rather than read from the system clock, so that runs are reproducible. A scheduler
passes its own values.
"""

from tripline.functions.times import utc

# End of the dashboard's time range.
DASHBOARD_TIME = utc(2025, 1, 14, 23)
# End of the time range for the dashboard computed from stored events.
EVENT_DASHBOARD_TIME = utc(2025, 1, 14, 17)
# As-of time for retention and compliance checks.
REPORT_TIME = utc(2025, 1, 15)
# Ingestion cutoff for the initial load in jobs that load in two steps.
FIRST_LOAD_END = utc(2025, 1, 1)
# The month to close, and the ingestion cutoff of the summary before the close.
CLOSING_MONTH = "2024-12"
SUMMARISED_UNTIL = utc(2025, 1, 2)
# Train/test split: models train on data ingested before this and are tested on the rest.
TRAINING_END = utc(2025, 1, 8)
