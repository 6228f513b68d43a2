"""Default plan parameters for a star schema last loaded on 1 October 2025 and feeds through the end of 2025."""

from datetime import date, datetime, timedelta

STAR_SNAPSHOT_DATE = date(2025, 10, 1)
LAST_STAR_DAY = STAR_SNAPSHOT_DATE - timedelta(days=1)
LOAD_TIME = datetime(2026, 1, 1)
# Models are trained on data before this date and evaluated on data from this date onward.
TRAINING_CUTOFF = date(2025, 1, 1)
# Events logged at or after this time are assigned surrogate keys in a second load.
KEY_LOAD_CUTOFF = datetime(2025, 12, 1)
# Inclusive start and end date keys for the due-date range query.
DUE_DATE_KEY_RANGE = (20250315, 20250614)
# Placeholder patient record used for unidentified people and unmatched devices.
CATCH_ALL_PATIENT_ID = "7B1D0C52-3E9A-4F60-8A14-5D2C9E07B3F1"
SEED = 42
