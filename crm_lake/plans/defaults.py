"""Example defaults for job options, so any job can be tried with just a data directory.

Scheduled runs must pass explicit values, which the CLI enforces.
"""

EXAMPLE_TENANT = "org-marrowfen"
REPORTING_TIME = "2026-01-03T00:00:00Z"
LAST_SNAPSHOT = "2025-11-01T00:00:00Z"
RETENTION_CUTOFF = "2025-10-01T00:00:00Z"
FIRST_MONTH, LAST_MONTH = "2025-07", "2025-12"

EXAMPLE_OPTIONS = (
    EXAMPLE_TENANT,
    REPORTING_TIME,
    LAST_SNAPSHOT,
    RETENTION_CUTOFF,
    FIRST_MONTH,
    LAST_MONTH,
)
