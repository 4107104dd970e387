"""Defaults for the business rules. Functions accept overrides as keyword arguments."""

# Film API: attempts per endpoint, timeout per attempt, rate limit, and concurrent connections.
MAX_ATTEMPTS = 5
TIMEOUT_SECONDS = 15
CALLS_PER_SECOND = 40
CONNECTIONS = 4

# Placeholder values that the API returns for a missing tagline or overview.
PLACEHOLDER_TEXTS = (
    "",
    "No Data",
    "N/A",
    "n/a",
    "NA",
    "None",
    "null",
    "NULL",
    "Unknown",
)

# Criteria a record must meet to be included in the catalog.
RELEASED = "Released"
MIN_FILLED_VALUES = 10

# The crew job that identifies a film's director.
DIRECTOR_JOB = "Director"

# Thresholds that exclude films with very low budgets or few votes from the ROI and rating rankings.
MIN_BUDGET_MUSD = 10.0
MIN_VOTE_COUNT = 10

# Amounts under $1,000 are treated as unit errors.
MIN_PLAUSIBLE_MUSD = 0.001

# Row limits for a top or bottom ranking, a printed report section, and a scatter plot.
TOP_N = 10
REPORT_ROWS = 20
SCATTER_POINTS = 5000
