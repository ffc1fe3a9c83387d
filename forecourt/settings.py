"""Market-specific constants and default values for job parameters."""

from datetime import date

# Business dates are calendar dates in this time zone, regardless of the session time zone.
TIME_ZONE = "Asia/Seoul"

# URL prefix of a car's detail page; the id is appended to it.
DETAIL_URL = "https://cars.example/detail?id="

# Region assigned to selling branches that are missing from the branch table.
FALLBACK_REGION = "경기"

# Jobs never read the system clock, so results are reproducible. The CLI requires ``as_of``; other
# callers that omit it get these defaults for reports and for merging a staged snapshot.
DEFAULT_REPORT_DATE = date(2025, 3, 25)
DEFAULT_MERGE_DATE = date(2025, 3, 27)
# Default date for point-in-time queries of the state.
DEFAULT_PAST_DATE = date(2025, 4, 1)

# Default dates for jobs that load and then report, and the refreshed dashboard's detail URL prefix.
DEFAULT_REVIEW_DATE = date(2025, 4, 9)
DEFAULT_REFRESH_DATE = date(2025, 4, 11)
DASHBOARD_DETAIL_URL = "https://lot.example/car/"

# The dashboard's preselected brand and model.
DEFAULT_BRAND = "누벨론"
DEFAULT_MODEL = "욘세덴 VQ7 2.7 산뜻"
