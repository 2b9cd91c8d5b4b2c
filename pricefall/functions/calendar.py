"""SQL expressions for period keys, derived from ``transaction_date``, never a stored month or the posting time."""

YEAR = "year(transaction_date) AS year"
QUARTER = "quarter(transaction_date) AS quarter"
MONTH = "month(transaction_date) AS month"
MONTH_NAME = "monthname(transaction_date) AS month_name"
WEEK_START = "trunc(transaction_date, 'week') AS week_start"

# Posting date in UTC, independent of the session time zone.
POSTED_DATE = "date_from_unix_date(int(floor(unix_seconds(posted_at) / 86400)))"

# A missing posting timestamp defaults to 00:00 UTC on the transaction date.
DEFAULT_POSTED_AT = "timestamp_seconds(unix_date(transaction_date) * 86400L)"
