"""Default parameters of the jobs (dates are inclusive trans_date bounds)."""

import datetime as dt

# Standard mart range: the business window the marts are refreshed for by default.
MART_LO = dt.date(2017, 6, 24)
MART_HI = dt.date(2017, 8, 29)

# Load window size in days.
WINDOW_DAYS = 7
