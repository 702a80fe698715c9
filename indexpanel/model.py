"""Key columns, labels and reference periods shared by all jobs."""

SERIES_KEYS = ("country", "industry", "variable")
PANEL_KEY = (*SERIES_KEYS, "quarter")
ANNUAL_SERIES_KEYS = ("country", "variable")

# Industry label for the whole economy. It is a published series, not the sum of the other industries.
TOTAL = "Total"

GVA = "Gross Value Added"
HOURS_WORKED = "Hours Worked"
OUTPUT_PER_HOUR = "Output Per Hour"
OUTPUT_PER_WORKER = "Output Per Worker"
ANNUAL_GDP_PER_HOUR = "GDP per hour worked"

# Stored panels are rebased to average 100 in this year.
PANEL_BASE_YEAR = 2020

# The last full year before the pandemic, used as the baseline for recoveries.
PRE_PANDEMIC_YEAR = 2019

# Long-run comparisons start from this quarter, before the financial crisis.
ANCHOR_QUARTER = "2007 Q1"

# Default reporting quarter for release tables.
REPORT_QUARTER = "2025 Q3"

# First and last quarter of the financial crisis and of the pandemic.
DOWNTURN_SPANS = (("2007 Q4", "2009 Q2"), ("2019 Q4", "2021 Q1"))

# The expansion between the two downturns, used to fit trend lines.
TREND_SPAN = ("2009 Q1", "2019 Q4")
