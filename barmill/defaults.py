"""Default dates for the built-in queries.

Operators never read the system clock. Queries that depend on the current time take it as a keyword
argument, so runs are reproducible. These defaults cover the first quarter of 2022.
"""

from datetime import date, datetime

# Date range of the feeds, and the first report date within it.
FEEDS_START_DATE = date(2022, 1, 3)
FEEDS_END_DATE = date(2022, 3, 31)
FIRST_REPORT_DATE = date(2022, 1, 31)

# Date range of the files in the source bucket.
BUCKET_START_DATE = date(2022, 1, 27)
BUCKET_END_DATE = date(2022, 2, 25)

# Name and run time of the bucket report job; the feed report jobs run later.
BUCKET_JOB = "main"
BUCKET_RUN_AT = datetime(2022, 2, 26, 6, 0)
FEEDS_RUN_AT = datetime(2022, 3, 31, 23, 30)

# Models are trained on data through this date and applied to later dates.
TRAIN_END_DATE = date(2022, 2, 28)
