"""End-to-end jobs. Each job function takes a ``SparkSession`` and the folder
holding the raw tables and returns its result as a DataFrame; jobs that write
(exports, reports, models) write into fresh folders under the session's
shared checkpoint folder and return what they wrote, read back."""
