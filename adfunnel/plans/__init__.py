"""End-to-end jobs.  Each public job takes ``(spark, folder)``: the folder holds the input tables as
``<name>.parquet``; anything a job writes goes under the session's checkpoint folder."""
