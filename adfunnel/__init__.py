"""Hourly funnel analytics for job-advertising tracking data, built on Spark.

Raw tracker events are published as keyed JSON messages, decoded, cleaned and
rolled up into an hourly fact table of clicks, conversions, qualified and
disqualified applications, mean bid and spend per job, publisher, campaign and
ad group, enriched with the company that owns the job.  The same DataFrame
functions run as a one-off batch, an incremental load or a Structured
Streaming query.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
