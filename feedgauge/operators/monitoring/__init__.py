"""Half-hourly metrics per OS, control limits and incident detection.

Events are first aggregated into 30-minute buckets. Each series then has at most 48 rows per day
regardless of traffic, so window functions can safely partition by series.
"""
