"""clickscope: clickstream and web-traffic analytics on Spark.

Raw behaviour messages, access-log lines and business event tables become
typed DataFrames; sliding and tumbling event-time windows rank the hottest
items and pages, count page views and visitors (exact, bitmap, sketch and
running), apply event-time lateness rules (zero or bounded disorder), and deliver
results to files, message topics and relational tables. Everything is expressed
with the DataFrame and Structured Streaming APIs so Catalyst plans the work.
"""

__all__ = ["session"]
