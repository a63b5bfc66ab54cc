"""shoplens: online-shop analytics on Spark DataFrames.

The library turns three shop tables -- a user activity log, a sales table and a
product catalog feed -- plus the raw lines of incoming CSV feed files into
analytics: engagement rankings, conversion rates, hourly purchase histograms,
revenue and profit reports, data-quality audits, incremental ingestion and
streaming aggregates.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own operators, so Catalyst plans it and the work is
partitioned across the cluster.
"""

__version__ = "0.1.0"
