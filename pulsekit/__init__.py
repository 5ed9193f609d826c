"""pulsekit: customer-engagement analytics on Spark.

From a log of signed point transactions and a record of course activity, the
package computes daily and rolling active users, lifecycle states and their
daily history, frequency/value segments (by rule and by k-means), and
point-in-time feature tables for transactions, lifecycle and learning progress.

Every operator is a ``DataFrame -> DataFrame`` function built from native
Spark column expressions, so Catalyst can push filters into the Parquet scan,
prune columns and plan partial (map-side) aggregation.  Jobs in
:mod:`pulsekit.plans` read the input tables from a folder and compose the
operators with the default parameters of each report.
"""

__version__ = "0.1.0"
