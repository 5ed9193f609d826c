"""DataFrame operators.

* ``transactions``: valid transactions, cutoffs, the customer-day aggregate.
* ``activity``: daily, rolling and sketch-based active customers; cohorts.
* ``segments``, ``clustering``: frequency/value segments by rule and k-means.
* ``lifecycle``: recency, states, snapshots, the daily history and its spans.
* ``txn_features``, ``lifecycle_features``, ``education``: feature tables.
* ``ingest``: clean table, quarantine, merges and the export quality report.
* ``feature_store``: the combined per-customer feature store.
"""
