"""vaultline: a Spark-native cleansing, quality-gate and reporting engine for transaction data.

Raw landing files of card and wallet transactions flow through three layers:

* bronze  - the 13 contract columns, bound by header name and typed, values untouched;
* silver  - the same rows with fixed per-column cleansing rules applied;
* gold    - small published summaries (average risk per region, the largest of each
            receiver's latest sales), rebuilt only when the silver layer passes a
            configurable suite of data-quality checks.

Every step is a DataFrame transformation, so the same code runs on a laptop or a cluster.
"""

from vaultline.schema import CONTRACT_COLUMNS

__all__ = ["CONTRACT_COLUMNS"]
