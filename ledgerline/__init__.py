"""ledgerline: a Spark-native nightly ETL and reporting library for sales-commission data.

The library joins commission, referral and adjustment facts to their dimensions for open and
recently closed accounting runs, cleans money, rate and timestamp values into declared staging
types, flattens landed CRM result pages, validates rows against what the staging target accepts,
publishes staging tables with batch lineage, and derives load-quality metrics from the history of
nightly load counts. Every step is a DataFrame transformation, so the work is planned by Catalyst
and spread over the cluster; only counts and small summaries return to the driver.
"""

from ledgerline.params import RunParams

__all__ = ["RunParams"]
