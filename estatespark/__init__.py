"""Spark-native feature engineering and boosted regression for parcel valuation errors.

The package joins recorded sales to yearly parcel attribute snapshots, profiles and cleans
columns, encodes categories, derives group and calendar features, trains boosted-tree
ensembles and shapes per-parcel predictions for six target months.  Every step is a
DataFrame transformation; data-dependent steps are split into a small fitted summary
(collected to the driver) and a distributed apply.
"""

__all__ = ["session"]
