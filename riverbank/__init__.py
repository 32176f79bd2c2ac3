"""riverbank: customer-retention analytics on Spark.

Raw bank exports become point-in-time churn labels and behavioural features;
the features are profiled, a boosted-tree risk model is trained and explained,
and a log of past retention decisions is used to learn which action pays best
for each customer and what that policy is worth.
"""

__all__ = ["config", "session"]
