"""liftwise: observational treatment-effect studies on Spark.

Builds point-in-time user features from snapshot, visit, delivery and
subscription tables, fits propensity models, and estimates average and
per-unit effects by inverse-probability weighting (with bootstrap intervals),
caliper matching and doubly robust causal forests. Every operator takes and
returns DataFrames, so rows stay on the executors.
"""

__version__ = "0.1.0"
