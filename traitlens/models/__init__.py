"""Feature selection, model fitting and scoring.

All row scans run in Spark. Results collected to the driver scale with the number of features, never
with the number of vloggers, and a single scan covers all traits, folds and thresholds.
"""
