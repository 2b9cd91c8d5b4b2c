"""Models and iterative methods: price indexes, targets and plans, outliers, forecasts and optimisation.

All models deduplicate sales, so repeated ledger rows do not affect the results.
"""
