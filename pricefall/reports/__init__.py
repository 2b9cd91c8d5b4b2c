"""Reports on prices, discounts, campaigns, contracts and the sales channel.

Each report takes DataFrames and returns a DataFrame. Duplicate ledger rows are included unless the report
states that sales are deduplicated. Null keys form their own groups, and division by zero returns null.
"""
