"""Dashboard and analytics reports.

Reports cover the same sales as the mart but read from the normalised layer, so each joins only
the dimensions it needs. Window functions run after aggregation, over partitions bounded by the
calendar or by the number of branches and product lines.
"""
