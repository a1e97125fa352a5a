"""marketlane: DataFrame and Structured Streaming operators for online-shop data.

The library validates and imports product catalogs, searches products and
categories, prices orders, replays payment and delivery commands, computes
escrow payouts, maintains account tables and reports product and category
sales.  Every operator is a function from DataFrames to DataFrames; rejected
input comes back as rows with a message rather than as an exception.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
