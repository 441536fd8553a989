"""Analytics over streams of short public posts, built on Spark DataFrames."""
