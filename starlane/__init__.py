"""Sales analytics for an online marketplace, on Spark.

Raw order exports are audited, modelled as a star schema, updated incrementally from change feeds
and streams, and mined for rankings, trends and customer segments.
"""

__version__ = "0.2.0"
