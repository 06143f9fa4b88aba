"""tenderlake: public-procurement analytics on Spark.

Monthly snapshots of tenders, bids and awards are staged as text, curated into a
typed star schema, and used for demand reports, win-probability models and
supplier segmentation. Every job is a DataFrame transformation over whole tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
