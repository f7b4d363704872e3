"""postlens: Spark-native processing of crawled social-media posts.

Raw Facebook, TikTok and YouTube crawl snapshots are decoded, mapped to typed
post tables through declarative field specs, enriched with engagement, text,
language, sentiment and quality metrics, archived by upload day, deduplicated
against the warehouse, and mined for media to download and track.  Every
operator is a DataFrame -> DataFrame transformation, so the same code runs in
batch and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
