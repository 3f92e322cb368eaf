"""newsflow: a PySpark engine for a news collection, enrichment and reporting service.

It turns stored RSS fetches and article pages into clean article messages,
validates and stores each article once per URL, enriches articles with a
category, keywords and an embedding, keeps a search index and a
day-partitioned landing and archive zone, and answers daily reports, text
search and similarity queries. Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
