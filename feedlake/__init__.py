"""feedlake: Spark jobs over captured social-media payloads.

The package turns captured API responses, HTML pages, exported JSON lines and
previously stored tables into post, comment, creator and follow-edge tables,
keeps those tables current, selects content by keyword, id, author, date and
quota, and curates comments (cleaning, region enrichment, advert tagging,
word counts and audit reports).

Every job is a plain function from DataFrames to a DataFrame, so Catalyst
plans the whole chain; Python runs inside tasks only where Spark has no
built-in expression for the work (HTML parsing, dictionary segmentation and
per-key streaming state).
"""

__all__ = ["session"]
