"""techtrends: technology-trend analytics on Spark.

The package measures which programming languages people ask about and push
code in, which countries they tweet about them from and which human languages
they write in. It reads three raw sources -- a Q&A site's XML dump, an archive
of public repository events and a feed of short posts -- and turns them into
rankings, keyword-mention matrices, monthly and yearly series and period
comparisons.

Every operator is a function from DataFrames to a DataFrame built from Spark
SQL built-ins, so Catalyst plans, prunes and pushes down the whole chain.

Layout:

* ``functions``  column expressions (keyword flags, event-field extraction, XML attributes)
* ``sources``    readers for the raw dumps, archives and exported files
* ``sinks``      writers for batches, single-part exports and routed outputs
* ``operators``  generic relational building blocks (top-k, pivots, skew-aware joins, ...)
* ``plans``      the analytics jobs per source (questions, mentions, repositories, trends)
* ``streaming``  Structured Streaming versions of the ingestion and mention jobs
"""

__version__ = "0.1.0"
