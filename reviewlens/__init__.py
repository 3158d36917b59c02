"""reviewlens: review-site data preparation and collaborative-filtering recommendations on Spark.

The package turns raw review-site documents (businesses, users, reviews, exported
rating and label lines, nested pair documents, system messages) into clean tables,
consistent samples, integer-keyed rating matrices, ALS models and ranked, named
recommendations for every user.  Everything runs as Spark DataFrame / SQL plans.

Layout:
    functions/  column expressions (text normalisation, parsing helpers, number formatting)
    sources/    readers, line parsers, table writers, exports and the text report
    operators/  DataFrame -> DataFrame building blocks (dedup, keys, joins, ranking, models)
    plans/      named jobs that read the raw tables from a folder and return a DataFrame
    streaming/  Structured Streaming ingest jobs with saved progress
"""

__version__ = "0.1.0"
