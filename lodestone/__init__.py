"""lodestone: incremental k-means clustering of landed numeric data on Spark.

The library turns raw text deliveries (feature files, label files, center
files, a socket stream and a model log) into validated tables, fits k-means
models for many datasets at once with four update strategies (cumulative
refit, warm start, weighted merge, online with decay), and scores models
against known true centers.

Layout:
    functions/  column expressions (text parsing, vector arithmetic)
    sources/    readers that turn landed tables into clean typed tables
    operators/  the clustering work: assignment, Lloyd fits, online folds,
                center matching
    plans/      end-to-end jobs, each a function of (spark, tables_dir)
    streaming/  Structured Streaming ingestion and online training
"""

__version__ = "0.1.0"
