"""shelfmark: a Spark-native engine for building and searching a library catalogue.

The package turns an accession register, shelf exports and a metadata provider's
records into a deduplicated book catalogue, a vector index over it, and the
queries a catalogue front end answers (paging, ISBN lookup, keyword search and
semantic search).  Every operator is a function from DataFrames to a DataFrame,
so Catalyst plans each job as a whole.

Layout:
    functions/   Column expressions (text cleaning, ISBN picking, display values).
    sources/     Readers and writers: register CSV, JSON lines, BibTeX, HTML, snapshots.
    operators/   DataFrame -> DataFrame steps (joins, deduplication, ranking, search).
    plans/       Table-level jobs: read named tables from a folder, run the operators.
    streaming/   Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
