"""clicklens: click-log analytics and audience prediction on Spark DataFrames.

The library turns a raw ad-click log, its ad catalog and user labels into
cleaned tables, per-user behavioural features, association scores, token
sequences, embeddings, cross-validated class probabilities and ensembled
predictions.  Every operator is a function from DataFrames to DataFrames;
the jobs in :mod:`clicklens.plans` wire them to tables on disk.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
