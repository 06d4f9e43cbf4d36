"""netvigil: binary classification and anomaly detection on connection records, on Spark.

The package covers the whole workflow of labelling network connections as normal or
anomalous: ingesting raw landed lines, encoding labels, reproducible keyed splits,
chi-square feature selection, decision trees and elastic-net logistic regression,
exact and binned ROC / AUC / F1 metrics, grid-search cross-validation, run reports,
and streaming ingestion and scoring.

Layout:
    sources/    readers, line validation, CSV/text sinks, record merging
    functions/  column expressions and small numeric helpers
    operators/  DataFrame -> DataFrame / model building blocks
    plans/      end-to-end queries and jobs over a folder of tables
    streaming/  Structured Streaming versions of ingestion, scoring and counting
"""

__version__ = "0.1.0"
