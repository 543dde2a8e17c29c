"""tripfit: trip-duration regression as Spark DataFrame jobs.

The package reads trip tables (or raw trip CSV lines), derives distance
features, makes reproducible hash-based splits and folds, trains linear
models by full-batch or mini-batch gradient descent with optional L1/L2
penalties, tunes them by cross-validated grid search and writes the
reports as tables.

Layout:

* ``functions`` - column expressions (features, hashes, parsing rules).
* ``sources``   - table loading, raw CSV line handling, report sinks.
* ``operators`` - DataFrame -> DataFrame building blocks (splits,
  trainer, scoring, metrics, validation, summaries).
* ``plans``     - whole jobs composed from operators (grid search,
  holdout report, learning curve, CSV-to-report, history reports).
* ``streaming`` - Structured Streaming jobs (ingest, dedup, upsert,
  windowed counts, monitoring, scoring).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
