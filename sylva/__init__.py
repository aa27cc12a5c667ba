"""sylva: categorical feature engineering and multiway ID3 decision trees on Spark.

The library reads product-review landing data, turns raw string fields into
categorical features and a helpfulness label, measures entropy and
information gain with distributed aggregations, grows multiway ID3 trees one
level at a time and scores whole tables with native Spark expressions.

Subpackages:

* ``sylva.sources``   -- table, TSV and text readers and writers
* ``sylva.functions`` -- Column -> Column encoders and entropy helpers
* ``sylva.operators`` -- DataFrame -> DataFrame transforms and statistics
* ``sylva.plans``     -- level-wise ID3 training and tree routing/scoring
* ``sylva.streaming`` -- Structured Streaming versions of the batch jobs
* ``sylva.jobs``      -- runnable jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
