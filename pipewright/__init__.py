"""pipewright: spec-driven machine-learning pipelines as Spark DataFrame jobs.

The package turns declarative stage lists and training strategies into
``pyspark.ml`` pipelines, and ships the feature, model, evaluation and
data-preparation jobs of a model-training service as plain DataFrame plans.

Layout:

* ``sources``    - table readers with declared schemas, sample ingest, synthetic tables
* ``functions``  - column expressions (tokens, vectors, keyed splits)
* ``operators``  - DataFrame operators (features, text, models, metrics, mining)
* ``plans``      - pipeline specs, training strategies and the training jobs they drive
* ``streaming``  - incremental label upserts with Structured Streaming
* ``jobs``       - one function per reported job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
