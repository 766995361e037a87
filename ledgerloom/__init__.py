"""Financial health, risk and fraud analytics for listed companies on Apache Spark.

Package layers, from lowest to highest:

``functions``   column expressions for amounts, dates, labels, CSV and JSON text.
``sources``     input tables, file archives, sinks and tables that support upserts.
``operators``   DataFrame transformations that implement the business rules.
``models``      segmentation, classifiers and model evaluation.
``stores``      tables that accumulate crawled data, and downstream publishing.
``plans``       reports: functions of ``(spark, input_dir)`` that do not publish output.
``jobs``        batch jobs: functions of ``(spark, input_dir, output_dir)`` that write their results.
``streaming``   streaming jobs that update stored results as new rows arrive.
"""

__version__ = "0.1.0"
