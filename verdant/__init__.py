"""Distributed training, scoring and monitoring of multiclass classifiers on Spark.

The package takes a labelled table to a trained classifier and a scored table
without collecting the data onto one machine:

* ``verdant.sources``   - reading and writing tables, the stored-model tables;
* ``verdant.functions`` - column expressions (soft-max, arg-max, tree walks, hashes);
* ``verdant.operators`` - DataFrame -> DataFrame building blocks (split, profile,
  encode, boost, logit, metrics, run log and model registry);
* ``verdant.plans``     - end-to-end jobs over a folder of Parquet tables;
* ``verdant.streaming`` - the streaming scoring and monitoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
