"""Feature preparation, models, clustering and validation, as `pyspark.ml` estimators and DataFrame jobs.

Models are trained on a DataFrame with the columns `id`, `features` (a vector) and, if
supervised, `label`. They add a `prediction` column. The classifiers defined here also add `score`,
the probability of class 1.
"""
