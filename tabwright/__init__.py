"""tabwright: tabular analytics on Spark.

Operators are plain functions over DataFrames (usable with ``df.transform``);
fitted steps are ``pyspark.ml`` estimators or small parameter tables. Jobs that
answer concrete questions over the bundled table families live in
``tabwright.plans``; streaming jobs live in ``tabwright.streaming``.
"""

__version__ = "0.1.0"
