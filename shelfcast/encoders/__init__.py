"""Feature encoders, implemented as `pyspark.ml` estimators whose fitted models can be applied to new data or saved."""
