"""Order-risk analytics on Spark: feature rows for speculative-order detection, model
training and evaluation, scoring and explanations, as DataFrame jobs."""
