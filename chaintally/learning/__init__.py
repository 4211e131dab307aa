"""Models trained on the logs with Spark ML and DataFrames.

Each job trains a model, publishes it with its evaluation metrics as one version, and scores the
data. With ``reuse_model`` it skips training and scores with the version in its output folder.
"""
