"""Supervised learning on tables, expressed as Spark DataFrame jobs.

Given a headed tab-separated file (or any DataFrame) and the name of a target
column, the package binds a label and an ordered feature vector, splits rows
70/30 or takes a separate test set, trains one of seven learners with Spark ML,
scores labelled or unlabelled rows and reports error, precision, AUC,
confusion matrices, curves and regression metrics as DataFrames.

Sub-packages:

* ``sources``   -- table loading, raw-line model of tab-separated files, file system helpers
* ``functions`` -- column expressions: number text, split hashing, labelled-point text
* ``operators`` -- reusable DataFrame operators: versions, features, learners, voting, metrics
* ``plans``     -- end-to-end jobs over the project tables, each ``(spark, base_dir) -> DataFrame``
* ``streaming`` -- Structured Streaming jobs with restartable checkpoints
"""

__version__ = "0.4.0"
