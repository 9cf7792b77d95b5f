"""statlake: a Spark-native load, validation and publishing engine for fantasy-baseball feeds.

The package has two layers.  ``functions``, ``operators`` and ``sources`` are
generic DataFrame building blocks (JSON presence tests, first/last-arrival
deduplication, two-key conflict resolution, dense ids, unpivots, quality
checks).  ``plans`` declares the baseball model on top of them: one function
per load table, report, check and publishing step.  ``streaming`` holds the
Structured Streaming jobs that keep current-state tables up to date.
"""

__version__ = "0.1.0"
