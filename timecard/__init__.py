"""timecard: calendar events to project-coded time entries, as Spark jobs.

The package reads landed calendar events, time entries, the project catalogue,
sync triggers and the model registry; it matches meetings to time already
logged, builds labelled training sets, trains a one-vs-rest linear SVM with
Spark MLlib, and writes the missing time entries without duplicates, in batch
or with Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
