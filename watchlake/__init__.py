"""A PySpark lakehouse for the viewing activity of a media service.

Landing CSV files are ingested (Bronze), cleaned into typed events (Silver), aggregated into
metrics (Gold) and loaded into a warehouse. Quality checks, analytics, streaming jobs and models
read those layers.
"""

__version__ = "0.1.0"
