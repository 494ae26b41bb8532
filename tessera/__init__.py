"""tessera: batch and streaming analytics on Spark DataFrames.

The library covers four areas, each as plain functions that take and return
DataFrames so Catalyst plans every step:

* dormitory loading: validate JSON record files, load them file by file into
  stored tables without duplicating keys, report on room occupancy and export
  the reports as JSON or XML (``operators.dorm``, ``operators.rooms``,
  ``plans.dorm_job``, ``streaming.dorm_stream``);
* census profiling and a salary classifier (``operators.census``,
  ``operators.classifier``, ``plans.census_job``);
* distribution statistics and ordered-sequence transforms over readings
  (``operators.distribution``, ``operators.sequences``, ``plans.readings_job``);
* film-rental store reports, batch and streaming (``operators.rentals``,
  ``plans.rental_job``, ``streaming.rental_stream``).
"""

__version__ = "0.1.0"
