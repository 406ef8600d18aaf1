"""trayline: Spark analytics for an inpatient meal service.

The package turns the operational tables and event logs of a hospital food
service (staff, patients, menu, meal orders, packed-meal orders, command logs,
socket/HTTP events, logins and requests) into reports, worklists, validated
snapshots, audit rows and routed notifications.  Every operator takes and
returns Spark DataFrames; nothing is collected to the driver.

Layout:

* ``trayline.sources``   - schemas, table readers, loaders, JDBC and exports
* ``trayline.functions`` - reusable Column expressions (text, dates, keywords)
* ``trayline.operators`` - DataFrame -> DataFrame operators
* ``trayline.plans``     - jobs that read a folder of tables and run operators
* ``trayline.streaming`` - Structured Streaming versions of the event jobs
"""

__version__ = "0.1.0"
