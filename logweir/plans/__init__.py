"""Job definitions, one package per domain.

A module exposes up to three layers: DataFrame transformations, ``start_...`` or ``write_...``
entry points that take a source and an output, and a function of ``(spark, data_dir)`` that
runs the job over a directory of stored feeds and returns its result.
The ``.sql`` file of the same name is an independent reference query used by the tests.
"""
