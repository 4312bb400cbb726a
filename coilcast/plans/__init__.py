"""Jobs and reports that run on a plant's data directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept an
``output_dir``, which defaults to the application's scratch space.
"""
