"""Built-in jobs for four datasets: house sales, hotel bookings, invoice lines and campaign customers.

Every job takes a Spark session and a ``source`` directory and returns a DataFrame. Jobs that save
tables or models also take an ``output`` directory; by default they write under ``spark.checkpoint.dir``.
"""
