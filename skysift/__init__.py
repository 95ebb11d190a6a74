"""skysift: distributed cleaning, profiling, sampling, modelling and scoring of
labelled sky-survey catalogues on Spark SQL, MLlib and Structured Streaming.

Operators are plain functions from DataFrame to DataFrame; the ``plans``
package composes them into named jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
