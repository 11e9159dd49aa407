"""Whole jobs: read a folder of league tables, run the operators, write.

Each public function takes ``(spark, folder)`` (plus optional parameters)
and returns the job's result as a DataFrame.
"""
