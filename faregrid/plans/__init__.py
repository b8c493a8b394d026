"""Jobs: operators wired to stored tables, plus plan building blocks.

Each job function takes ``(spark, location)`` where ``location`` is the folder
holding the stored tables, and returns a DataFrame.
"""
