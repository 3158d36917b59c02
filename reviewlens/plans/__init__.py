"""Named jobs: each reads the raw tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` first; optional keyword parameters carry the
job's own settings (a city, a user, an output folder).  Output folders default to a
fresh folder under the shared checkpoint root (see ``reviewlens.config``).
"""
