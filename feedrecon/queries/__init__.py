"""Predefined queries over a folder of Parquet tables, each called as ``query(spark, folder)``.

Each module has a matching ``<module>_sql.py`` with reference implementations in DuckDB SQL, written
for readability rather than speed. The tests compare the results of the two.
"""
