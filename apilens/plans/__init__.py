"""Whole jobs over a folder of tables, each ``f(spark, tables_dir) -> DataFrame``, with reference SQL for tests."""
