"""DataFrame -> DataFrame operators of the shop analytics.

Each operator takes typed tables (see :mod:`shoplens.schemas`) and returns a lazy
DataFrame; nothing is collected to the driver.  Where an operator's result can be
stated in SQL, the module holds that SQL as a constant named for what it computes;
the tests run it in DuckDB over the same tables and compare.
"""
