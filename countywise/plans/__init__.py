"""Composed jobs. Each module pairs DataFrame-level functions with runners
``run_<job>(spark, data_dir)`` that read the input tables of one data folder; the
``*.sql`` files beside them state several jobs' results in DuckDB SQL for the tests."""
