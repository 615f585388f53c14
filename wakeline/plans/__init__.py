"""Prebuilt pipelines that run the library's jobs on a directory of input tables.

Each domain has a `queries` module whose public functions take `(spark, data_dir)` and return a
DataFrame. Functions that persist data also take `work_dir`, which defaults to a new location in
the shared directory. A streaming run resumes when given its previous `work_dir`.

Next to each module, `<query>.sql` contains the equivalent DuckDB query, used as a reference in
tests. A `-- uses: a, b` line in that file includes `shared_sql/a.sql` and `shared_sql/b.sql`.
"""
