"""End-to-end jobs.  Every public job takes ``(spark, data_dir)`` and returns a DataFrame.

Some jobs have reference SQL beside them (``*.sql``), stating their result
over the stage tables in plain SQL; :func:`reference_sql` reads it.
"""

from pathlib import Path


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
