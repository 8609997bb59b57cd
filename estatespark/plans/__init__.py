"""Jobs over the three input tables, each a function of (spark, folder) returning a DataFrame.

The folder holds ``parcel_transactions``, ``parcel_attributes`` and ``scoring_roster`` as
Parquet.  Where a job's result can be stated in SQL, a ``.sql`` file of the same name lies
beside this module and computes it over views named after the three tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
