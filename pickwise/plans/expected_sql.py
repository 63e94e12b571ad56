"""Expected-result SQL of the jobs that have one, for checking them against DuckDB.

Each ``<query>.sql`` file beside the job modules states, over the tables as
views named like the tables, what that job returns.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def expected_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
