"""DuckDB reference SQL for the queries whose results SQL can state exactly.

Each ``<name>.sql`` file beside this module computes, over views named after the
tables, what the query of the same name returns; the EM fits are generated in
``em.py``. The tests compare each with its query.
"""

from __future__ import annotations

from importlib import resources
