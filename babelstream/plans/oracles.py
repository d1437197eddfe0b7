"""Reference SQL that states what some jobs return, for checking them.

Each ``<job>.sql`` file in this folder is a query over the tables registered
as views under their own names (``tweet_lines``, ``topic_messages``,
``word_vectors``, ``vector_models``, ``run_requests``, ``report_files``),
written for DuckDB. The tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def load_all() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
