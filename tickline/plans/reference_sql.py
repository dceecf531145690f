"""Reference SQL (DuckDB dialect) stating what the jobs return.

The ``.sql`` files beside this module restate each job's result over views
named after the tables, without Spark; tests compare the Spark jobs with
them.  Files in ``FRAGMENTS`` hold common table expressions, which query files
pull in through their name in braces: ``message_checks.sql`` restates decoding,
conforming and validation, ``daily_changes.sql`` the closing prices.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Query name -> SQL file (without extension) when several queries share one statement.
SHARED = {
    "stream_latest_quotes": "latest_quote_board",
    "stream_reject_counts": "reject_reason_counts",
    "stream_late_tick_alerts": "late_tick_report",
    "stream_dedup_redelivered": "redelivered_record_dedup",
    "ensure_tick_table": "stored_ticks",
    "compact_closed_chunks": "stored_ticks",
    "ingest_stream": "stored_ticks",
    "refuse_foreign_checkpoint": "stored_ticks",
    "ingest_restart_exactly_once": "ingest_ticks_to_store",
    "publish_ticks": "published_store",
}

#: SQL files that are building blocks or cover only some columns of a query.
FRAGMENTS = {"message_checks", "daily_changes"}
NOT_QUERIES = FRAGMENTS | {"stored_ticks", "published_store", "ingest_ticks_to_store", "batch_audit_counts"}


def load(name: str) -> str:
    """The statement in ``<name>.sql`` with shared fragments filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    shared = {f: (SQL_DIR / f"{f}.sql").read_text().strip() for f in FRAGMENTS}
    # the same checks over the topic that polls are published to
    shared["poll_message_checks"] = shared["message_checks"].replace("FROM tick_topic", "FROM poll_topic")
    for fragment, content in shared.items():
        text = text.replace("{" + fragment + "}", content)
    return text


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query whose result SQL can state."""
    own = {p.stem: load(p.stem) for p in SQL_DIR.glob("*.sql") if p.stem not in NOT_QUERIES}
    shared = {q: load(f) for q, f in SHARED.items()}
    return {**own, **shared}
