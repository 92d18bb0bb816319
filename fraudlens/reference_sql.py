"""Reference statements of the queries in plain SQL, for testing.

Each file in ``operators/sql`` states one table in DuckDB's dialect over the
raw input tables (``payments``, ``cardholders``, ``dispositions``, ...)
registered as views. They use plain per-card windows and straightforward
aggregates, independent of the Spark plans, so comparing the two checks the
Spark operators. Shared building blocks are plain SQL files too and are
prefixed as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

# Building blocks, in dependency order: name of the CTE and its file.
BLOCKS = (
    ("staged", "staged_payments"),
    ("planted", "planted_rows"),
    ("arrived", "arrivals"),
    ("detected", "detectors"),
    ("sweeps", "sweep_rows"),
    ("scores", "risk_scores"),
    ("alerts", "fraud_attribution"),
    ("profiles", "user_risk_profiles"),
    ("evaluation", "model_evaluation"),
    ("calibration", "threshold_calibration"),
    ("queue", "triage_queue"),
    ("latest", "latest_status"),
    ("top_travel", "top_travel_alerts"),
    ("bursts", "velocity_bursts"),
    ("top_drift", "top_drift_alerts"),
    ("top_users", "top_risk_users"),
)


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str:
    return "\n".join(l for l in _text(name).splitlines() if not l.lstrip().startswith("--")).strip()


def _needs(name: str) -> list[str]:
    """Blocks named on a ``-- needs: a, b`` line, with their own needs first."""
    out: list[str] = []
    for line in _text(name).splitlines():
        if line.startswith("-- needs:"):
            for block in (b.strip() for b in line.split(":", 1)[1].split(",")):
                for dep in _needs(block) + [block]:
                    if dep not in out:
                        out.append(dep)
    return out


def _staged_from(name: str) -> str | None:
    for line in _text(name).splitlines():
        if line.startswith("-- staged from:"):
            return line.split(":", 1)[1].strip()
    return None


def statement(name: str) -> str:
    """A complete statement for one query: every block it needs as a CTE.

    A ``-- staged from: block`` line makes the query run over that block's
    rows in place of the staged payments (the block reads the staged
    payments, renamed ``staged_base``).
    """
    ctes = dict((block, cte) for cte, block in BLOCKS)
    needed = _needs(name)
    source = _staged_from(name)
    parts = []
    if source:
        rename = lambda sql: sql.replace(" staged", " staged_base").replace("(staged", "(staged_base")
        base = [b for b in _needs(source) if b != "staged_payments"]
        parts.append(f"staged_base AS (\n{_body('staged_payments')}\n)")
        parts += [f"{ctes[b]} AS (\n{rename(_body(b))}\n)" for b in base]
        parts.append(f"staged AS (\n{rename(_body(source))}\n)")
        needed = [b for b in needed if b not in ("staged_payments",) and b not in base]
    parts += [f"{ctes[b]} AS (\n{_body(b)}\n)" for b in needed]
    if not parts:
        return _body(name)
    return "WITH " + ",\n".join(parts) + "\n" + _body(name)


def reference_sql() -> dict[str, str]:
    """Every query that has a reference statement, by query name."""
    blocks_only = {"staged_payments", "detectors", "latest_status", "planted_rows", "arrivals", "injected_log", "sweep_rows"}
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in blocks_only}
