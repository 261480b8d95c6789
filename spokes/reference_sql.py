"""Reference SQL (DuckDB dialect) for the jobs, used to test them.

Each ``sql/<job>.sql`` file states what its job returns directly over the
raw exports, registered as views named ``riders_raw``, ``payments_raw``,
``stations_raw``, ``trips_raw``, ``trips_late`` and ``rider_updates``.
Files may start with ``-- uses: a, b`` to pull in the shared definitions
``sql/_a.sql`` and ``sql/_b.sql`` as leading common table expressions.
"""

from __future__ import annotations

from importlib import resources

USES = "-- uses:"


def _text(name: str) -> str:
    return resources.files("spokes").joinpath("sql", name).read_text()


def _expand(body: str) -> str:
    lines = body.splitlines()
    uses: list[str] = []
    if lines and lines[0].startswith(USES):
        uses = [u.strip() for u in lines[0][len(USES):].split(",") if u.strip()]
        lines = lines[1:]
    if not uses:
        return "\n".join(lines)
    ctes = ",\n".join(f"{u} AS (\n{_text('_' + u + '.sql').strip()}\n)" for u in uses)
    rest = "\n".join(lines).lstrip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    folder = resources.files("spokes").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = _expand(entry.read_text())
    return out
