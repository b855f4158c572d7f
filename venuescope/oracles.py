"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `sql/<job>.sql` file is named for the job it checks and reads the raw
tables as views named after them. A file may begin with a line
`-- uses: a, b` naming other files whose results it reads; `all_sql()`
inlines those as common table expressions, so every returned statement runs
on the raw views alone. Tests run the statements in DuckDB and compare their
rows with the Spark jobs' rows.
"""

from __future__ import annotations

from importlib import resources


def _files() -> dict[str, str]:
    out = {}
    for f in resources.files("venuescope.sql").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def compose(name: str, files: dict[str, str] | None = None) -> str:
    files = files or _files()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(files[n]):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    if not deps:
        return files[name]
    ctes = ",\n".join(f"{d} AS (\n{files[d]}\n)" for d in deps)
    return f"WITH {ctes},\n__result AS (\n{files[name]}\n)\nSELECT * FROM __result"


def all_sql() -> dict[str, str]:
    files = _files()
    return {name: compose(name, files) for name in sorted(files)}


def job_sql() -> dict[str, str]:
    """Reference SQL of the files named after a job in `venuescope.jobs`
    (helper files such as intermediate tables are left out)."""
    from venuescope import jobs

    return {name: sql for name, sql in all_sql().items() if callable(getattr(jobs, name, None))}
