"""End-to-end jobs. Each ``*_job(spark, data_dir)`` reads the raw tables under
``data_dir`` and returns its result DataFrame; the ``.sql`` files beside the
modules state the same results in plain SQL over the raw tables.

A SQL file may read another result by name; its first line then says so with
``-- uses: name, ...`` and ``load_sql`` inlines those results as CTEs, so every
loaded statement reads raw tables only.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def load_sql(name: str, _seen: tuple[str, ...] = ()) -> str:
    """Reference SQL ``<name>.sql`` with the results it uses inlined as CTEs."""
    text = _text(name)
    deps = _uses(text)
    body = _body(text)
    if not deps:
        return body
    ctes = [f"{dep} AS (\n{load_sql(dep, _seen + (name,))}\n)" for dep in deps]
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
