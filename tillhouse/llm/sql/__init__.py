"""DuckDB SQL reference implementations of selected corpus queries, not designed to scale."""

from pathlib import Path


def load_statement(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
