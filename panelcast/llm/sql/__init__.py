"""Plain SQL (DuckDB dialect) equivalents of the corpus jobs with exact results, enumerating every window explicitly."""

from importlib.resources import files


def load_query(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
