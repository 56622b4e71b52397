"""The relational jobs restated in DuckDB SQL, over the input tables as views. The tests compare the two."""

from importlib.resources import files


def read_duckdb_sql(job: str) -> str:
    return files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
