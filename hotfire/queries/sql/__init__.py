"""What the queries return, stated as plain DuckDB SQL over the same tables. The tests compare the two.

Each file is one SELECT, in which ``{other_file}`` stands for that file's result.
"""

import re
from importlib import resources


def names() -> list[str]:
    """The names of all statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """A self-contained statement, with the statements that it builds on as subqueries."""
    text = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda used: f"(\n{build_statement(used[1])})", text
    )
