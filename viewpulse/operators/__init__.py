"""DataFrame -> DataFrame analyses over snapshot rows and platform members.

Beside the modules lie DuckDB SQL files, one per analysis, that state what each analysis
returns over the stored tables registered as views (archive, id_lists). They are the
reference the tests compare the Spark jobs with; ``reference_sql(name)`` returns one.
"""

from pathlib import Path


def reference_sql(name: str) -> str:
    """The reference SQL of analysis ``name`` (a file ``<name>.sql`` beside this module)."""
    return Path(__file__).with_name(f"{name}.sql").read_text()
