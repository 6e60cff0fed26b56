"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside the job code states in plain SQL (DuckDB
dialect, source tables as views under their own names) what the job of the
same name returns. ``{other}`` inside a file stands for the SQL of another
file, inlined as a subquery.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
# Folders of the package holding reference SQL beside the jobs.
_FOLDERS = [_HERE, os.path.join(os.path.dirname(_HERE), "streaming")]
_REF = re.compile(r"\{([a-z][a-z_0-9]*)\}")


def _files() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for f in os.listdir(folder):
            if f.endswith(".sql"):
                out[f[:-4]] = os.path.join(folder, f)
    return out


def available() -> list[str]:
    return sorted(_files())


def reference_sql(name: str) -> str:
    with open(_files()[name], encoding="utf-8") as fh:
        text = fh.read()
    return _REF.sub(lambda m: reference_sql(m.group(1)), text)
