"""DuckDB SQL stating what several jobs return, over views named after the input tables
(``reservations``, ``zip_points``, ``osm_lines``, ``study_area``).

It is a second, independent statement of each job's result, used by the tests.  Shared
pieces are written once and spliced in where a file names them in braces:
``{typed_reservations}``, ``{zip_keys}``, ``{facility_points}``, ``{study_area_edges}``,
``{point_areas}`` and ``{clean_rows}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PIECES = ["typed_reservations", "zip_keys", "facility_points", "study_area_edges", "point_areas",
           "clean_rows"]


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load(name: str) -> str:
    """The SQL of one job, shared pieces spliced in as subqueries."""
    text = _raw(name)
    for _ in range(len(_PIECES)):
        for piece in _PIECES:
            text = text.replace("{" + piece + "}", "(" + _raw(piece) + ")")
    return text


def names() -> list[str]:
    """Jobs that have SQL (shared pieces excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PIECES)
