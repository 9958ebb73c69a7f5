"""Build a copy of the smallest test tables with edge-case rows appended. All added values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casesift.roles import EXAM_LAYOUT

EDGE_CASE_CELLS = [
    None,
    "",
    "  ",
    " ? ",
    "1\n",
    "\t1",
    *"NaN nan -0 +1 1. .5 1E0 1e999 1e 1,0 0x1 1d".split(),
]


def _add_exam_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    edge_rows = [
        rng.choice(rows)
        | {
            "case_id": -i,
            "site_id": rng.choice([None, 7]),
            rng.choice(EXAM_LAYOUT.cells): cell,
        }
        for i, cell in enumerate(EDGE_CASE_CELLS * 3, start=1)
    ]
    noon = datetime(2024, 2, 29, 12)
    boundary_row = rows[0] | {
        "case_id": 0,
        "site_id": 8,
        "examined_at": noon,
        "received_at": noon + timedelta(hours=24),
    }
    return rows + edge_rows + [boundary_row] + [rows[1]] * (len(rows) // 2)


def _add_exam_line_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    lines = [
        "",
        " ",
        "," * 13,
        "," * 14,
        '"1",' * 13 + "1",
        "-0," * 13 + "0",
        "0," * 13 + "0.0",
        "1," * 13 + "1e999",
    ]
    file_names = ["_hidden.csv", "a b/c=d.csv", "Only blanks"]
    return rows + [
        {"line_id": -i, "file_name": rng.choice(file_names), "raw_line": line}
        for i, line in enumerate(lines, start=1)
    ]


def _add_panel_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    complete_rows = [row for row in rows if len(row["features"] or ()) == 30]
    edge_rows = []
    for i, value in enumerate(
        [None, math.nan, math.inf, -math.inf, -0.0, 0.0] * 4, start=1
    ):
        features = list(rng.choice(complete_rows)["features"])
        features[rng.randrange(29)] = value
        edge_rows.append(
            {"case_id": -i, "label": rng.choice([0, 1, 2, None]), "features": features}
        )
    return rows + edge_rows + [{"case_id": 0, "label": 1, "features": []}]


def _add_fold_list_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    return (
        rows
        + [
            rng.choice(rows) | {"fold": fold}
            for fold in (None, -2, 9)
            for _ in range(40)
        ]
        + [rows[0]] * 500
    )


def _add_case_score_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    scores = [None, math.nan, -0.0, 0.0, 0.5, 1.0, 1.5, 5e-324]
    return rows + [
        rows[0]
        | {
            "case_id": -i,
            "model": model,
            "score": rng.choice(scores),
            "outcome": rng.choice(outcomes),
        }
        for model, outcomes in (("", [0, -1, 3, None]), ("Ward_net ", [1]))
        for i in range(60)
    ]


def _add_fold_result_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    overrides = [
        *({"dataset": name} for name in ("Val", "val ", "val/test", "")),
        *({"arch": arch} for arch in ("", " 2_1", 'a,"b"\nc', "é", None)),
        *({"n_iter": steps} for steps in (0, -1, None)),
        *({name: math.nan} for name in ("alpha", "roc_auc", "acc", "cost")),
        {"grid": "draft"},
        {"grid": "unknown"},
        {"fold": None},
        {"search_id": -1, "roc_auc": None},
        {"logged_at": datetime(2030, 1, 1)},
    ]
    return rows + [
        rng.choice(rows) | override for override in overrides for _ in range(4)
    ]


def _add_marker_test_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    p_values = [None, math.nan, -0.1, 0.0, 1e-300, 0.01, 0.05, 1.0]
    tied_rows = [
        rows[0] | {"study_id": -1, "feature": f"tied {i}", "p": rng.choice(p_values)}
        for i in range(200)
    ]
    return rows + tied_rows + [rows[0] | {"study_id": -2, "p": None}]


def _add_lineitem_edge_cases(rows: list[dict], rng: random.Random) -> list[dict]:
    overrides = [
        *({"l_returnflag": flag} for flag in (None, "r", "R ")),
        *({"l_linestatus": status} for status in (None, "", "f")),
        {"l_tax": math.nan},
        {"l_quantity": None},
        {"l_linenumber": None},
        {},
    ]
    return rows + [
        rng.choice(rows) | override for override in overrides for _ in range(20)
    ]


_EDGE_CASE_GENERATORS = {
    "exams": _add_exam_edge_cases,
    "exam_lines": _add_exam_line_edge_cases,
    "panels": _add_panel_edge_cases,
    "fold_lists": _add_fold_list_edge_cases,
    "case_scores": _add_case_score_edge_cases,
    "fold_results": _add_fold_result_edge_cases,
    "marker_tests": _add_marker_test_edge_cases,
    "lineitem": _add_lineitem_edge_cases,
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(0)
    for name in (
        *_EDGE_CASE_GENERATORS,
        "feature_notes",
        "search_grids",
        "net_inputs",
        "net_weights",
    ):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = (
            _EDGE_CASE_GENERATORS[name](table.to_pylist(), rng)
            if name in _EDGE_CASE_GENERATORS
            else table.to_pylist()
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
