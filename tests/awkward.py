"""Generators for small input tables that cover edge cases.

All rows are synthetic, and the invalid values and malformed documents are intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from epiloom.schema import DECLARED_COLUMNS, MEASURES, STATIC_COLUMNS
from epiloom.sources.inputs import SCHEMAS
from tests.support import arrow_table

HOT_LOCATION = "Quorvane"
LOCATION_NAMES = [
    "Zed",
    "alba",
    "Alba",
    " Alba",
    "Ëlm",
    "",
    'd\'Or, "Isle"',
    "\U0001f30d",
    "Ａ",
    "World",
    "Blank",
]
CONTINENTS = {"World": None, "Blank": "", "Zed": " ", "Ëlm": "Ëast", "alba": "north"}
DATES = [
    "2020-02-29",
    "2020-03-01",
    "2021-05-02",
    "2021-05-03",
    "2021-05-04",
    "2022-03-31",
    "2022-04-01",
]
DATES += [
    "2022-04-02",
    "2022-06-30",
    "2022-10-31",
    "2022-11-01",
    "2022-11-07",
    "2022-11-08",
]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "2022-06-31",
    "07.06.2022",
    "2021-5-3",
    "2021-05-03 ",
    "2021-05-03\n",
]
INVALID_NUMBERS = [
    "",
    "  ",
    "NaN",
    "Infinity",
    "n/a",
    "1,250.0",
    "1e999",
    "5d",
    "0x10",
    "\t5",
    "5\n",
    "+",
    ".",
]
VALID_NUMBER_STRINGS = [" 5.0 ", "5", "+5.", ".5", "1.25E2", "-0.0", "0", "-3.0"]
UNITS = [None, None, "kits", "Kits", "", "a.b `c`"]
EXTRA_KEYS = [
    "cases.probable",
    "beds free/total",
    "remark",
    "Remark",
    "location",
    "record_id",
    "NEW_CASES",
    "`",
]
SPARSE_MEASURES = [
    *MEASURES[:8],
    "total_deaths_per_million",
    "icu_patients",
    "hosp_patients",
    "total_tests",
]
SPARSE_MEASURES += ["positive_rate", "tests_per_case"]
START_TIME = datetime(2021, 1, 30)


def write_tables(folder: Path, empty: bool = False) -> str:
    """Write all input tables. If ``empty`` is set, the report and location tables have no rows."""
    rng = random.Random(7)
    data_tables = {
        "observations": _generate_observations(rng),
        "location_info": _generate_location_info(rng),
        "raw_locations": _generate_raw_locations(rng),
        "feed_files": _generate_feed_files(rng),
        "fact_documents": _generate_fact_documents(rng),
    }
    static_tables = {
        "declared_columns": [
            (line_no, f" \t{name}\r")
            for line_no, name in reversed(list(enumerate(DECLARED_COLUMNS)))
        ],
        "run_requests": list(
            enumerate(["2021-5-4", None, "2021-05-03", "2021-02-30", "", "2030-01-01"])
        ),
        "model_nodes": _generate_model_nodes(rng),
    }
    for name, rows in (data_tables | static_tables).items():
        table = arrow_table(
            [] if empty and name in data_tables else rows, SCHEMAS[name]
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _random_location(rng: random.Random) -> str | None:
    return (
        HOT_LOCATION
        if rng.random() < 0.4
        else rng.choice([*LOCATION_NAMES, None, "Unknown"])
    )


def _random_value(rng: random.Random) -> str:
    draw = rng.random()
    if draw < 0.3:
        return rng.choice(INVALID_NUMBERS if draw < 0.05 else VALID_NUMBER_STRINGS)
    return f"{rng.expovariate(0.02):.1f}"


def _random_report(rng: random.Random) -> dict:
    report = {
        name: _random_value(rng) for name in SPARSE_MEASURES if rng.random() < 0.8
    }
    report["date"] = rng.choice(BAD_DATES if rng.random() < 0.08 else DATES)
    return report | {"tests_units": rng.choice(UNITS), "stringency_index": "0.1"}


def _random_entry(rng: random.Random) -> dict | None:
    extra_fields = {
        key: rng.choice(["x", "", None]) for key in EXTRA_KEYS if rng.random() < 0.1
    }
    return (
        rng.choice([None, {}])
        if rng.random() < 0.06
        else _random_report(rng) | extra_fields
    )


def _random_location_attributes(rng: random.Random, location: str | None) -> dict:
    attributes = {
        name: rng.choice([None, math.nan, math.inf, 1.0, 2.5, 40.0, 7e6])
        for name in STATIC_COLUMNS[:-1]
    }
    return attributes | {
        "location": location,
        "continent": CONTINENTS.get(location, rng.choice(["North", "South"])),
    }


def _generate_observations(rng: random.Random) -> list[dict]:
    remarks = [None, "", 'line\nbreak \\ "quoted" é ']
    rows = [
        _random_report(rng)
        | {"location": _random_location(rng), "remark": rng.choice(remarks)}
        for _ in range(260)
    ]
    rows += [rng.choice(rows) for _ in range(30)] + [
        rows[0] | {"location": HOT_LOCATION, "date": "2022-04-01"}
    ] * 110
    rows += [rows[1] | {"location": "Lone", "date": "2022-04-02"}]
    ids = rng.sample(range(-1000, 10**15), len(rows))
    return [
        row | {"obs_id": obs_id, "loaded_at": _random_timestamp(rng)}
        for row, obs_id in zip(rows, ids)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(days=rng.randrange(4))


def _generate_location_info(rng: random.Random) -> list[dict]:
    names = [
        *LOCATION_NAMES,
        HOT_LOCATION,
        HOT_LOCATION,
        "Lone",
        "Silent",
        "Silent",
        "Alba",
    ]
    return [
        _random_location_attributes(rng, name) | {"info_id": -index}
        for index, name in enumerate(names)
    ]


def _generate_raw_locations(rng: random.Random) -> list[dict]:
    names = [
        HOT_LOCATION,
        HOT_LOCATION,
        HOT_LOCATION,
        None,
        None,
        "Fresh",
        *LOCATION_NAMES,
    ]
    records = [
        _random_location_attributes(rng, name)
        | {"data": [_random_entry(rng) for _ in range(25)]}
        for name in names
    ]
    records += [
        records[0],
        _random_location_attributes(rng, "Lone") | {"data": []},
        _random_location_attributes(rng, "Silent") | {"data": None},
    ]
    return [record | {"record_id": 100 - index} for index, record in enumerate(records)]


def _generate_feed_files(rng: random.Random) -> list[tuple]:
    def generate_record() -> dict:
        attributes = _random_location_attributes(rng, _random_location(rng))
        attributes = {
            name: value
            for name, value in attributes.items()
            if value == value and value != math.inf
        }
        population = rng.choice(
            [1200, 1200.7, "-3.9", " 12 ", "many", 1e30, None, True]
        )
        entries = [_random_entry(rng) for _ in range(rng.randrange(20))]
        entries = [
            entry and entry | {"new_deaths": rng.choice([3, 2.5, 1e-7, None])}
            for entry in entries
        ]
        return attributes | {
            "population": population,
            "data": rng.choice([entries] * 6 + [None]),
            "notes": {"a": 1},
        }

    def generate_body() -> str:
        members = {
            "b": generate_record(),
            "Z": generate_record(),
            "é": generate_record(),
            "none": None,
            "text": "{}",
            "number": 4,
            "list": [],
        }
        return json.dumps(members, indent=rng.choice([None, 1]))

    valid_bodies = [generate_body() for _ in range(8)]
    edge_case_bodies = [None, "", " ", "{}", "[]", "null", "7", "<html>"]
    edge_case_bodies += [
        valid_bodies[0][:-1],
        valid_bodies[0] + "}",
        valid_bodies[0] + " x",
        "{'a': 1}",
    ]
    files = [
        (200, text)
        for text in [*valid_bodies, valid_bodies[1], '{"a": {}}', *edge_case_bodies]
    ] + [(206, valid_bodies[2]), (404, None)]
    return [
        (file_id, _random_timestamp(rng), *file) for file_id, file in enumerate(files)
    ]


def _generate_fact_documents(rng: random.Random) -> list[tuple]:
    facts = [
        (_random_entry(rng) or {}) | {"location": _random_location(rng)}
        for _ in range(80)
    ]
    texts = [
        json.dumps({key: value for key, value in fact.items() if value is not None})
        for fact in facts
    ]
    texts += [texts[0], None, "", "{}", "[]", texts[1][:-2], texts[2] + "]"]
    rows = [(doc_id, _random_timestamp(rng), text) for doc_id, text in enumerate(texts)]
    return rows + [rows[3]] * 40 + rows[-8:]


def _generate_model_nodes(rng: random.Random) -> list[tuple]:
    thresholds = {
        "new_cases": 30.01,
        "new_cases_avg_3g": 25.01,
        "population": 2.5,
        "daily_death_ratio": 0.5,
    }
    thresholds |= {
        "continent_num": 1.5,
        "location_num": 4.0,
        "tests_units=kits": 0.5,
        "human_development_index": 1.0,
    }
    nodes = []

    def add_subtree(tree_id: int, depth: int) -> int:
        node_id = len(nodes)
        nodes.append(
            (
                node_id,
                tree_id,
                depth,
                True,
                "",
                0.0,
                node_id,
                node_id,
                node_id,
                rng.uniform(-2, 6),
            )
        )
        if rng.random() < 0.9 - depth / 4:
            feature = rng.choice(list(thresholds))
            yes_id = add_subtree(tree_id, depth + 1)
            no_id = add_subtree(tree_id, depth + 1)
            missing_id = (
                add_subtree(tree_id, depth + 1)
                if rng.random() < 0.2
                else rng.choice([yes_id, no_id])
            )
            nodes[node_id] = (
                node_id,
                tree_id,
                depth,
                False,
                feature,
                thresholds[feature],
                yes_id,
                no_id,
                missing_id,
                0.0,
            )
        return node_id

    for tree_id in range(20):
        add_subtree(tree_id, 0)
    return nodes[::-1]
