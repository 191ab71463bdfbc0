"""Edge-case input generators: nulls, duplicates, ties, boundary values and numeric overflow.

All data is synthetic, and the malformed cells and lines are intentional.
"""

import csv
import io
import random

from tests.tables import INDICATOR_HEADER, SCHEMAS, day, series

MAX_AMOUNT = "999999999999.999999"

REGULAR_COUNTRIES = [f"Land {number:02d}" for number in range(24)]
EDGE_CASE_COUNTRIES = [
    "Ünland",
    "Земля",
    'Isle, "The"',
    "Back\\slash",
    "\U00020bb7land",
    "Ａland",
    "NULL",
    "\\N",
]
MISSPELLINGS = [
    "Land 01:LA",
    " Land 02 ",
    "land 03",
    "Land 04\xa0",
    "Land 05 :X",
    "Land 05 ",
    "ÜNLAND",
    "\tLand 06",
]
INVALID_LOCATIONS = [
    None,
    "",
    "  ",
    ":XX",
    "|" * 43,
    "||",
    "===== Asia",
    "ID# 7",
    "#REF!",
    "Manufacturing",
    " Manufacturing",
    "Total - World",
    " Total - World:WLD",
    "WSA and file calculation match",
]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "#REF!",
    "#DIV/0!",
    "n/a",
    "NA",
    "-",
    "|",
    "NULL",
    "NaN",
    "Infinity",
    "12M",
    "1d",
    "(3.5)",
    "12-15",
    "-1,234",
    " -5 ",
    "-7.",
    "-.5",
    ".5",
    "+3",
    "1,234.5",
    "1 234.5",
    "$50",
    "20%",
    "%",
    "1.2E+03",
    "5e-1",
    "\t8\x0b",
    "9\xa0",
    "٣",
    "0",
    "-250",
    "0.0000005",
    "-2.0000015",
    MAX_AMOUNT,
    f"-{MAX_AMOUNT}",
    "1000000000000",
    '7 "prov"',
    "note " * 900,
]
EDGE_CASE_PARAMS = [
    None,
    "",
    "#REF!",
    "n/a",
    "N/A",
    "#DIV/0!",
    "tbc",
    "-5",
    "-80%",
    " 2.5 ",
    "1e2",
    "1,000",
    "10000000000",
]
EDGE_CASE_TONNAGES = [None, 0, -40, "0.000001", MAX_AMOUNT, f"-{MAX_AMOUNT}"]
ACTIVITIES = {
    "Production index": "NACE 24.1",
    "Construction output": "F41",
    "Vehicle assembly": "29.10 (part)",
}
SHARE_LABELS = ["EAF share", "electric ARC FURNACE %", "Seafood output", "eaf2"]


def _maybe_edge_case(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_trend(rng, start, edge_case_rate):
    level = start
    drift = rng.uniform(-0.03, 0.05)
    cells = {}
    for year in range(1995, 2034):
        level *= 1 + drift + rng.gauss(0, 0.03)
        cells[year] = _maybe_edge_case(
            rng, edge_case_rate, EDGE_CASE_CELLS, f"{level:.2f}"
        )
    return cells


def _generate_series(rng, location, indicator):
    start = rng.choice([0.1, 20, 40, 90]) if indicator in SHARE_LABELS else 100
    return series(
        location,
        indicator,
        _generate_trend(rng, start, rng.choice([0, 0, 0.1, 0.4])),
        sector=rng.choice(
            ["Metals", "Metals, iron", " Metals", "Metals , cast", None, ""]
        ),
        nace_code=_maybe_edge_case(
            rng, 0.2, [None, "none", "7.", "9" * 14], ACTIVITIES.get(indicator)
        ),
        source=rng.choice(["Office A", "Office A", "Office B", "", None]),
        contact_email=rng.choice(["desk@example.org", None]),
    )


def _generate_sheet(rng, countries):
    rows = [
        _generate_series(rng, country, indicator)
        for country in countries
        for indicator in ACTIVITIES
    ]
    rows += [
        _generate_series(rng, country, rng.choice(SHARE_LABELS))
        for country in countries[4:]
    ]
    for location in MISSPELLINGS + INVALID_LOCATIONS + countries[::5]:
        rows += [
            _generate_series(rng, location, indicator)
            for indicator in ("Production index", "EAF share", None)
        ]
    rows.append(series("Land 00", "Empty series", {2002: 5, 2010: "#REF!"}))
    rows.append(series("Land 00", "Constant", dict.fromkeys(range(2003, 2034), "0.1")))
    rows.append(series("Total - World", "Nobody's indicator", {2010: 0, 2011: 4}))
    return rows + rng.sample(rows, 12)


def _generate_models(rng, countries):
    def generate_model(location):
        return (
            location,
            _maybe_edge_case(
                rng,
                0.1,
                [None, "Unknown", "EAF share"],
                rng.choice(list(ACTIVITIES)[:2]),
            ),
            _maybe_edge_case(
                rng,
                0.15,
                EDGE_CASE_PARAMS,
                rng.choice(["95%", "0.8", "0.7", "70%", "0.6999995", "1.2", "55%"]),
            ),
            _maybe_edge_case(
                rng,
                0.15,
                EDGE_CASE_PARAMS,
                rng.choice(["0.5", "12.3456789", "1,200", "-0.25"]),
            ),
            _maybe_edge_case(
                rng, 0.15, EDGE_CASE_PARAMS, rng.choice(["0", "1,000.5", "-60"])
            ),
            _maybe_edge_case(rng, 0.2, [*EDGE_CASE_PARAMS, "-100%", "100%"], "2.5%"),
            rng.choice([None, None, "SWIP", "SWIP", "swip", "SWIP "]),
        )

    rows = [
        generate_model(location)
        for location in countries + countries[::4] + MISSPELLINGS + INVALID_LOCATIONS
    ]
    return [
        *rows,
        *rng.sample(rows, 4),
        ("Land 00", "Constant", "90%", "1", "0", "1%", None),
    ]


def _generate_override(rng, countries):
    return (
        _maybe_edge_case(
            rng,
            0.15,
            [None, "", "Two\nlines", "Carriage\r\nreturn", *MISSPELLINGS],
            rng.choice(countries),
        ),
        _maybe_edge_case(
            rng, 0.1, [None, 2002, 2034], rng.choice([2003, 2022, 2023, 2024, 2033])
        ),
        _maybe_edge_case(rng, 0.3, EDGE_CASE_TONNAGES, rng.randrange(1, 3000)),
    )


def _generate_timestamps(rng):
    """Return an event time and an arrival time, often tied or exactly on a boundary."""
    event_day = rng.choice([-1, 0, 30, 60, 90, 91, 120, 182, 273, 365])
    return day(event_day, rng.choice([0, 0, 1, -1])), day(
        event_day + rng.choice([0, 1, 1, 100]), rng.choice([0, 1])
    )


def _add_redeliveries(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_releases(rng, sheet):
    rows = []
    for release_id, base_row in enumerate(rng.choices(rng.sample(sheet, 70), k=180)):
        row = _generate_series(rng, base_row["location"], base_row["indicator"])
        row["sector"] = _maybe_edge_case(
            rng, 0.1, ["New sector"], base_row.get("sector")
        )
        published_at, received_at = _generate_timestamps(rng)
        rows.append(
            {
                **row,
                "release_id": release_id,
                "published_at": published_at,
                "received_at": received_at,
            }
        )
    return _add_redeliveries(rng, rows)


def _generate_actuals(rng, countries):
    rows = []
    for country in [*countries[:-3], None, *MISSPELLINGS[:2]]:
        history = _generate_trend(rng, 1000, 0)
        missing_rate = rng.choice([0, 0, 0.2, 0.7])
        for year in [None, *range(2002, rng.choice([2020, 2024, 2024, 2034]))]:
            for _ in range(
                0 if rng.random() < missing_rate else rng.choice([1, 1, 1, 2])
            ):
                tons = (
                    500
                    if country == countries[7]
                    else _maybe_edge_case(rng, 0.08, [None, 0], history.get(year, 1))
                )
                eaf_tons = _maybe_edge_case(
                    rng, 0.2, [None, 0, tons], rng.randrange(1, 400)
                )
                rows.append(
                    (len(rows), country, year, tons, eaf_tons, day(rng.choice([0, 1])))
                )
    return rows


def _to_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def generate_export_files(rng, sheet, models) -> dict[str, list[str]]:
    """Return export file lines keyed by file name, including invalid headers and malformed lines."""

    def build_data_lines(rows):
        lines = [_to_csv_line(row) for row in rows]
        return [
            *lines,
            "",
            lines[0] + ",extra",
            '"' + lines[1],
            lines[2][:9],
            'a"b' + lines[3],
            lines[4],
            lines[4],
        ]

    cells = [[row.get(name) for name in SCHEMAS["indicator_sheet"]] for row in sheet]
    return {
        "indicators_plain.csv": [INDICATOR_HEADER, *build_data_lines(cells[0::2])],
        "indicators_marked.csv": [
            '\N{BOM}"Location"' + INDICATOR_HEADER[8:].replace("Y20", "20"),
            *build_data_lines(cells[1::2]),
        ],
        "indicators_only_header.csv": [INDICATOR_HEADER],
        "indicators_lower_case.csv": [
            INDICATOR_HEADER.lower(),
            *build_data_lines(rng.sample(cells, 5)),
        ],
        "indicators_too_wide.csv": [
            INDICATOR_HEADER + ",",
            *build_data_lines(rng.sample(cells, 5)),
        ],
        "models_unnamed.csv": [
            '\N{BOM}"a,b",,,,,,',
            *build_data_lines(models[0::2]),
            ",,,,,,",
            '"",NULL, x ,"""",,,""',
        ],
        "models_wide + spaced.csv": [
            "a,b,c,d,e,f,g,h",
            *build_data_lines([(*row, "note") for row in models[1::2]]),
        ],
        "models_narrow.csv": [
            "a,b,c,d,e,f",
            *build_data_lines([row[:6] for row in models[:5]]),
        ],
        "models_bad_quote.csv": ['a,b,c,d,e,f,"g', *build_data_lines(models[:5])],
        "readme.txt": ["a,b,c,d,e,f,g", "1,2,3,4,5,6,7"],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    countries = REGULAR_COUNTRIES + EDGE_CASE_COUNTRIES
    sheet = _generate_sheet(rng, countries)
    models = _generate_models(rng, countries)
    regions = ["Asia", "C.I.S.", "Middle East & Africa", "Süd/West", "World"]
    files = generate_export_files(rng, sheet, models)
    lines = [
        (name, line_number, line)
        for name, file_lines in files.items()
        for line_number, line in enumerate(file_lines, start=1)
    ]
    edits = [
        (
            edit_id,
            *_generate_override(rng, countries[:12]),
            rng.choice([1, None]),
            *_generate_timestamps(rng),
        )
        for edit_id in range(200)
    ]
    return {
        "indicator_sheet": sheet,
        "model_sheet": models,
        "analyst_overrides": _add_redeliveries(
            rng, [_generate_override(rng, countries[:16]) for _ in range(70)]
        ),
        "country_regions": [
            (country, rng.choice(regions)) for country in [*countries[1:-2], "LAND 03"]
        ],
        "sheet_export_lines": [*lines, ("models_headless.csv", 2, "1,2,3,4,5,6,7")],
        "indicator_releases": _generate_releases(rng, sheet),
        "override_edits": _add_redeliveries(rng, edits),
        "steel_actuals": _generate_actuals(rng, countries),
        "demand_scenarios": [
            ("past", 1990, "0.9", "-0.25", "1.6", "0.8", "1.1"),
            ("switch", 2026, "1.1", "0.6", "1.5", "0.7", "1.05"),
            ("too_late", 2040, 1, 0, 1, 1, 1),
        ],
    }
