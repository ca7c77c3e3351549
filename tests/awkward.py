"""Small input tables covering the edge cases that the declared schemas allow.

All data is synthetic, including the corrupted lines and the error page.
"""

import datetime
import math
import random

from tests.support import (
    make_correction,
    make_file_lines,
    make_loan,
    make_unit_square,
    make_wide_table,
)
from tractlens.schemas import (
    BORROWER_CODES,
    LOAN_COLUMNS,
    LOAN_KEY,
    MEASURES,
    TRACT_ATTRIBUTES,
)

# (state, county, name): duplicate, null, padded, oversized and non-BMP names, and a reused code.
COUNTY_ROWS = [
    (17, 31, "Ash"),
    (17, 43, "Ash"),
    (17, 197, None),
    (17, 5, " Birch "),
    (17, 7, "x" * 101),
    (17, 9, "\U0001f333" * 100),
    (17, 11, "Ａsh"),
    (18, 31, 'Élm, "North"'),
    (18, 89, "ASH"),
    (18, 91, ""),
    (104, 1, "Oak"),
    (104, 3, "Yew"),
]
TRACT_NUMBERS = (100, 200, 300, 960100)
MONTHS = [datetime.date(2020 + i // 12, i % 12 + 1, 1) for i in range(26)]


def tables(seed: int = 7) -> dict:
    """Generate all input tables, keyed by table name."""
    rng = random.Random(seed)
    loans = _generate_loans(rng)
    county_ids = range(1, len(COUNTY_ROWS) + 1)
    borrowers = [{name: row[name] for name in BORROWER_CODES} for row in loans[:200]]
    tracts = [
        {name: row[name] for name in ("tract_2020", *TRACT_ATTRIBUTES)}
        | {"county_id": county_id}
        for county_id in (*county_ids, 999)
        for row in (
            _make_tract_loan(county_id - county_id % 2, number)
            for number in (100, 200, 400)
        )
    ]
    return {
        "loan_records": loans,
        "loan_file_lines": _generate_file_lines(loans),
        "loan_corrections": _generate_corrections(rng),
        "delinquency_30_89": _generate_delinquency_release(
            rng, ["m_2020_01", "m_2020_2", "m_2020_13", "m_2021_12"]
        ),
        "delinquency_90_plus": _generate_delinquency_release(
            rng, ["total", "m_2020_03", "m_2020_3", "m_2022_01"]
        ),
        "county_list": [
            (state, county, "s" * 51 if state == 104 else f"Land {state}", name)
            for state, county, name in COUNTY_ROWS[:-1]
        ],
        "tract_boundaries": _generate_boundaries(),
        "wh_metros": [
            (1, 16980, "Lakeside"),
            (2, 99999, "Rural"),
            (3, 20000, "m" * 201),
        ],
        "wh_counties": [
            (i, *county) for i, county in enumerate([*COUNTY_ROWS, (77, 1, "Far")], 1)
        ],
        "wh_borrowers": [
            row | {"borrower_id": 900 - i} for i, row in enumerate(borrowers)
        ],
        "wh_tracts": [row | {"tract_id": i} for i, row in enumerate(tracts, 1)],
        "wh_loans": [
            {name: row[name] for name in MEASURES}
            | {
                "loan_id": i,
                "borrower_id": rng.choice([None, 5, *range(880, 900)]),
                "tract_id": rng.choice(
                    [None, 5000, *[1] * 20, *range(1, len(tracts) + 1)]
                ),
                "cbsa_id": rng.choice([None, 9, 3, 2, 1, 1, 1, 1]),
                "enterprise_id": rng.choice([None, 3, 1, 1, 1, 2, 2, 2]),
            }
            for i, row in enumerate(loans, 1)
        ],
        "wh_delinquency": [
            (
                i,
                rng.choice([None, 999, *county_ids]),
                rng.choice([None, *MONTHS]),
                rng.choice([None, 0, 1.005, 2.5, round(rng.uniform(0, 5), 3)]),
                rng.choice([None, "90_PLUS", "t" * 21, *["30_89", "90_plus"] * 6]),
            )
            for i in range(1, 700)
        ],
    }


def _make_tract_loan(county_id: int, tract_number: int) -> dict:
    rng = random.Random(county_id * 1_000_003 + tract_number)
    return make_loan(
        tract_2020=tract_number,
        tract_minority_pct=rng.choice(
            [0, 10, 100, 101, *[round(rng.uniform(0, 99), 2)] * 8]
        ),
        tract_income_med=rng.choice([None, 50000, 80000]),
        tract_income_ratio=round(rng.uniform(0.3, 2), 4),
        area_concentrated_poverty=rng.choice([0] * 8 + [1] * 6 + [9, None]),
    )


def _generate_loans(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(600):
        county_id = rng.randint(1, len(COUNTY_ROWS))
        state, county, _ = COUNTY_ROWS[county_id - 1]
        row = _make_tract_loan(county_id, rng.choice(TRACT_NUMBERS)) | {
            "record_num_sf_ctf": i // 2,
            "enterprise": rng.choice([1] * 10 + [2] * 10 + [3]),
            "state_fips": rng.choice([state] * 40 + [55]),
            "county_fips": county,
            "cbsa_metro_code": rng.choice(
                [16980] * 60 + [20000] * 20 + [99999] * 9 + [0]
            ),
            "income_annual": rng.choice(
                [9999999, *[rng.randrange(20, 300) * 1000] * 60]
            ),
            "ltv": rng.choice([999, *[round(rng.uniform(30, 97), 2)] * 60]),
            "dti_cat": rng.choice([10, 20, 30, 36, 41, 50, 99]),
            "race1_borr": rng.choice([1, 3, 5, 9]),
            "age_borr_cat": rng.choice([None, 1, 2]),
        }
        premium = 0.25 * (row["area_concentrated_poverty"] == 1)
        row["rate_orig"] = rng.choice(
            [3.5, *[6 + premium + rng.randrange(12) / 8] * 30]
        )
        null_columns = [
            name
            for name in LOAN_COLUMNS
            if name not in LOAN_KEY and rng.random() < 0.015
        ]
        rows.append(row | dict.fromkeys(null_columns))
    return rows + rows[:20] + [make_loan(record_num_sf_ctf=7)] * 310


def _generate_boundaries() -> list[tuple]:
    """Generate a row of square tracts per county, plus relocated and invalid geometries."""
    tracts = [
        ((state, county, number), make_unit_square(x, y))
        for y, (state, county, _) in enumerate(COUNTY_ROWS)
        for x, number in enumerate((*TRACT_NUMBERS, 500))
    ]
    far_ring = make_unit_square(50, 50)
    invalid_geometries = [
        None,
        [],
        [far_ring[:-1]],
        [far_ring[:2] + far_ring[:1]],
        [far_ring, [*far_ring[:2], (None, 1), *far_ring[2:]]],
    ]
    records = [(*tract_key, [ring]) for tract_key, ring in tracts[2:]]
    records += [
        (*tract_key, rings) for (tract_key, _), rings in zip(tracts, invalid_geometries)
    ]
    records += [
        (*tract_key, [make_unit_square(20 + 2 * i, 0)])
        for i, (tract_key, _) in enumerate(tracts[10:30:2])
    ]
    return [
        (i, *record) for i, record in enumerate([*records, (17, None, 100, [far_ring])])
    ]


def _generate_file_lines(loans: list[dict]) -> list[tuple]:
    csv_lines = [",".join(LOAN_COLUMNS)] + [
        ",".join("NA" if row[name] is None else str(row[name]) for name in LOAN_COLUMNS)
        for row in loans[:12]
    ]
    files = {
        "full.csv": csv_lines,
        "full (1).csv": csv_lines,
        "fall.csv": csv_lines,
        "shuffled.csv": [csv_lines[0], *reversed(csv_lines[1:])],
        "mixed.csv": [
            ' ltv ,"record_num_sf_ctf",note,dti_cat,ltv',
            '80.005,1,"said ""no"", twice",36.0,x',
            "   ",
            ' "-0.004" , +007 ,,N/A,',
            "9999.995,2,,36.5,",
            "1e2,9223372036854775808,,2147483648,",
            '80,3,"left open,36,',
            "80,4,,36",
            "80,5,,36,,",
            '80,6,"' + 'long, ""note"" ' * 2000 + '",null,',
            "٨٠,7,,\t36,",
            "",
        ],
        "header only.csv": ["record_num_sf_ctf"],
        "blank header.csv": [" ", "1"],
        "open header.csv": ['record_num_sf_ctf,"ltv', "1,2"],
        "page.csv": ["<html>", "<p>Gone, sorry</p>", "</html>"],
    }
    return [*make_file_lines(files), ("headless.csv", 2, "1,2")]


def _generate_corrections(rng: random.Random) -> list[dict]:
    rows = [
        make_correction(
            correction_id,
            day=rng.randrange(12) / 2,
            kind=rng.choice(["upsert"] * 6 + ["delete"] * 2 + ["hold", "UPSERT"]),
            delay=rng.choice([0, 1, 1 + 1e-9, 30]),
            record_num_sf_ctf=rng.choice([7, 7, 7, 5000, *range(20)]),
            enterprise=rng.choice([1, 2]),
            rate_orig=rng.choice([None, 5, 7.125]),
        )
        for correction_id in rng.sample(range(1000), 120)
    ]
    return rows + rows[:10] + [rows[0]] * 60


def _generate_delinquency_release(rng: random.Random, headers: list[str]):
    cell_values = [
        None,
        math.nan,
        math.inf,
        1000.0,
        999.9996,
        1.0005,
        -0.0005,
        0.0,
        2.5,
        2.5,
        1.005,
    ]
    fips_codes = [f"'{state:02d}{county:03d}'" for state, county, _ in COUNTY_ROWS[1:]]
    fips_codes += ["'17031'", " '17031' ", "17031.0", "99001"]
    fips_codes += ["17031.5", "'17031*'", "-----", "''", None]
    return make_wide_table(
        headers,
        [(code, *rng.choices(cell_values, k=len(headers))) for code in fips_codes],
    )
