"""Generate small test tables with many edge cases. All values, including the malformed text, are synthetic."""

import random
from datetime import datetime, timedelta
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.schema import (
    ATTRIBUTES,
    CATEGORY_COLUMNS,
    FEED_SCHEMA,
    FLAG_COLUMNS,
    LOAN_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_LOAN_SCHEMA,
    SCORE_LOG_SCHEMA,
)

HEADER = ",".join(LOAN_COLUMNS)
START_TIME = datetime(2024, 12, 28, 22)
FREE_TEXT = [
    "",
    " ",
    "None",
    "null",
    'say "hi", then\nleave',
    "back\\slash\\",
    "a\r\nb\r",
    "\t",
    "🚗",
    "Ｙｅｓ",
    "#x",
]
VALUE_POOLS = {
    "age": [18.0, 44.5, 0.0, 61.0, 30.0, 52.0, nan, None],
    "income": [0.0, 1e-9, 52_000.25, 9e11, 31_000.0, 77_000.0, 18_000.0, None],
    "loan_amount": [500.0, 12_500.5, 80_000.0, 2_000.0, 3_000.0, 4_000.0, None],
    "credit_score": [
        300.0,
        850.0,
        299.999,
        850.001,
        640.0,
        701.0,
        555.0,
        610.0,
        790.0,
        nan,
        None,
    ],
    "months_employed": [
        -3.5,
        0.0,
        *(months + 0.25 for months in range(10, 200, 7)),
        nan,
        None,
        None,
        None,
    ],
    "num_credit_lines": [3.0, nan, None],
    "interest_rate": [4.25, 9.5, 21.0, None],
    "loan_term": [nan, None],
    "dti_ratio": [0.1, 0.35, -0.01, None],
    "education": [
        *[
            "Bachelor's",
            "PhD",
            "phd's",
            "master bachelor",
            "Mx\nster's",
            "High Schxol",
            "hig school",
            " mastor",
        ],
        *[
            "ÉCOLE  normale",
            "бакалавр",
            "修士a b",
            "12th grade",
            "$1 (a)",
            None,
            None,
            *FREE_TEXT,
        ],
    ],
    "employment_type": [
        "Full-time",
        " full-time ",
        "Ful-time",
        "Full-timé",
        "Full-time\xa0",
        "50% part",
        None,
        "None",
    ],
    "marital_status": [None],
    **dict.fromkeys(
        FLAG_COLUMNS,
        ["Yes", "YES", "No", "no", " yes", "Y", "Yxs", "Go", "Noo", "", None],
    ),
    "loan_purpose": [
        "Home",
        "Hume",
        "Hom🚗",
        "Auto",
        "auto",
        "Auto, used",
        None,
        *FREE_TEXT,
    ],
}
ALLOWED_VALUES = {
    "education": ["Bachelor's", "PhD"],
    "employment_type": ["Full-time"],
    "has_mortgage": ["Yes", "No"],
    "has_cosigner": ["Yes", "yes ", ""],
    "loan_purpose": ["Home", "Hame", "Auto"],
    "Education": ["hig school"],
}
RULES = [
    (30, "education", "bach", "Bachelor's"),
    (20, "education", "MASTER", "bachelor of arts"),
    (40, "education", "école", "High School"),
    (50, "education", "p.d", "never"),
    (60, "employment_type", "50%", "Part-time"),
    (61, "employment_type", "f%e", "never"),
    (70, "has_mortgage", "", "Yes"),
    (80, "loan_purpose", "🚗", "Auto"),
    (81, "loan_purpose", "n\nl", "Other"),
    (90, "no_such_column", "a", "never"),
]


def loans(rng: random.Random, ids: list[int]) -> list[dict]:
    """Generate loan applications with skewed keys and duplicates.

    About a third share a placeholder ``loan_id``, and about a fifth duplicate the attributes of an earlier row.
    """
    rows = []
    for row_id in ids:
        key = rng.choice(
            [
                "PENDING",
                "PENDING",
                "PENDING",
                None,
                "",
                *(f"L{rng.randrange(400)}" for _ in range(4)),
            ]
        )
        source = rng.choice(rows) if rows and rng.random() < 0.2 else None
        attributes = {
            name: source[name] if source else rng.choice(VALUE_POOLS[name])
            for name in ATTRIBUTES
        }
        rows.append(
            {
                "id": 2**40 + row_id,
                "loan_id": key,
                **attributes,
                "defaulted": int(rng.random() < 0.3),
            }
        )
    return rows


def feed(rng: random.Random) -> list[dict]:
    rows = loans(rng, rng.sample(range(900), 240))
    for row in rows:
        row["submitted_at"] = START_TIME + timedelta(
            minutes=rng.randrange(14 * 24 * 60)
        )
        row["received_at"] = row["submitted_at"] + timedelta(
            seconds=rng.choice([5, 3600, 3600.000001, 10**6])
        )
        row["remarks"] = rng.choice([None, *FREE_TEXT])
        row["defaulted"] = rng.choice([0, 1, None])
    rows += rng.choices(rows, k=30) + rows[:1] * 120
    return rng.sample(rows, len(rows))


def csv_line(**overrides: str) -> str:
    """Build a CSV line from valid defaults and the given field overrides."""
    defaults = {"id": "1", "loan_id": "A", "defaulted": "0"}
    defaults |= dict.fromkeys(NUMERIC_COLUMNS, "500") | dict.fromkeys(
        CATEGORY_COLUMNS, "Yes"
    )
    return ",".join((defaults | overrides)[name] for name in LOAN_COLUMNS)


def csv_files() -> dict[str, list[str]]:
    ids = [
        "+7",
        "-7",
        '"8"',
        "007",
        "9223372036854775807",
        "9223372036854775808",
        "",
        '""',
        " 5",
        "5.0",
        "1e3",
    ]
    numbers = ["", '""', '"4.5"', "-1E+3", "+.5", "5."]
    numbers += ["NaN", "inf", "1d", " 1", "1 ", "0x1F", '"1,5"', "1e", "١٢", "-"]
    texts = [
        "",
        '""',
        '""""',
        '"a,""b"",c"',
        " pad ",
        "null",
        "N/A",
        "c:\\",
        '"c:\\"',
        '"\\"""',
        "é\u2028",
    ]
    texts += ['"' + 'long, ""text"" ' * 3000 + '"', '" "', '""","""', '"open', "#"]
    return {
        "ids.csv": [
            HEADER,
            *(csv_line(id=text, loan_id=f"I{i}") for i, text in enumerate(ids)),
        ],
        "numbers 1+1%.csv": [
            HEADER,
            *(
                csv_line(loan_id=f"N{i}", dti_ratio=text)
                for i, text in enumerate(numbers)
            ),
        ],
        "texts.csv": [
            HEADER,
            *(
                csv_line(loan_id=f"T{i}", loan_purpose=text)
                for i, text in enumerate(texts)
            ),
        ],
        "shapes.csv": [
            HEADER,
            "",
            " ",
            HEADER,
            csv_line() + ",",
            csv_line()[:20],
            csv_line(),
            csv_line(),
            "",
        ],
        "outcomes.csv": [
            HEADER,
            *(
                csv_line(loan_id="", defaulted=text)
                for text in ["", "2", '"1"', "01", "1\u2028"]
            ),
        ],
        "header_only.csv": [HEADER],
        "no_header.csv": [
            csv_line(loan_id="first"),
            csv_line(loan_id="first"),
            csv_line(loan_id='""', age="41.0"),
        ],
        "blank_header.csv": ["", HEADER, csv_line(loan_id="B", loan_amount="")],
    }


def make_score_log(rng: random.Random, applications: list[dict]) -> list[dict]:
    scorers = {
        "fine": lambda label: min(rng.random() * 0.8 + label * 0.3, 1.0),
        "Fine": lambda label: rng.choice(
            [0.0, 0.07, 0.1, 0.29, 0.3, 0.5, 0.57, 0.58, 1.0, None]
        ),
        "crowded": lambda label: 0.3 + (rng.random() + label * 0.5) * 1e-4,
        "constant": lambda label: 0.5,
        "never_scores": lambda label: None,
        "one_label": lambda label: None if label else rng.random(),
    }
    population = [*applications, {"id": 1, "defaulted": 1}]
    return [
        {
            "id": loan["id"],
            "model": model,
            "label": loan["defaulted"],
            "score": scorer(loan["defaulted"]),
            "scored_at": START_TIME + timedelta(hours=rng.randrange(100)),
        }
        for model, scorer in scorers.items()
        for loan in rng.sample(population, 400)
    ]


def make_tuning_log(rng: random.Random) -> list[dict]:
    labels = [int(rng.random() < 0.4) for _ in range(60)]
    predictive_scores = [round(rng.random() * 0.7 + label * 0.3, 1) for label in labels]
    candidates = {
        ("tied", 0): [rng.random() for _ in labels],
        ("tied", 1): predictive_scores,
        ("tied", 2): [score / 2 for score in predictive_scores],
        ("failed_fold", 0): [
            None if i % 3 == 0 else float(label) for i, label in enumerate(labels)
        ],
        ("failed_fold", 1): predictive_scores,
        ("failed_fold", 2): predictive_scores[:1],
        ("all_failed", 0): [None] * len(labels),
    }
    return [
        {
            "id": i,
            "family": family,
            "candidate_no": candidate_no,
            "fold": i % 3,
            "label": labels[i],
            "score": score,
        }
        for (family, candidate_no), scores in candidates.items()
        for i, score in enumerate(scores)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    applications = loans(rng, rng.sample(range(900), 600))
    lines = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, content in csv_files().items()
        for line_no, line in enumerate(content, start=1)
    ]
    allowed = [
        {"column_name": name, "allowed_value": value}
        for name, values in ALLOWED_VALUES.items()
        for value in values
    ]
    rules = [
        dict(zip(("rule_id", "column_name", "fragment", "replacement"), rule))
        for rule in RULES
    ]
    loan_book = [row | {"loan_id": f"B{i}"} for i, row in enumerate(applications)]
    return {
        "loan_applications": pa.Table.from_pylist(
            applications, to_arrow_schema(RAW_LOAN_SCHEMA)
        ),
        "loan_book": pa.Table.from_pylist(
            loan_book, to_arrow_schema(RAW_LOAN_SCHEMA)
        ).drop_columns("id"),
        "loan_feed": pa.Table.from_pylist(feed(rng), to_arrow_schema(FEED_SCHEMA)),
        "loan_csv_lines": pa.Table.from_pylist(rng.sample(lines, len(lines))),
        "holdout_scores": pa.Table.from_pylist(
            make_score_log(rng, applications), to_arrow_schema(SCORE_LOG_SCHEMA)
        ),
        "fold_scores": pa.Table.from_pylist(make_tuning_log(rng)),
        "allowed_values": pa.Table.from_pylist(allowed),
        "spelling_rules": pa.Table.from_pylist(rules),
    }


def write_part(table: pa.Table, table_dir: Path, part: int, n_parts: int) -> None:
    """Write every ``n_parts``-th row, starting at ``part``, to one Parquet part file in ``table_dir``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table[part::n_parts], table_dir / f"part-{part}.parquet")


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    for name, table in make_edge_case_tables(seed).items():
        for part in range(3):
            write_part(table, output_dir / f"{name}.parquet", part, 3)
