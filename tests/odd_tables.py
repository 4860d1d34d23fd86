"""Small tables of dirty but schema-valid data. All content, including the corrupted files, is synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from sundown.domain import COORDINATE_COLUMNS, SPEED_COLUMNS
from sundown.sources import schemas
from tests.support import write_table

MARK = "\N{BYTE ORDER MARK}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE = ("\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}")
MONTHS = (202212, 202301, 202306, 202412, 202501, 202501, 202502, 202503)
CODES = (
    None,
    "",
    "  ",
    "A",
    "A  ",
    "a",
    " A",
    "B",
    "É",
    *WIDE,
    "it's",
    'q"',
    "a.b`c",
    "${x}",
    "\\",
    "\0",
    "B\t",
)
SPEED_TEXTS = (
    *(
        None,
        "",
        "None",
        "NA",
        "\0",
        "OTHER",
        "64 Kbps",
        "1.544Mbps",
        ".5 Gbps",
        "2.01",
        "10/100",
        "5.",
        "1.2.3",
    ),
    *(
        "0.9 KBPS",
        "-3 gbps",
        "up to 150 Mbps",
        "1 Gbps or 64 kbps",
        "99999999999999999999",
        "1e3",
        "007",
    ),
)
VENDORS = (
    *(
        None,
        "",
        " ",
        ",",
        "A,,A",
        "A, ,B",
        "QWT A, LLC,CTL B,Foo",
        "FRN X,LLC, LLC",
        "frn y",
        "A,\tLLC,A",
        "É,E ,é",
    ),
    *("xFRNx,LV3,LUM", "A\n,A", ", LLC"),
)
TEXTS = {
    "rev_loc_div_code": ("LRG", "LRG ", "PUB", "WHL  ", "SAM", "lrg", "XXX", "", None),
    "nasp_id": ("HOT", "HOT", "HOT ", "hot", "N1", "N2", "", " ", None),
    "vendor": VENDORS,
    "sr_crctp": ("2x4xL1", "Flex", "x", "2XL1", "L1 ", "", None),
    "biz_case": (None,),
    "cir_bill_type": ("M", "M ", "U", "", None),
    **dict.fromkeys(SPEED_COLUMNS, SPEED_TEXTS),
    "access_speed_up": (None, "None"),
    "pvc_car_speed": (*[None] * 15, "5 Mbps"),
}


def _random_date(
    random: Random, start_date: date = date(2024, 1, 1), days: int = 500
) -> date | None:
    return (
        None
        if random.random() < 0.15
        else start_date + timedelta(random.randrange(days))
    )


def _random_number(random: Random, column: str) -> float | None:
    if random.random() < 0.1:
        return None
    if column in COORDINATE_COLUMNS:
        return random.choice(
            (
                0.0,
                45.0,
                round(random.uniform(-90, 90), 3),
                round(random.uniform(-90, 90), 3),
            )
        )
    if column == "pvc_car_disc":
        return 0.1
    return random.choice(
        (0.0, -0.0, random.randrange(-400, 4000) / 4, random.randrange(400) / 4)
    )


def _random_attributes(random: Random, table: schemas.Table) -> dict:
    row = {
        name: random.choice(TEXTS.get(name, CODES))
        for name in table.columns_of("string")
    }
    row |= {name: _random_number(random, name) for name in table.columns_of("double")}
    row |= {name: _random_date(random) for name in table.columns_of("date")}
    return row | {
        "cir_inst_date": random.choice(
            (
                date(1900, 1, 1),
                date(2099, 12, 31),
                _random_date(random),
                _random_date(random),
            )
        )
    }


def circuit_master(random: Random) -> list[dict]:
    keys = {
        (
            f"C{random.randrange(60)}{random.choice(('', '', ' '))}",
            random.choice(MONTHS),
        )
        for _ in range(400)
    }
    rows = [
        _random_attributes(random, schemas.CIRCUIT_MASTER)
        | {"cir_id": c, "prod_yr_mth": m}
        for c, m in sorted(keys)
    ]
    return rows + rows[::7] + [rows[3]] * 150


def order_snapshots(random: Random) -> list[dict]:
    statuses = (
        "MIGRATION HAS NOT STARTED",
        "MIGRATION HAS NOT STARTED  ",
        "migration has not started",
        "DONE",
        None,
    )
    rows = [
        {
            "cir_id": random.choice(
                (None, "C1", "C1 ", "STRAY", *[f"C{random.randrange(60)}"] * 6)
            ),
            "report_date": date(2025, random.randint(1, 3), 1),
            "disco_ord_num": random.choice(
                (
                    None,
                    "",
                    "  ",
                    *(f"D{random.randrange(90)}{pad}" for pad in ("", "", " ")),
                )
            ),
            "mig_status": random.choice(statuses),
            "disco_date_ordering_strt": _random_date(random, days=3),
            "disco_date_bcom": random.choice(
                (
                    None,
                    _random_date(random, days=3),
                    _random_date(random),
                    date(2024, 12, 31),
                )
            ),
        }
        for _ in range(500)
    ]
    return rows + rows[::5]


def feedback_rows(random: Random) -> list[dict]:
    rows = []
    for _ in range(260):
        days = random.choice(
            (
                None,
                0,
                -3,
                400,
                365,
                7,
                7,
                10,
                10,
                10,
                *(random.randint(1, 200) for _ in range(8)),
            )
        )
        row = _random_attributes(random, schemas.FEEDBACK_ROWS)
        error = 8 + abs(row["margin"] or 0) / 10 + abs(row["access_disc"] or 0) / 10
        rows.append(
            row
            | {
                "prod_yr_mth": random.choice((None, *MONTHS)),
                "disco_ord_num": random.choice(
                    (None, "", "  ", "D1", "D2", "D3", "D4")
                ),
                "disco_duration": days,
                "prediction": random.choice(
                    (None, math.nan, math.inf, -1.0, 13.0, *[(days or 0) + error] * 8)
                ),
                "other_adj": random.choice(
                    (math.nan, -math.inf, *[row["other_adj"]] * 10)
                ),
            }
        )
    rows += [rows[1]] * 40 + [{}] * 3 + [{"margin": 1.0}, {"first_lat": 45.0}]
    ids = random.sample(range(-100, 2000), len(rows) - 2) + [2**62, 2**62 + 1]
    return [row | {"row_id": row_id} for row, row_id in zip(rows, ids)]


def prediction_log(random: Random) -> list[dict]:
    values = (None, math.nan, math.inf, -2.5, 0.0, 7.0, 13.0, 30.5, 365.0, 400.0)
    rows = []
    for row_id in range(300):
        run = 5 if row_id == 0 else random.randrange(5)
        actual = {1: None, 2: 10}.get(
            run,
            random.choice(
                (None, 0, -4, 10, *(random.randint(1, 90) for _ in range(5)))
            ),
        )
        close_pred = (actual or 20) + random.randrange(-20, 20) / 4
        row = {
            f"prediction_{model}": random.choice((*values, close_pred, close_pred))
            for model in schemas.LOGGED_MODELS
        }
        if run == 3:
            row |= {
                "prediction_rf": None,
                "prediction_gb": close_pred,
                "prediction_xgb": close_pred,
            }
        rows.append(
            (dict.fromkeys(row) if run == 4 else row)
            | {
                "row_id": row_id,
                "run_ts": datetime(2025, 3, 30, 2, 30, 0, run),
                "prod_yr_mth": 202501,
                "cir_id": random.choice(("C1", "C1 ", f"C{random.randrange(60)}")),
                "disco_date_ordering_strt": _random_date(random),
                "actual": actual,
            }
        )
    return rows


def upload_files(random: Random) -> list[dict]:
    columns = "CIR_ID PROD_YR_MTH NASP_NM CIR_INST_DATE ACCESS_DISC MARGIN VENDOR DISCO_DURATION PREDICTION".split()
    fields = (
        *(
            "",
            " ",
            '""',
            '"a,b"',
            '" x ""y"" "',
            "C1",
            "202501",
            "20251",
            " 12 ",
            "+1.5e2",
            ".5",
            "5.",
            "1e999",
            "NaN",
        ),
        *(
            "1d",
            "0x10",
            "2024-02-29",
            "2023-02-29",
            "2024-2-9",
            "0000-01-01",
            "é",
            "\\",
            "a\rb",
            MARK + "1",
        ),
    )
    contents = [None, "", MARK, "\n\r\n", "\r", " "]
    contents += ['CIR_ID,"DISCO_DURATION,PREDICTION\n1,2,3', "cir_id,PREDICTION \n1,2"]
    contents.append(
        "CIR_ID,DISCO_DURATION,PREDICTION\n"
        + '"'
        + 'long ""text"", ' * 20_000
        + '",1,2'
    )
    for _ in range(25):
        header = random.sample(
            [*columns, "MARGIN", '"CIR_ID"', "EXTRA"], random.randint(10, 12)
        )
        lines = [",".join(header)]
        for _ in range(random.randrange(12)):
            line = ",".join(random.choice(fields) for _ in header)
            lines.append(
                random.choice(
                    (
                        line,
                        line,
                        line,
                        line,
                        "",
                        line + ",",
                        line[:-5],
                        'a"b' + line,
                        '"' + line,
                    )
                )
            )
        newline = random.choice(("\n", "\r\n"))
        prefix = random.choice(("", MARK, newline, MARK + "\n"))
        contents.append(prefix + newline.join(lines) + random.choice(("", newline)))
    rows = [{"file_name": "feedback.csv", "content": content} for content in contents]
    rows += [
        {"file_name": name, "content": contents[-1]}
        for name in ("a.CSV", "a.csv ", "a.xlsx")
    ]
    return [row | {"file_id": file_id} for file_id, row in enumerate(rows)]


def feature_importances(random: Random) -> list[dict]:
    features = [f"F{i}" for i in range(28)] + [
        "MARGIN",
        "MARGIN ",
        "margin",
        "ACCESS_SPEED_UP_x",
        *WIDE,
    ]
    rows = [
        {
            "experiment_id": experiment_id,
            "stage": stage,
            "model": model,
            "feature": feature,
            "importance": random.choice(
                (
                    None,
                    math.nan,
                    0.0,
                    0.5,
                    0.5,
                    *(random.randrange(64) / 64 for _ in range(9)),
                )
            ),
        }
        for experiment_id in range(4)
        for stage in ("base", "enhanced", "Base")[: experiment_id + 1]
        for model in ("rf", "gb")
        for feature in random.sample(features, random.choice((5, 34, 34)))
    ]
    return rows + rows[::3]


def result_files(random: Random) -> list[dict]:
    summary_lines = (
        *(
            "rf:\n---",
            "gb:\n-",
            "a: b::\n--",
            ":\n-",
            "",
            "---",
            "x:",
            "-- ",
            "MAE: 1.5",
            "MAE: 2",
            "MSE: nan",
        ),
        *(
            "R2: -1e-2",
            "RMSE: 3.",
            " RMSE: 3",
            "RMSE: 4.25",
            "mae: 9",
            "R2: 0.5 ",
            "MSE: 7\r",
        ),
    )
    cells = ("1.5", "1.5", "-2", "3e2", "", "nan", " 1", "+1", ".5", '"1"')
    rows = []
    for file_id in range(60):
        header = ",".join(
            ["", *random.choices(("MAE", "MSE", "RMSE", "R2", "R2", "r2", ""), k=5)]
        )
        model_lines = [
            ",".join([m, *random.choices(cells, k=random.randrange(7))])
            for m in random.choices(CODES[1:9], k=6)
        ]
        name, lines = random.choice(
            (
                ("training_summary_1.txt", random.choices(summary_lines, k=40)),
                (f"metrics_{random.randrange(3)}.csv", [header, *model_lines]),
                (f"metrics_{random.randrange(3)}.csv", [header, *model_lines]),
                (
                    "config_1.txt",
                    random.choices(
                        (
                            "seed: 1",
                            "seed: 2",
                            "a: b: c",
                            ": x",
                            "k: ",
                            "k:v",
                            "",
                            "==",
                        ),
                        k=8,
                    ),
                ),
                (
                    random.choice(
                        ("metrics_9.csv.tmp", "Metrics_9.csv", "metrics_.csv")
                    ),
                    [header, *model_lines],
                ),
            )
        )
        content = "\n".join(lines).replace("\n", random.choice(("\n", "\r\n")))
        content = random.choice((None, "", *[content] * 10))
        rows.append(
            {
                "file_id": file_id,
                "experiment_id": file_id % 9,
                "file_name": name,
                "content": content,
            }
        )
    return rows


def saved_models(random: Random) -> list[dict]:
    features = [
        "INTERCEPT",
        "MARGIN",
        "MARGIN",
        "MARGIN ",
        "margin",
        "TOTAL_REV",
        "FIRST_LAT",
        "GONE",
    ]
    features += [
        "CIR_BILL_TYPE_",
        *(f"CIR_TECH_TYPE_{code}" for code in CODES[1:]),
        "CIR_TECH_TYPE_A",
        "PROGRAM_A",
    ]
    rows = [
        {
            "model": model,
            "slot": slot,
            "feature": feature,
            "weight": random.randrange(-8, 32) / 64,
        }
        for model in ("ridge", "Ridge", "it's.odd")
        for slot, feature in zip(random.sample(range(-5, 99), len(features)), features)
    ]
    return [
        *rows,
        {"model": "damaged", "slot": 0, "feature": "INTERCEPT", "weight": None},
    ]


BUILDERS = (
    (schemas.CIRCUIT_MASTER, circuit_master),
    (schemas.ORDER_SNAPSHOTS, order_snapshots),
    (schemas.FEEDBACK_ROWS, feedback_rows),
    (schemas.PREDICTION_LOG, prediction_log),
    (schemas.UPLOAD_FILES, upload_files),
    (schemas.FEATURE_IMPORTANCES, feature_importances),
    (schemas.RESULT_FILES, result_files),
    (schemas.SAVED_MODELS, saved_models),
)


def write_tables(folder: Path, seed: int = 1) -> str:
    """Write every table in random row order, split across two files."""
    for table, builder in BUILDERS:
        random = Random(seed)
        rows = builder(random)
        random.shuffle(rows)
        write_table(folder, table, rows[::2])
        write_table(folder, table, rows[1::2])
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for table, _ in BUILDERS:
        write_table(folder, table, [])
    return str(folder)
