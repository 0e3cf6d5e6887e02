"""Small edge-case datasets for all ten tables. All values, including invalid ones, are synthetic.

Values are sampled from short lists, so ties, duplicates and nulls are common. Keys are skewed: one
courier and one restaurant account for over a third of the rows. The dates span a year boundary and
a daylight saving time transition.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from mealmile import schemas

NAN, INF = float("nan"), float("inf")
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

COURIERS = ["hot"] * 5 + ["a", "b", "B", "é", "", "x=y", None]
DATES = [date(2024, 12, 29), date(2024, 12, 30), date(2025, 1, 1), date(2025, 1, 6)]
DATES += [date(2025, 3, 8), date(2025, 3, 9), date(2025, 3, 9), None]
TIME_STRINGS = [
    "00:00:00",
    "00:05:00",
    "01:55:00",
    "02:30:00",
    "2:30:0",
    "12:00:00",
    "12:30:00",
]
TIME_STRINGS += ["13:30:00", "14:00:00", "19:00:01", "23:55:00", "23:59:59"]
INVALID_TIME_STRINGS = ["24:05:00", "21:55", "", "12:60:00", None]
FREE_TEXT_VALUES = [
    "Meal",
    "Snack",
    ' two "big", bags\\ ',
    "line\nbreak\r\nand\rreturn",
    "NaN",
    "",
    "🍜",
    None,
]
WEATHER = ["Sunny", "Fog", None]
TRAFFIC = ["Low", "Jam", "High"]
CITIES = ["Urban", "Metropolitan", "Semi-Urban"]
POSITIONS = [
    (12.35, 76.6),
    (12.36, 76.62),
    (-0.01, -0.01),
    (10, 179.999),
    (10, -179.9995),
]
POSITIONS += [(89.9996, 10), (89.9998, -170), (95, 10)]

RAW_VALUES = {
    "delivery_person_id": ["hot "] * 5
    + ["a", " a", f"b{HARD_SPACE}", "new", " ", "NaN ", None],
    "delivery_person_age": [
        "29",
        "30 ",
        "24.0",
        "31.5",
        "+2.5e1",
        "29 yrs",
        "1d",
        "nan",
    ]
    + ["NaN ", None],
    "delivery_person_ratings": [
        "4.5",
        "4.50",
        ".5",
        "5.",
        "4,5",
        "1e999",
        "٤",
        "NaN",
        None,
    ],
    "restaurant_latitude": [12.35205] * 12
    + [18.56245, 6.0, 5.999, 0.0, -0.0, -12.9, NAN, INF, None],
    "restaurant_longitude": [76.60665] * 5 + [73.916619, 0.0, NAN, None],
    "delivery_location_latitude": [12.4] * 5 + [12.5, 0.0, -70.0, NAN, None],
    "delivery_location_longitude": [76.7] * 5 + [76.61, 0.0, -INF, 99999.0, None],
    "order_date": ["09-03-2025", "9-3-2025 ", "08-03-2025", "31-12-2024", "29-02-2024"]
    * 2
    + ["29-02-2025", "2025-03-09", "9-3-25", "NaN", None],
    "time_orderd": TIME_STRINGS + INVALID_TIME_STRINGS + ["NaN ", "\t12:00:00"],
    "time_order_picked": TIME_STRINGS + INVALID_TIME_STRINGS,
    "weatherconditions": [
        "conditions Sunny",
        "conditions Fog ",
        "conditions NaN",
        "Sunny",
        "Suny",
    ]
    + ["conditions conditions fog", "conditions  Fog", "conditions ", None],
    "road_traffic_density": [
        "Low ",
        f"{WIDE_SPACE}Jam",
        "JAM",
        "Jow",
        "gridlock",
        "NaN ",
        None,
    ],
    "vehicle_condition": [0, 1, None],
    "type_of_order": FREE_TEXT_VALUES,
    "type_of_vehicle": ["moped ", "bike", None],
    "multiple_deliveries": ["0", "1", "2.7", "-1.5", "two", "NaN ", None],
    "festival": ["No ", "Yes", "yes", "NaN ", None],
    "city": [
        "Metropolitian ",
        "Urban",
        "URBAN",
        "Métropolitan",
        "Urbn",
        "Sem Urbane",
        "",
    ]
    + ["NaN ", None],
    "time_taken_min": [
        "(min) 30",
        "(min) 30.5",
        "(min) 31.5",
        "(min)  12",
        "27",
        "(min) 0.1",
    ]
    * 2
    + ["(min) 900", "(min)22", "(min) inf", "(min) NaN", None],
}

VALID_CSV_LINE = (
    "A ,c,29,4.5,12.3,76.6,12.4,76.7,9-3-2025,12:00:00,12:10:00,"
    "conditions Fog,Low ,1,Meal,bike,0,No,Urban,(min) 9"
)
VALID_FIELDS = ("Meal", "", '""', '"a,""b"""', 'a"b', "a\\", ' "x"', "é")
EDGE_CASE_FIELDS = ('"open', '"a"b', "one,more", '"' + '""x' * 3000 + '"')
CSV_LINES = [
    VALID_CSV_LINE.replace("Meal", field) for field in VALID_FIELDS + EDGE_CASE_FIELDS
]
CSV_LINES += [
    VALID_CSV_LINE.replace("12.3", value)
    for value in ("", " 1e1 ", '"12"', "NaN", "1d", " ")
]
CSV_LINES += [
    VALID_CSV_LINE.replace(",1,", value)
    for value in (",,", ",-2,", ",1.0,", ",3000000000,")
]
CSV_LINES += [
    VALID_CSV_LINE + "\r",
    VALID_CSV_LINE[:40],
    "",
    "\r",
    " ",
    schemas.EXPORT_HEADER,
]


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "delivery_csv_lines": _build_csv_lines(rng),
        "deliveries_raw": _raw(rng),
        "orders_cleaned": _cleaned(rng),
        "staged_orders": _build_staged_orders(rng),
        "fact_orders": [_build_fact_row(rng, f"o{i}") for i in range(600)],
        **_build_dimensions(rng),
    }


def _assign_src_seq(rng, rows):
    sequence_numbers = rng.sample(range(-50, 10 * len(rows)), len(rows))
    return [row | {"src_seq": src_seq} for row, src_seq in zip(rows, sequence_numbers)]


def _random_position(rng, step_size):
    if rng.random() < 0.05:
        return None, Decimal(0)
    offsets = (Decimal(rng.randint(-4, 4)) * Decimal(step_size) for _ in range(2))
    return tuple(
        Decimal(str(base)) + offset
        for base, offset in zip(rng.choice(POSITIONS), offsets)
    )


def _build_csv_lines(rng):
    header = schemas.EXPORT_HEADER
    header_variants = [
        [header],
        [BYTE_ORDER_MARK + header + "\r"],
        [BYTE_ORDER_MARK, "", header],
    ]
    header_variants += [["", BYTE_ORDER_MARK + header], [header.lower()], []]
    lines = [
        {"file_name": f"file{file_index}.csv", "line_no": line_no, "line_text": text}
        for file_index, header_lines in enumerate(header_variants)
        for line_no, text in enumerate(header_lines + CSV_LINES, start=1)
    ]
    lines += rng.sample(lines, 30) + [
        {"file_name": "blank.csv", "line_no": 1, "line_text": ""}
    ]
    return rng.sample(lines, len(lines))


def _raw(rng):
    records = [
        {name: rng.choice(values) for name, values in RAW_VALUES.items()}
        | {"id": rng.choice([f"o{rng.randrange(400)} "] * 12 + ["resent", "NaN", None])}
        for _ in range(500)
    ]
    first_received_at = datetime(2025, 3, 9, 2, 30)
    delay_hours = [0, 0, 0.5, 24, 25, 300]
    rows = [
        record
        | {"received_at": first_received_at + timedelta(hours=rng.choice(delay_hours))}
        for record in records + rng.sample(records, 60)
    ]
    return _assign_src_seq(rng, rows)


def _build_fact_row(rng, order_id):
    lat, lng = _random_position(rng, "0.011")
    minutes = rng.choice([5, 25, 30, 30, 31, 60, 90, 1500, 0, -5, None])
    is_festival = rng.choice(["No", "No", "Yes", "yes", None])
    return {
        "order_id": order_id,
        "courier_id": rng.choice(COURIERS),
        "restaurant_id": rng.choice([1, 1, 1, 2, 3, rng.randint(4, 60), None]),
        "date_id": rng.choice([*range(1, len(DATES) + 1), None]),
        "location_id": rng.choice([1, 2, 3, 7, 9, None]),
        "condition_id": rng.choice([1, 2, 5, 9, None]),
        "order_type": rng.choice(FREE_TEXT_VALUES),
        "vehicle_type": rng.choice(["moped", "bike", "", None]),
        "multi_deliveries": rng.choice([0, 1, 40, None]),
        "is_festival": is_festival,
        "delivery_minutes": minutes,
        "distance_km": rng.choice(
            [*map(Decimal, ("4.99", "5", "10", "20", "9999.99")), None]
        ),
        "is_on_time": 0 if is_festival == "Yes" else rng.choice([1, 1, 1, 1, 0, 2]),
        "order_hour": rng.choice([0, 12, 14, 23, 24, None]),
        "is_peak_hour": rng.random() < 0.5,
        "time_ordered": rng.choice(TIME_STRINGS + INVALID_TIME_STRINGS),
        "time_picked": rng.choice(TIME_STRINGS + INVALID_TIME_STRINGS),
        "delivery_lat": lat,
        "delivery_lng": lng,
    }


def _random_unrounded_measures(rng):
    return {
        "delivery_minutes": rng.choice(
            [30.0, 30.5, 31.5, -0.5, None] * 4 + [NAN, INF, 2.0**31]
        ),
        "distance_km": rng.choice([5.0, 1.005, 9999.994, None] * 5 + [9999.995, NAN]),
        "delivery_lat": rng.choice([12.35, 12.3500005, 1e-7, None] * 5 + [1e4]),
        "delivery_lng": rng.choice([76.6, 0.1 + 0.2, None] * 5 + [-INF]),
    }


def _build_staged_orders(rng):
    key_overrides = [{}] * 12 + [{"order_id": None}, {"courier_id": "HOT"}]
    key_overrides += [
        {"date_id": 0, "location_id": 0},
        {"restaurant_id": -1},
        {"condition_id": 99},
    ]
    rows = [
        _build_fact_row(rng, f"o{rng.randrange(500, 700)}")
        | _random_unrounded_measures(rng)
        | rng.choice(key_overrides)
        | {"batch_id": rng.choice([0, rng.randrange(200)])}
        for _ in range(300)
    ]
    return _assign_src_seq(rng, rows)


def _cleaned(rng):
    rows = [
        _build_fact_row(rng, rng.choice([f"o{rng.randrange(500, 800)}"] * 9 + [None]))
        | _random_unrounded_measures(rng)
        | {
            "courier_id": rng.choice([*COURIERS, "new", "newer"]),
            "courier_age": rng.choice([29, 29, 29, 30]),
            "courier_rating": rng.choice([4.5] * 6 + [4.555, 12.0, NAN]),
            "vehicle_condition": rng.choice([1, 1, 1, None]),
            "restaurant_lat": rng.choice(
                [12.35] * 4 + [12.35005, 18.56245, 79.0, -0.00001, NAN]
            ),
            "restaurant_lng": rng.choice([76.6] * 4 + [76.60665, 0.0004, INF, None]),
            "order_date": rng.choice([*DATES, date(2025, 4, 1), date(2025, 4, 5)]),
            "time_ordered": rng.choice([*TIME_STRINGS, "21:55"]),
            "weather": rng.choice([*WEATHER, "Hail"]),
            "traffic": rng.choice(TRAFFIC),
            "city_type": rng.choice([*CITIES, "URBAN", " Urban"]),
            "multi_deliveries": 0,
            "is_festival": "No",
        }
        for _ in range(300)
    ]
    return _assign_src_seq(rng, rows)


def _build_dimensions(rng):
    def to_dicts(table_name, records):
        return [
            dict(zip(schemas.TABLES[table_name].names, record)) for record in records
        ]

    couriers = [
        (courier_id, rng.choice([29, None]), rng.choice([Decimal("4.5"), None]), 1)
        for courier_id in [*dict.fromkeys(COURIERS), "idle"]
        if courier_id is not None
    ]
    restaurants = [
        (
            n,
            rng.choice(["12.35_76.6", "nan_nan", f"key{n}", None]),
            *_random_position(rng, "0.0001"),
        )
        for n in range(1, 121)
    ]
    dates = [
        (date_id, day, None, day and day.weekday() > 4)
        for date_id, day in enumerate(DATES, 1)
    ]
    conditions = [(weather, traffic) for weather in WEATHER for traffic in TRAFFIC]
    return {
        "dim_courier": to_dicts("dim_courier", couriers),
        "dim_restaurant": to_dicts("dim_restaurant", restaurants),
        "dim_date": to_dicts("dim_date", dates),
        "dim_location": to_dicts(
            "dim_location", [*enumerate(CITIES, 1), (7, "Urban"), (9, None)]
        ),
        "dim_conditions": to_dicts(
            "dim_conditions", [(n, *pair) for n, pair in enumerate(conditions, 1)]
        ),
    }
