"""Generate small tables with valid keys and edge-case values in all other columns.

All names, phone numbers, markup and corrupt data here are synthetic.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from hashlib import md5
from random import Random
from unicodedata import normalize

from forecourt.schemas import (
    CRAWL_PAGES,
    DIMENSIONS,
    FACT,
    HEADERS,
    RAW_COLUMNS,
    RAW_FILES,
    RAW_LISTINGS,
    RUN_EVENTS,
    STAGING,
    STEPS,
    Dimension,
    Table,
)
from tests.support.rows import day

SITE_URL = "https://cars.example"
_INT, _BIGINT = 2**31 - 1, 2**63 - 1
_BASE_TIMESTAMP = datetime(2024, 4, 6)

# The first value of each column is sampled most often, to simulate data skew.
_VALUES_BY_COLUMN = {
    "type_year": ["Xe cũ - 2020", "Xe mới", " - ", 'a "quoted", \\ value'],
    "model_name": [
        "Vela Sóc 1.5",
        "VELA SOC 1.5  ",
        normalize("NFD", "Vela Sóc 1.5"),
        " Vela Đa",
        "unknown",
        "  ",
    ],
    "price_raw": [
        *(
            "450 Triệu",
            "440 triệu",
            "500tr",
            "199 Tr.",
            "200 Triệu",
            "1 Tỷ",
            "1 TỶ 250 Triệu",
            "1.5 Tỷ",
        ),
        *(
            "1.000 Triệu",
            "Tr 450",
            "500000000",
            "Liên hệ",
            " ",
            "0 Tỷ",
            "9223372036 Tỷ 854 Tr",
            "9223372036855 Tr",
        ),
    ],
    "location": [
        "Hà Nội",
        "ha noi ",
        normalize("NFD", "HÀ NỘI"),
        "Đà Lạt",
        "Da Lat",
        "Unknown",
        "UNKNOWN",
        "\tHuế",
    ],
    "seller": [
        *(
            "Salon A 0001 234 567",
            "Anh B 0001.234.567 / 0002-000-111",
            "Chị C\r\n0002000111",
            "D 00020001112",
        ),
        *("E 1001234567", "é" * 255 + "x", "é" * 255 + "y", "🚗" * 256),
    ],
    "posted_raw": [
        "5/3/2024",
        "05/03/2024",
        "29/02/2024",
        " 1/1/0001 ",
        "10/10/1582",
        "31/12/9999",
        "  ",
        "1/1/2020",
    ],
    "views_raw": ["10", "0", "1.204", "-5", "ẩn", "007", str(_INT), "1.#IND"],
    "km_raw": [
        "50,000 Km",
        "49,000 Km",
        "51,000 km",
        "0 Km",
        "1.5 vạn",
        "Chưa rõ",
        "120000",
        str(_INT),
    ],
    "condition": ["Xe cũ", "xe cu", "Xe mới"],
    "origin": ["Nhập khẩu", "Lắp ráp", "Unknown"],
    "body_style": ["Sedan", " sedan ", "SUV", "Bán tải"],
    "engine": ["Xăng 1.5 L", "Điện", "line\nbreak"],
    "exterior_color": ["Trắng", "Đen"],
    "interior_color": ["Kem", "kem"],
    "seats_raw": ["5 chỗ", "0 chỗ", "5+2", "99999999999"],
    "doors_raw": ["4 cửa", "cửa", "٤"],
    "year_raw": [
        "2020",
        " 2020 ",
        "2015",
        "< 1990",
        "+2020",
        "2020\n",
        "0",
        "99999999999",
    ],
    "price_vnd": [
        *(
            450_000_000,
            440_000_001,
            199_999_999,
            200_000_000,
            500_000_000,
            500_000_001,
            10**9,
        ),
        *(0, 1, -7, 10**16, _BIGINT, -_BIGINT),
    ],
    "km": [50_000, 49_000, 51_000, 51_001, 52_001, 53_002, 0, -50_000, _INT, -_INT - 1],
    "views": [10, 11, 500, 0, -3, _INT, -_INT],
    "posted_date": [day(1), day(-400), date(1, 1, 1), date(9999, 12, 31)],
    "model_year": [2020, 2015, 0, -1, _INT],
    "seats": [5, 0],
    "doors": [4, -1],
}
_INVALID_FIELD_VALUES = [
    {"posted_raw": "31/02/2024"},
    {"posted_raw": "1/1/0000", "km_raw": str(_INT + 1)},
    {"posted_raw": "5/3/2024\n"},
    {"views_raw": "9" * 51},
    {"model_name": "ồ" * 513},
    {"seller": "ồ" * 21_846},
    {"price_raw": "9" * 200 + " tỷ"},
]
_LINKS = [
    *(f"{SITE_URL}/xe-{number}" for number in range(90)),
    *(
        f"{SITE_URL}/XE-1",
        f"{SITE_URL}/xé-1 ",
        f"{SITE_URL}/đ",
        f"{SITE_URL}/d",
        "x" * 700 + "a",
        "x" * 700 + "b",
    ),
]

CARD_HTML_FRAGMENTS = (
    *(
        '<li class="car-item">',
        "<DIV CLASS='row car-item'>",
        "<li class=car-items>",
        "</li>",
        "</ul>",
        "<ul>",
    ),
    *(
        '<a href="xe-1">',
        '<a href=" /xe-2 ">',
        f"<A HREF='{SITE_URL}/xe-3'>",
        '<a href="xe-4?a=1&amp;b">',
        "<a>",
        "</a>",
    ),
    *(f'<div class="cb{number}">' for number in (1, 2, 3, 4, 7)),
    *(
        "</div>",
        "</DIV>",
        "<b>",
        "</b>",
        "<b/>",
        "<br>",
        "</br>",
        '<img alt="a > b">',
        "<!-- <b>no</b> -->",
    ),
    *("<script>'<li class=car-item>'</script>", "<style>b > i {}</style>"),
    *("Xe cũ ", "2020", " - ", "\n", "&nbsp;A &amp; B\u00a0", "1 < 2"),
)
DETAIL_HTML_FRAGMENTS = (
    *(
        '<div class="notes">',
        '<p class="notes">',
        '<div id="mail_parent" class="x row">',
        '<div class="row">',
    ),
    *(
        "<label>",
        "</label>",
        '<span class="inp">',
        "<span>",
        "</span>",
        "</div>",
        "<b>",
        "</b>",
        "<!-- -->",
    ),
    *(
        "Đăng ngày 5/3/2024",
        "Đăng&nbsp;ngày\n31/13/20245",
        " Xem 12 lượt",
        "xem 7 lượt",
        "Số cửa:",
        "Tên xe",
        " 4 ",
    ),
)


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[dict]]:
    random = Random(seed)
    dimensions = {
        dimension: _generate_dimension_members(random, dimension)
        for dimension in DIMENSIONS
    }
    return {
        RAW_LISTINGS: _generate_raw_listings(random),
        STAGING: _generate_staging_rows(random),
        FACT: _generate_fact_rows(random, dimensions),
        RUN_EVENTS: _generate_run_events(random),
        RAW_FILES: _generate_raw_files(random),
        CRAWL_PAGES: _generate_crawl_pages(random),
        **{dimension.table: members for dimension, members in dimensions.items()},
    }


def _pick_weighted(random: Random, choices: list):
    draw = random.random()
    if draw < 0.1:
        return random.choice([None, "", "N/A"]) if isinstance(choices[0], str) else None
    return choices[0] if draw < 0.45 else random.choice(choices)


def _generate_row(random: Random, columns) -> dict:
    return {
        name: _pick_weighted(random, _VALUES_BY_COLUMN[name])
        for name in columns
        if name in _VALUES_BY_COLUMN
    }


def _sighting(random: Random) -> dict:
    row = {**_generate_row(random, RAW_COLUMNS), "link": _pick_weighted(random, _LINKS)}
    if random.random() < 0.2:
        row |= dict.fromkeys(RAW_COLUMNS[6:], random.choice(["", None]))
    return row | (
        random.choice(_INVALID_FIELD_VALUES) if random.random() < 0.08 else {}
    )


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 5)
    return random.sample(rows, len(rows))


def _generate_raw_listings(random: Random) -> list[dict]:
    positions = random.sample(
        [
            (day_number, seq)
            for day_number in (-2, 1, 2, 3, 10, 18, 19, 27)
            for seq in range(-5, 70)
        ],
        450,
    )
    rows = [
        {**_sighting(random), "batch_date": day(day_number), "seq": seq}
        for day_number, seq in positions
    ]
    invalid_batch_rows = [
        {
            **_sighting(random),
            **_INVALID_FIELD_VALUES[0],
            "batch_date": day(day_number),
            "seq": 1,
        }
        for day_number in (-9, 5)
    ]
    min_date_row = {"batch_date": date.min, "seq": 1, "link": _LINKS[2]}
    return [*_with_duplicates(random, rows + invalid_batch_rows), min_date_row]


def _generate_staging_rows(random: Random) -> list[dict]:
    links = ["", _LINKS[0], _LINKS[1], *_LINKS[20:]]
    shared_attributes = {
        name: _VALUES_BY_COLUMN[name][0]
        for name in ("model_name", "year_raw", "exterior_color", "interior_color")
    }
    return [
        _generate_row(random, STAGING.columns)
        | (shared_attributes if random.random() < 0.4 else {})
        | {"id": key, "link": link, "updated_at": datetime(2024, 2, 29)}
        | {
            "batch_date": day(random.choice([0, 2, 19, 27, 99])),
            "seq": random.randrange(70),
        }
        for key, link in zip(random.sample(range(-20, 400), len(links)), links)
    ]


def _generate_dimension_members(random: Random, dimension: Dimension) -> list[dict]:
    members = {}
    for surrogate_key in random.sample(
        range(1, 99), 30 if len(dimension.identity) > 1 else 14
    ):
        row = _generate_row(random, [*dimension.attributes, *dimension.identity])
        natural_key = "_".join(row[name] or "" for name in dimension.identity)
        metadata = {
            dimension.sk: surrogate_key,
            "business_key": md5(natural_key.encode()).hexdigest(),
            "updated_at": datetime(2024, 2, 1),
        }
        members[natural_key] = row | metadata
    return list(members.values())


def _generate_fact_rows(
    random: Random, dimensions: dict[Dimension, list[dict]]
) -> list[dict]:
    foreign_keys = {
        d.sk: [member[d.sk] for member in members[1:]] + [-1, 999]
        for d, members in dimensions.items()
    }
    snapshots = [
        (run_id, link)
        for run_id in (2, 3, 7, 8)
        for link in ["", *_LINKS]
        if random.random() < 0.85
    ]
    return [
        _generate_row(random, FACT.columns)
        | {
            name: _pick_weighted(random, choices)
            for name, choices in foreign_keys.items()
        }
        | {
            "fact_id": fact_id,
            "run_id": run_id,
            "link": link,
            "loaded_at": datetime(2024, 2, run_id),
        }
        for fact_id, (run_id, link) in zip(
            random.sample(range(5000), len(snapshots)), snapshots
        )
    ]


def _generate_run_events(random: Random) -> list[dict]:
    events = []
    for log_id in random.sample(range(1000), 160):
        step_order = random.choice([1, 2, 3, 4, log_id % 4 + 1, 7])
        step = {
            "log_id": log_id,
            "job_name": random.choice(["a", "a", "a", "A", "b "]),
            "step_order": step_order,
        }
        start = _BASE_TIMESTAMP + timedelta(
            seconds=random.randrange(9000), microseconds=random.choice([0, 999_999])
        )
        for status, probability in {
            "RUNNING": 0.9,
            "SUCCESS": 0.7,
            "FAILED": 0.4,
            "failed": 0.1,
        }.items():
            seconds = (
                0
                if status == "RUNNING"
                else random.choice([-0.5, 0, 0.5, 61, 62, 300, 3599.9, 3600, 4000])
            )
            outcome = {
                "records_processed": random.choice([None, 0, _BIGINT]),
                "error_message": random.choice([None, "", "lỗi 🚗" * 500]),
                "log_file_path": random.choice([None, "run.log"]),
            }
            if random.random() < probability:
                event_fields = {
                    "status": status,
                    "event_time": start + timedelta(seconds=seconds),
                }
                events.append(
                    step | {"step_name": STEPS[step_order % 4]} | event_fields | outcome
                )
    return _with_duplicates(random, events)


def _generate_raw_files(random: Random) -> list[dict]:
    contents = [
        "",
        "\ufeff",
        " \r\n\n",
        "Link xe",
        'Link xe\n"open',
        "Link xe\na,b",
        'Link xe\n""\n \n"a"b\nc"d\r',
    ]
    for _ in range(14):
        columns = random.choices(RAW_COLUMNS, k=random.choice([1, 12, 25])) + ["link"]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=random.choice(["\r\n", "\n", "\n  \n"])
        )
        writer.writerow(
            [
                random.choice(["{}", "{}", " {} ", "{}?"]).format(HEADERS[name])
                for name in columns
            ]
        )
        for row in (_sighting(random) for _ in range(random.randrange(20))):
            writer.writerow(
                [row[name] for name in columns[: random.choice([3, 99, 99, 99])]]
            )
        corrupt_suffix = random.choice(["", "", "", "", '"', "," * 30])
        contents.append(
            random.choice(["", "\ufeff"]) + buffer.getvalue() + corrupt_suffix
        )
    return [
        {
            "file_id": 3 * index,
            "batch_date": day(random.choice([2, 19, 30])),
            "file_name": "ads.csv",
            "content": content,
        }
        for index, content in enumerate(contents + random.choices(contents, k=5))
    ]


def _generate_crawl_pages(random: Random) -> list[dict]:
    def generate_noise(fragments: tuple[str, ...]) -> str:
        return "".join(random.choices(fragments, k=random.choice([0, 0, 3, 12])))

    def generate_card() -> str:
        listing_id = random.choice([1, 1, 1, 2, 3, 5, 6, 7])
        price = random.choice(_VALUES_BY_COLUMN["price_raw"])
        heading = f'<div class="cb1">Xe cũ <b>2020</b></div><div class="cb2"><b>Vela {listing_id}</div>'
        return f'<li class="car-item"><a href="xe-{listing_id}">{generate_noise(CARD_HTML_FRAGMENTS)}{heading}<p class=cb3><b>{price}</li>'

    def generate_spec() -> str:
        name = random.choice([name for name in RAW_COLUMNS if name != "link"])
        field_html = f"<label>{HEADERS[name]}</label><span class=inp>{random.choice(['', *_VALUES_BY_COLUMN[name]])}</span>"
        return f'<div id="mail_parent" class="row">{generate_noise(DETAIL_HTML_FRAGMENTS)}{field_html}</div>'

    pages = []
    for page_id in random.sample(range(500), 70):
        if random.random() < 0.4:
            kind = "list"
            url = f"{SITE_URL}/xe-1"
            html = "".join(generate_card() for _ in range(random.randrange(6)))
        else:
            notes = f'<div class="notes">{generate_noise(DETAIL_HTML_FRAGMENTS)}Đăng ngày 1/4/2024. Xem {page_id} lượt</div>'
            specs = "".join(generate_spec() for _ in range(random.randrange(6)))
            kind = "detail"
            url = f"{SITE_URL}/xe-{random.choice([1, 1, 1, 2, 3, 5, 6, 8])}"
            html = notes + specs + generate_card()
        fetched_at = _BASE_TIMESTAMP + timedelta(
            minutes=random.choice([-1500, -15, -10, -5, 0, 5, 5.001, 10, 60])
        )
        html = random.choice([None, "", *[html] * 8])
        pages.append(
            {
                "page_id": page_id,
                "url": url,
                "page_kind": kind,
                "fetched_at": fetched_at,
                "html": html,
            }
        )
    return pages
