"""A small edge-case dataset with many ties, duplicates, boundary timestamps, extreme values and unusual strings.

All values are synthetic, including the malformed lines and addresses.
"""

import random
from collections.abc import Collection
from datetime import UTC, datetime
from pathlib import Path

from clicktide.schemas import CLICK, EVENT_KEY
from tests.support import at, write_table

TRAFFIC_TABLES = (
    "raw_clicks",
    "stored_events",
    "exported_events",
    "event_lines",
    "dictionary_lines",
    "counter_samples",
)

USERS = [0, 1, 2, 3, 7, -1, -2, -(2**31), 2**31 - 1, 167772161, -268435455]
URLS = [
    "a.test",
    "A.test",
    "a.test ",
    "é.test",
    "é.test",
    "\U0001f6d2.test",
    "ｚ.test",
    None,
    None,
    "",
]
AGENTS = ["Agent/1", "agent/1", 'Agent, "quoted"']
METHODS = ["GET", "GET", "GET", "get", "", 'G"T', "G,T", "G\\T", " GE", "\U0001d43aET"]

# Window and retention boundaries, adjacent timestamps, the Unix epoch, and both DST transitions.
TIMESTAMPS = [
    *(
        at(seconds, micros)
        for seconds in (-3600, -360, -180, -60, 0, 1740, 1800)
        for micros in (-1, 0, 1)
    ),
    *(at(seconds) for seconds in (-121, -61, -59, -30.5, -10, -5, 60, 600, 1790)),
    datetime(1969, 12, 31, 23, 59, 58, 500_000, tzinfo=UTC),
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(2024, 11, 3, 4, 0, tzinfo=UTC),
    datetime(2024, 11, 3, 5, 0, tzinfo=UTC),
    datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
]

VALID_LINE = '-7,1,"GET",2025-03-09 02:30:00.000001,98,0,9,2,NULL'
LINES = [
    VALID_LINE,
    VALID_LINE,
    ",".join(["NULL"] * 9),
    *(
        VALID_LINE.replace('"GET"', method)
        for method in ('"NULL"', '""', '""""', '",,"', '"a\\"', '"a\nb"', "NULL")
    ),
    *(
        VALID_LINE.replace('"GET"', method)
        for method in ("GET", '"GET', '"G"T"', '"""', "", ' "GET"', '"a","b"')
    ),
    *(
        VALID_LINE.replace("-7", src)
        for src in ("2147483647", "2147483648", "-2147483649", "-0", "0" * 30 + "7")
    ),
    *(
        VALID_LINE.replace("98", key)
        for key in ("7", "99", str(2**63 - 1), str(2**63), str(-(2**63)), "+7", "7.0")
    ),
    *(
        VALID_LINE.replace("98", key)
        for key in ("", " 7", "7 ", "٤٢", "null", "-", "1e3")
    ),
    *(
        VALID_LINE.replace("03-09", day)
        for day in ("02-29", "02-28", "13-01", "00-10", "04-31", "3-9")
    ),
    *(
        VALID_LINE.replace("02:30:00", time)
        for time in ("24:00:00", "23:60:00", "23:59:60")
    ),
    VALID_LINE.replace("2025", "1969"),
    VALID_LINE.replace(".000001", ".001"),
    VALID_LINE + "\n",
    VALID_LINE + ",1",
    VALID_LINE.removesuffix(",NULL"),
    "",
    "x" * 20_000,
]

VALID_ADDRESSES = [
    "0.0.0.0",
    "0.0.0.2",
    "000.00.0.003",
    "10.0.0.1",
    "127.255.255.255",
    "128.0.0.0",
    "255.255.255.255",
]
INVALID_ADDRESSES = [
    None,
    "",
    "1.2.3",
    "1.2.3.4.5",
    "1.2.3.256",
    " 1.2.3.4",
    "1.2.3.4\n",
    "host.test",
    "١.2.3.4",
]


def write_tables(output_dir: Path, empty: Collection[str] = ()) -> str:
    """Write all tables to ``output_dir`` and return its path. Tables listed in ``empty`` are written with no rows."""
    for name, records in _tables(random.Random(7)).items():
        write_table(output_dir, name, [] if name in empty else records)
    return str(output_dir)


def _tables(rng: random.Random) -> dict[str, list[dict]]:
    stored = list(
        {
            _event_key(row): row for row in (_make_event(rng) for _ in range(400))
        }.values()
    )
    exported = [
        _make_exported_event(rng, row)
        for row in rng.choices(stored, k=300) + [stored[0]] * 200
    ]
    tables = {
        "stored_events": stored,
        "exported_events": exported
        + [_make_exported_event(rng, _make_event(rng)) for _ in range(100)],
        "raw_clicks": _make_clicks(rng, stored),
        "dests": [{"id": dest_id, "url": url} for dest_id, url in enumerate(URLS)],
        "agents": [
            {"id": agent_id, "name": name} for agent_id, name in enumerate(AGENTS)
        ],
        "clusters": _centres(rng, 8),
        "model_loads": _make_model_loads(rng),
        "fitted_centres": [
            {
                "slot": 9 - slot,
                "src": src,
                "dest": 2.5,
                "referral": -2.5,
                "agent": 0.49999999999999994,
            }
            for slot, src in enumerate([-2147483648.5, 2147483647.4, -0.5, 1.5, 1.5])
        ],
        "event_lines": [
            {"line_no": 3 * index, "line": line} for index, line in enumerate(LINES)
        ],
        "dictionary_lines": _make_dictionary_lines(rng),
        "counter_samples": [
            {
                "ts_ms": ts_ms,
                "name": name,
                "invocations": (ts_ms * 7 + ord(name)) % 5_000_000_011,
            }
            for ts_ms in (
                -1,
                0,
                999,
                3_599_999,
                3_600_000,
                90_000_000,
                90_000_001,
                90_060_001,
            )
            for name in rng.choices("aAb", k=4)
        ],
        "address_ranges": [
            {"line_no": line_no, "first_ip": first_ip, "last_ip": last_ip}
            for line_no, (first_ip, last_ip) in enumerate(
                (
                    rng.choice(VALID_ADDRESSES * 4 + INVALID_ADDRESSES),
                    rng.choice(VALID_ADDRESSES * 4 + INVALID_ADDRESSES),
                )
                for _ in range(150)
            )
        ],
    }
    return {name: rng.sample(records, len(records)) for name, records in tables.items()}


def _event_key(row: dict) -> tuple:
    return tuple(row[name] for name in EVENT_KEY)


def _make_event(rng: random.Random) -> dict:
    return {
        "src": rng.choice(USERS + [1] * 5),
        "dest": rng.choice([*range(11), 2**40]),
        "method": rng.choice(METHODS),
        "ts": rng.choice(TIMESTAMPS),
        "key": rng.choice([-(2**63), -1, 7, 8, 98, 99, 2**63 - 1]),
        "size": rng.choice([-1, 0, 2**33]),
        "referral": rng.choice([*range(11), 9, 9, 9]),
        "agent": rng.randrange(4),
        "cluster": rng.choice([None, 0, 1, 2, 10, 2**35]),
    }


def _make_exported_event(rng: random.Random, row: dict) -> dict:
    overrides = {
        name: _make_event(rng)[name]
        for name in ("dest", "method", "size", "cluster")
        if rng.random() < 0.1
    }
    return (
        row
        | overrides
        | {"generation": rng.choice([1, 2, 10]), "shard": rng.randrange(2)}
    )


def _make_clicks(rng: random.Random, stored: list[dict]) -> list[dict]:
    hot_key = {"ts": at(1790), "key": 5, "src": 1}
    clicks = []
    for index in range(600):
        click = _make_event(rng) | {
            "seq": 10 * index,
            "received_at": at(60 * (index // 20)),
            "dest": rng.choice(URLS[:7] * 3 + ["new.test", "x" * 127, "x" * 128]),
            "referral": rng.choice(["", "", "", "a.test", "A.test"] * 3 + ["new.test"]),
            "agent": rng.choice(AGENTS * 6 + ["Agent/2", "Agent/1 "]),
            "method": rng.choice(METHODS * 2 + ["POST", "GET "]),
        }
        click |= rng.choice(
            [
                {},
                {},
                {},
                hot_key,
                hot_key,
                dict(zip(EVENT_KEY, _event_key(rng.choice(stored)))),
            ]
        )
        clicks.append(
            click | {name: None for name in CLICK.names if rng.random() < 0.02}
        )
    return clicks


def _centres(rng: random.Random, count: int) -> list[dict]:
    points = [
        {
            "src": rng.choice(USERS),
            "dest": rng.randrange(9),
            "referral": rng.randrange(9),
            "agent": 1,
        }
        for _ in range(count - 1)
    ]
    ids = rng.sample(range(30), count)
    return [
        {"id": centre_id} | point
        for centre_id, point in zip(ids, [*points, points[0]], strict=True)
    ]


def _make_model_loads(rng: random.Random) -> list[dict]:
    valid_centres = _centres(rng, 3)
    loads = [
        (30, [*valid_centres, valid_centres[0]]),
        (120, valid_centres),
        (400, [*valid_centres, None]),
        (600, _centres(rng, 4)),
        (600, _centres(rng, 2)),
        (900, []),
        (1000, [valid_centres[0] | {"agent": None}]),
        (1500, _centres(rng, 5)),
    ]
    return [
        {"load_id": 20 - index, "loaded_at": at(seconds), "centres": centres}
        for index, (seconds, centres) in enumerate(loads)
    ]


def _make_dictionary_lines(rng: random.Random) -> list[dict]:
    entries = ["a.test", "new.test", "Agent/1", "Agent/2", "", " ", "\U0001f6d2" * 127]
    entries += ["x" * length for length in (127, 128, 142, 143)]
    return [
        {
            "line_no": 5 * index,
            "list_name": rng.choice(["dests", "agents", "other"]),
            "entry": rng.choice(entries),
        }
        for index in range(90)
    ]
