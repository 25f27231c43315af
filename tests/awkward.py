"""A small dataset of edge cases. All data is synthetic, including the malformed JSON and the addresses."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import product

from tests.support import utc_timestamp

BOM = "\N{BYTE ORDER MARK}"
MICROSECOND = timedelta(microseconds=1)
PRE_EPOCH_TIMESTAMP = datetime(1969, 7, 20, 20, 17, 40, tzinfo=UTC)

PAYLOADS = [
    None,
    "",
    ",",
    ",,,",
    "   ",
    " a b ",
    "Oru",
    "Oru,",
    "oru, 1",
    "\tOru\x00 ,\n2\r",
    "Oru, +007",
    "Oru, -0",
]
PAYLOADS += [
    "Oru, 1503",
    "Quilm met Oru, 3,4",
    "Tavrek, 2147483647",
    "Tavrek, 2147483648",
    "Tavrek, -2147483648",
]
PAYLOADS += [
    "Yulmi, 1.0",
    "Yulmi, 1e3",
    "Yulmi, 1 2",
    "Yulmi, ٣",
    "\N{NO-BREAK SPACE}Oru, 9",
    "🧭, 65536",
]
PAYLOADS += [
    "ｚ, 65535",
    "two\nlines, 131080",
    "Unknown, 12",
    "x" * 30_000,
    "Brenzo, " + "0" * 40 + "5",
]

# The first line starts with a byte-order mark, which a text reader would mistake for the file's own BOM.
LINES = [
    f"{BOM}Quilm first",
    "",
    "",
    " ",
    "   ",
    " a b ",
    "a  b",
    "Oru",
    "Oru",
    "oru",
    "Orulen",
    "Quilm met Oru",
]
LINES += [
    "Tavrek and Quilm",
    "Tavrek",
    "OrOruu",
    "Brenzo Oru",
    "Unknown",
    ">>>>>Oru<<<<< :",
    ">>>>>Unknown<<<<< :",
]
LINES += ["aaaaa", "a.b axb", "../up", "🧭zo 🧭", "ze\N{COMBINING ACUTE ACCENT}lu zélu"]
LINES += [
    "tab\tbed\N{NO-BREAK SPACE}word",
    "form\ffeed\N{LINE SEPARATOR}on\x85",
    "nul\x00led",
]
LINES += [
    f"{BOM}Quilm first",
    BOM,
    f"{BOM}{BOM}twice",
    f"{BOM}v++",
    "\N{KELVIN SIGN}elvin İvku",
]
LINES += [
    "mossy moss stone",
    "moss moss moss",
    "stone wall",
    "Stone wall",
    "wall",
    "word " * 5000,
]

FILE_TEXTS = [
    "",
    BOM,
    f"{BOM}\n",
    f"{BOM}{BOM}x",
    "\n",
    "\r",
    "\r\n",
    "\n\r",
    "a",
    "a\n",
    "a\n\n",
    "a\r\rb",
]
FILE_TEXTS += [
    "a\r\nb\rc\nd",
    f"a\n{BOM}b",
    " a \f\N{LINE SEPARATOR}\x85\x0b b ",
    "same\nsame\n",
    "nul\x00\n",
]
FILE_TEXTS += ["🧭\r" * 3000]

KEYWORDS = [None, "", "Oru", "Orulen", "Oru", "Unknown", "aa", "a.b", "..", "../up"]
KEYWORDS += ["🧭", "🧭zo", "v++", "unused", " "]

VALID_CONTACTS = [
    "ann,ann@example.com,5",
    "ann,ann@example.com,5",
    "bob,bob@example.com",
    "cy,cy@example.com,7,,",
    "di,,3",
    ",,",
    "",
    " ",
    ",x@example.com",
    "solo",
    "ed,ED@example.com,+05",
    " ed, ed@example.com,-0",
    f"{BOM}fi,f@example.com,1",
    "max,max@example.com,9223372036854775807",
    'q"t,q@example.com,1',
    "zoë&co?,z+1@example.com,2",
    "ann,cy@example.com,1",
]

INVALID_CONTACTS = [
    "name,email,count",
    "a,b,1,x",
    "a,b,,1",
    "a,b, 5",
    "a,b,5.0",
    "a,b,\t5",
    "a,b,9223372036854775808",
    "a,b,٣",
    '"f,g",f@example.com,1',
    '"f""g",""," 7 "',
    '"f,g",f@example.com,1,',
    '"f,g"x,f,1',
    '"open,b,c,1',
    'a,b,"5"',
    '"' + 'long"",' * 3000 + '",b,1',
]

ALL_KINDS_TEMPLATE = {
    "event_id": {"kind": "uuid"},
    "seq": {"kind": "sequence"},
    "event_time": {"kind": "timestamp"},
    "player": {
        "kind": "struct",
        "fields": {
            "id": {"kind": "integer", "min": 1, "max": 1000},
            "team": {"kind": "choice", "values": ["moss", "plum"]},
        },
    },
    "score": {"kind": "double", "min": 0, "max": 100, "decimals": 2},
    "won": {"kind": "boolean"},
    "items": {
        "kind": "array",
        "length": 3,
        "of": {"kind": "choice", "values": ["rope", "map"]},
    },
}

EDGE_CASE_TEMPLATE = {
    'a.b `c` "d"': {"kind": "choice", "values": ['"', "\\", "\n", "🧭", ""]},
    "": {"kind": "struct", "fields": {}},
    "case": {"kind": "integer", "min": -(2**63), "max": 2**63 - 1},
    "CASE": {"kind": "integer", "min": 2**63 - 2, "max": 2**63 - 1},
    "narrow": {"kind": "double", "min": 0.06, "max": 0.34, "decimals": 1},
    "vast": {"kind": "double", "min": -1e308, "max": 1e308, "decimals": 1000},
    "none": {"kind": "array", "length": 0, "of": {"kind": "uuid"}},
    "grid": {
        "kind": "array",
        "length": 9,
        "of": {"kind": "array", "length": 10, "of": {"kind": "uuid"}},
    },
}

TEMPLATES = [
    ("every_kind", json.dumps(ALL_KINDS_TEMPLATE), '{\n "a": "é", "a": 2\n}\n'),
    ("extremes", json.dumps(EDGE_CASE_TEMPLATE), "null"),
    ("no_fields", "{}", '{"a": 1} trailing'),
    ("cut_off", '{"seq": {"kind": ', " 3 "),
    ("unknown_kind", '{"mood": {"kind": "weather"}}', None),
    ("reversed", '{"level": {"kind": "integer", "min": 9, "max": 1}}', ""),
]


def make_event_json(event_id="a", **overrides) -> str:
    fields = {
        "event_id": event_id,
        "seq": 1,
        "event_time": "2024-03-09T00:04:59.999Z",
        "player": {"id": 7, "team": "moss"},
        "score": 1.5,
        "won": True,
        "items": ["rope", "map", "map"],
    }
    return json.dumps(fields | overrides)


MALFORMED_EVENTS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "7",
    make_event_json()[:-1],
    make_event_json() + " x",
    make_event_json() + "]",
]

EVENTS = [
    *MALFORMED_EVENTS,
    "{}",
    f"{make_event_json()},{make_event_json()}",
    make_event_json(score="41.5"),
    make_event_json(),
    make_event_json(score=99),
    f" \n{make_event_json('b')}\n",
    make_event_json("c", seq=1.0, score=3, won="true"),
    make_event_json("d", seq=-1, items=["a", 1]),
    make_event_json("e", items=[], player=None),
    make_event_json("f", items=[None], player=[1]),
    make_event_json(5, seq="1", items="rope"),
    make_event_json("g", player={"id": "7", "team": ""}),
    make_event_json("h", score=-1e300, won=None),
    make_event_json("i", event_time="2024-02-30T00:00:00.000Z"),
    make_event_json("j", event_time="2024-03-09T00:05:00Z"),
    make_event_json("k", event_time="2024-03-10T10:05:00.000Z"),
    make_event_json("l", event_time="2024-03-09T24:00:00.000Z"),
    make_event_json("m", event_time="2024-03-09T00:04:59.999Z\n"),
    make_event_json("n", event_time="1969-12-31T23:59:59.999Z"),
    make_event_json("123e4567-e89b-42d3-a456-426614174000", extra={"a": [1]}),
    '{"EVENT_ID": "o", "Seq": 1}',
    make_event_json("q", seq=2**63),
    make_event_json("r", seq=-(10**25)),
    make_event_json("s", seq=2**63 - 1),
    make_event_json("t", seq=10**40),
    '{"seq": 100000000000000000000.0}',
    '{"event_id": "p", "event_id": "p"}',
    '{"event_id": null, "score": 1E2, "seq": 1e2}',
]

ATTRIBUTES = [
    None,
    [],
    [None, (None, "x"), ("a", "1"), ("a", None)],
    [
        ("eventId", "0"),
        ("a", "1"),
        ("a=", "2"),
        ("a", "3"),
        ("🧭", "4"),
        ("ｚ", "5"),
        ("", "6"),
    ],
]


def _make_game_messages():
    """Build one message per event and run id (four ids and null), at four per hour, plus one exact duplicate."""
    indexed_events = enumerate(product((12, 16, 17, 18, None), EVENTS))
    rows = [
        (
            n,
            run_id,
            utc_timestamp(f"00:00:{n % 7 * 2:02d}"),
            utc_timestamp("00:01") + timedelta(hours=n // 4),
            payload,
            ATTRIBUTES[n % 4],
        )
        for n, (run_id, payload) in indexed_events
    ]
    return [*rows, rows[12]]


def _make_topic_messages():
    """Build one message per payload at a window boundary.

    Also include late rows, ties, redeliveries, a burst and gaps of about five minutes.
    """
    boundary_times = (utc_timestamp("00:05"), utc_timestamp("00:05") - MICROSECOND)
    rows = [
        (n, n % 3 or None, boundary_times[n % 2], utc_timestamp("00:06"), text)
        for n, text in enumerate(PAYLOADS)
    ]
    rows += [
        rows[9],
        rows[9],
        (9, 2, utc_timestamp("00:10"), utc_timestamp("13:00"), "changed, 4"),
    ]
    rows += [
        (100, 1, utc_timestamp("00:01"), utc_timestamp("00:07"), "Oru, 20"),
        (101, 1, utc_timestamp("00:09"), utc_timestamp("00:07"), "Oru, 21"),
        (102, 1, utc_timestamp("11:59"), utc_timestamp("11:58"), "early, 22"),
        (103, 1, utc_timestamp("11:57"), utc_timestamp("12:00"), "still open, 23"),
        (104, 1, utc_timestamp("11:54"), utc_timestamp("12:00"), "closed, 24"),
        (105, 99, utc_timestamp("00:02"), utc_timestamp("12:00", day=10), "Oru, 3"),
        (106, 7, utc_timestamp("23:55"), utc_timestamp("23:56"), "Oru, 1"),
        (
            107,
            7,
            utc_timestamp("00:00", day=10),
            utc_timestamp("00:01", day=10),
            "Oru, 2",
        ),
        (
            108,
            7,
            utc_timestamp("00:05:00.000001", day=10),
            utc_timestamp("00:06", day=10),
            "Oru, 3",
        ),
        (109, 7, PRE_EPOCH_TIMESTAMP, PRE_EPOCH_TIMESTAMP, "Oru, 4"),
    ]
    rows += [
        (
            200 + n,
            8,
            utc_timestamp("10:30", day=10),
            utc_timestamp("10:31", day=10),
            f"Jaskel, {n}",
        )
        for n in range(4)
    ]
    return rows + [
        (
            300 + n,
            8,
            utc_timestamp("11:30", day=10),
            utc_timestamp("11:31", day=10),
            f"Jaskel, {n}",
        )
        for n in range(3)
    ]


def _make_contact_lines():
    lines_by_day = {
        date(2024, 3, 6): VALID_CONTACTS,
        date(2024, 3, 7): [
            *INVALID_CONTACTS,
            "ann,ann@example.com,6",
            "ann,ann@example.com,5",
            "cy,cy@example.com",
        ],
        date(2024, 3, 10): VALID_CONTACTS[1:],
        date(2024, 3, 11): ["a,b,c", f"{BOM}first in its file"],
    }
    file_names = ["plain.csv", "", "_a b+c%20=d/é:*.csv"]
    lines = [
        (day, line) for day, day_lines in lines_by_day.items() for line in day_lines
    ]
    return [(n, day, file_names[n % 3], line) for n, (day, line) in enumerate(lines)]


def _make_contact_cells():
    ann_key = b"ann,ann@example.com,5"
    cutoff = datetime(2024, 2, 22, tzinfo=UTC)
    return [
        *(
            (ann_key, "cf", "qualifier", cutoff + n * MICROSECOND, b"value_%d" % n)
            for n in (-1, 0, 1)
        ),
        (ann_key, "CF", "qualifier", cutoff, b""),
        (ann_key + b",,", "cf", "qualifier", cutoff, b"\xff"),
        (
            b"bob,bob@example.com",
            "cf",
            "qualifier",
            utc_timestamp("00:00", day=10),
            b"zzz same instant as a load",
        ),
        (
            b"di,,3",
            "cf",
            "qualifier",
            utc_timestamp("00:00:00.000001", day=10),
            b"newer than every load",
        ),
        (b"\xff\xe2,,", "cf", "qualifier", cutoff, b"not UTF-8"),
        (b",,", "cf", "qualifier", cutoff, b"commas"),
        (b"solo", "cf", "other", cutoff, b"no line cell"),
    ]


def _make_lookup_calls():
    ann, bob = VALID_CONTACTS[1:3]
    calls = [
        (ann, utc_timestamp("09:00", day=6), 200, "second by time", 5),
        (ann, utc_timestamp("00:00", day=6), 503, "error page", 900),
        (ann, utc_timestamp("09:00", day=6), 200, "tied", None),
        (ann, utc_timestamp("00:00", day=7), 200, "next day", 5),
        (bob, utc_timestamp("23:59:59.999999", day=6), 200, "", None),
        (bob, utc_timestamp("12:00", day=8), 200, "no load that day", 7),
        ("", utc_timestamp("10:00", day=10), 200, None, 1),
        ("", utc_timestamp("10:01", day=10), 200, "ERROR", 2),
        ("nobody asked", utc_timestamp("10:02", day=10), 200, "stray", 3),
        *(("solo", utc_timestamp(f"10:1{n}", day=10), None, None, 3) for n in range(4)),
        ("solo", utc_timestamp("10:20", day=10), 200, "fifth attempt", 4),
    ]
    return [(n, *call) for n, call in enumerate(calls)]


def _make_publish_runs():
    templates = (
        "extremes",
        "no_fields",
        "cut_off",
        "unknown_kind",
        "reversed",
        "Every_Kind",
    )
    runs = [("names", None, None, count) for count in (None, 22, 3, 0, -1, 700)]
    runs += [
        (topic, None, None, 2)
        for topic in (None, "", "../a/b", "007", "_hidden", "t" * 300)
    ]
    runs += [("games", "every_kind", qps, 5) for qps in (3, 10**12, 0, None)]
    runs += [("odd", name, 7, 20) for name in templates]
    runs += [("games", "every_kind", 1, None)]
    scheduled_runs = [
        (n, *run, utc_timestamp("09:58:00.000500", day=10))
        for n, run in enumerate(runs)
    ]
    return [*scheduled_runs, (50, "names", None, None, 3, PRE_EPOCH_TIMESTAMP)]


EDGE_CASE_ROWS = {
    "topic_messages": _make_topic_messages(),
    "game_messages": _make_game_messages(),
    "publish_runs": _make_publish_runs(),
    "message_templates": TEMPLATES,
    "text_lines": [(-5 + 3 * n, "notes.txt", line) for n, line in enumerate(LINES)],
    "text_files": list(enumerate(FILE_TEXTS, start=-2)),
    "keyword_rules": list(enumerate(KEYWORDS, start=-3)),
    "contact_lines": _make_contact_lines(),
    "contact_rows": [
        ("ann", "ann@example.com", 5),
        ("ann", "ann@example.com", 5),
        ("kept", "kept@example.com", None),
        ("kept", "kept@example.com", None),
        ("bob", "bob@example.com", None),
        ("di", "", 3),
        (None, None, None),
        ("ed", "ed@example.com", -1),
    ],
    "contact_cells": _make_contact_cells(),
    "lookup_calls": _make_lookup_calls(),
}
